"""Run a corpus operator with Parquet input and output. The output folder must not exist; nothing is overwritten."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chattermill.llm import (
    decontamination,
    fixity,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
    warc,
)
from chattermill.llm.top_k import top_k
from chattermill.llm.trigram_index import TrigramIndex
from chattermill.session import build_session
from chattermill.storage import files

_EXIT_REJECTED = 1
_EXIT_REPLICA_MISMATCH = 3


def filter_urls(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Filter out pages whose URL is blocked by a rules table with host, path and verdict columns."""
    classified_df = url_filter.classify_urls(
        spark.read.parquet(pages), url_filter.compile_rules(spark.read.parquet(rules))
    )
    classified_df.filter("verdict = 'allow'").write.parquet(output)


def filter_quality(
    spark: SparkSession,
    docs: str,
    trusted: str,
    output: str,
    *,
    max_examples: int = 20_000,
) -> None:
    """Drop low-quality documents, using those whose doc_id is in the trusted table as positive examples."""
    corpus_df = spark.read.parquet(docs)
    model = quality.fit_quality_model(
        corpus_df, spark.read.parquet(trusted), max_examples
    )
    quality.drop_low_quality(corpus_df, model).write.parquet(output)


def dedup_lines(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
) -> None:
    """Deduplicate long lines shared by many documents, keeping each line in only one document."""
    line_dedup.drop_repeated_lines(
        spark.read.parquet(docs), min_chars, min_documents
    ).write.parquet(output)


def dedup_near(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    near_dedup.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, threshold
    ).write.parquet(output)


def dedup_substrings(
    spark: SparkSession, docs: str, output: str, *, length: int = 400
) -> None:
    """Remove duplicate byte sequences, and write each doc_id with its remaining text and removed spans."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        spark.read.parquet(docs), length
    )
    deduped_df.selectExpr(
        "doc_id", "make_valid_utf8(string(kept)) AS text", "spans"
    ).write.parquet(output)


def decontaminate(spark: SparkSession, docs: str, benchmark: str, output: str) -> None:
    """Drop documents that contain an item from a benchmark table with item_id and text columns."""
    decontamination.drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    docs: str,
    weights: str,
    output: str,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> None:
    """Mix sources using a table with source and weight columns, and partition the output by shard."""
    mixture = mixing.mix_sources(
        spark.read.parquet(docs),
        spark.read.parquet(weights),
        share,
        max_epochs,
        seed=seed,
    )
    mixture.passages().write.partitionBy("shard").parquet(output)


def search(
    spark: SparkSession, queries: str, corpus: str, output: str, *, k: int = 20
) -> None:
    """Find the top-k corpus rows by inner product for each query. Both tables have id and vector columns."""
    top_k(
        spark.read.parquet(queries), spark.read.parquet(corpus), k, skip_own_id=False
    ).write.parquet(output)


def index_trigrams(spark: SparkSession, docs: str, output: str) -> None:
    """Build a trigram index that can be reused across secret scans."""
    TrigramIndex.build(spark.read.parquet(docs), output)


def scan_secrets(spark: SparkSession, index: str, output: str) -> None:
    """List the documents in a trigram index that contain credentials, with the matching spans."""
    secret_scan.scan_secrets(TrigramIndex.open(spark, index)).filter(
        "size(spans) > 0"
    ).write.parquet(output)


def write_warc(
    spark: SparkSession,
    pages: str,
    crawled_at: str,
    output: str,
    *,
    pages_per_file: int = 20_000,
) -> None:
    """Archive pages as gzipped WARC files with the given ISO 8601 crawl timestamp."""
    warc.write_warc(spark.read.parquet(pages), output, crawled_at, pages_per_file)


def hash_replica(spark: SparkSession, replica: str, output: str) -> None:
    """Store the Merkle tree of a folder of WARC files, and print its root hash."""
    print(fixity.MerkleTree.build(spark, replica, output).root())


def audit_replicas(spark: SparkSession, trees: list[str], output: str) -> int:
    """Compare stored Merkle trees to find mismatched records. Exit with status 3 if there are any."""
    mismatches_df = fixity.audit(
        {folder: fixity.MerkleTree(spark, folder) for folder in trees}
    )
    mismatches_df.write.parquet(output)
    return 0 if mismatches_df.isEmpty() else _EXIT_REPLICA_MISMATCH


_COMMANDS = (
    filter_urls,
    filter_quality,
    dedup_lines,
    dedup_near,
    dedup_substrings,
    decontaminate,
    mix,
    search,
    index_trigrams,
    scan_secrets,
    write_warc,
    hash_replica,
    audit_replicas,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = build_session(f"chattermill {command.__name__}")
    # Fail fast: most operators compute before writing, so Spark's own path check could come hours later.
    if files.exists(spark, arguments["output"]):
        print(f"error: {arguments['output']} exists already", file=sys.stderr)
        return _EXIT_REJECTED
    return command(spark, **arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: keyword-only parameters are options, the rest are positional."""
    parser = argparse.ArgumentParser(
        prog="python -m chattermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="(%(default)s)",
                )
            else:
                subparser.add_argument(
                    parameter.name,
                    nargs="+" if parameter.annotation == list[str] else None,
                )
    return parser
