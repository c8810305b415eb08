"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Usage: ``spark-submit corpus_pipeline.py <input directory> <new output directory>``. The input tables are ``documents``,
``labels`` and ``benchmark``. Each stage's output is materialized as Parquet in the shared directory for the next stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.llm import decontamination, line_dedup, mixing, near_dedup, quality
from chattermill.llm.queries import SOURCE_WEIGHTS, read_corpus_table, trusted_documents
from chattermill.session import build_session
from chattermill.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and trusted labels, then filter out low-quality documents."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, trusted_documents(spark, sf_dir))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents, keeping each in one, and recompute ``n_chars``."""
    deduped_docs = line_dedup.drop_repeated_lines(docs, min_chars=40, min_documents=5)
    return deduped_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages of a source-weighted mix sized to the remaining word count, sharded in training order."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).passages()


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Edge-case rows are handled as documented by each operator. Empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    mix = run(build_session("corpus-pipeline"), sys.argv[1]).repartition("shard")
    mix.sortWithinPartitions("shard", "position", "offset").write.partitionBy(
        "shard"
    ).parquet(sys.argv[2])
