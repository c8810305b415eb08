"""LLM data queries over stored tables. Each takes a SparkSession and the directory containing ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    url_filter,
)
from chattermill.llm.secret_scan import BASE_RULES, scan_secrets
from chattermill.llm.top_k import top_k
from chattermill.llm.trigram_index import TrigramIndex
from chattermill.sources.tables import spread, table_path

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the third held out to evaluate the classifier."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(
        _documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the URL rule that matched."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), url_filter.compile_rules(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = decontamination.contamination_report(
        _documents(spark, data_dir), benchmark
    )
    return report.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a hash of the remaining text."""
    return substring_dedup.remove_repeated_substrings(
        _documents(spark, data_dir), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out from training."""
    docs = _documents(spark, data_dir)
    score = quality.fit_quality_model(docs, trusted_documents(spark, data_dir)).score(
        spark, F.col("text")
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding id, after quantising to steps of 1/64."""
    quantised = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", f"{quantised} AS vector"
    )
    return top_k(vectors.filter("id % 20 = 0"), vectors, k=20).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters shared by 5+ documents and return per-document counts and a text hash."""
    report = line_dedup.line_report(
        _documents(spark, data_dir), min_chars=40, min_documents=5
    )
    return report.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mix the same size as the corpus."""
    docs = _documents(spark, data_dir)
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    ).usage()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a hash of those spans, and the spans from all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(TrigramIndex.build(_documents(spark, data_dir))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
