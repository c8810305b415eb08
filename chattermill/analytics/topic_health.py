"""Diagnostics for the stored topic: profiling, data quality checks and the main job's filter funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermill.functions.json_values import json_kind
from chattermill.functions.text import split_words
from chattermill.functions.times import MINUTE_MS, floor_to
from chattermill.operators.json_objects import parse_variant
from chattermill.operators.lookups import broadcast_if_small
from chattermill.operators.messages import ENGLISH, parse_messages, with_status_id
from chattermill.operators.ranking import top_n_per_group
from chattermill.storage.scratch import materialize_with_metrics

_OFFSETS_PER_BLOCK = 1 << 14


def _arrival_ms() -> Column:
    return F.unix_millis("appended_at")


def get_latest_records(records: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` records with the highest offsets in each partition; ``position`` 1 is the latest.

    Offsets are ranked without payloads first, so only payloads near the end of each partition are sorted.
    """
    newest_first = [F.desc("log_offset"), F.desc("record_id")]
    ranked = top_n_per_group(
        records.drop("payload"), ["partition_id"], newest_first, size
    )
    cutoffs, metrics = materialize_with_metrics(
        ranked.groupBy("partition_id").agg(
            F.min("log_offset").alias("cutoff"), F.min("appended_at").alias("since")
        ),
        since_us=F.unix_micros(F.min("since")),
        size=F.count("*"),
    )
    # A literal bound enables predicate pushdown, so the scan skips older files and row groups.
    recent_records = records.filter(
        F.col("appended_at")
        >= F.timestamp_micros(F.lit(metrics["since_us"]).cast("bigint"))
    )
    candidates = recent_records.join(
        broadcast_if_small(cutoffs, metrics["size"]), "partition_id"
    ).filter("log_offset >= cutoff")
    latest_records = top_n_per_group(candidates, ["partition_id"], newest_first, size)
    return latest_records.select("partition_id", "log_offset", "position", "payload")


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, offset gaps, payload bytes and share of all records.

    Gaps are detected within blocks of offsets and then between blocks, so a heavily skewed topic
    partition is still processed by many tasks.
    """
    offsets = records.select(
        "partition_id",
        "log_offset",
        floor_to("log_offset", _OFFSETS_PER_BLOCK).alias("block"),
        F.zeroifnull(F.octet_length("payload")).alias("size"),
    )
    previous_offset = F.lag("log_offset").over(
        Window.partitionBy("partition_id", "block").orderBy("log_offset")
    )
    block_stats = (
        offsets.withColumn(
            "gap", F.greatest(F.col("log_offset") - previous_offset - 1, F.lit(0))
        )
        .groupBy("partition_id", "block")
        .agg(
            F.count("*").alias("records"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.count_if(F.col("gap") > 0).alias("gaps"),
            F.sum("gap").alias("missing"),
            F.max("gap").alias("largest"),
            F.sum("size").alias("size"),
        )
    )
    previous_offset = F.lag("last").over(
        Window.partitionBy("partition_id").orderBy("block")
    )
    partition_stats, metrics = materialize_with_metrics(
        block_stats.withColumn(
            "gap", F.greatest(F.col("first") - previous_offset - 1, F.lit(0))
        )
        .groupBy("partition_id")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            (F.sum("missing") + F.sum("gap")).alias("missing_offsets"),
            F.max(F.greatest("largest", "gap")).alias("largest_gap"),
            F.sum("size").alias("payload_bytes"),
        ),
        records=F.sum("records"),
    )
    return partition_stats.withColumn(
        "share", F.col("records") / (metrics["records"] or 1)
    )


def find_first_invalid_records(records: DataFrame) -> DataFrame:
    """Return the offset and reason of each partition's first invalid record, where a fail-fast consumer stops."""
    invalid_records = parse_messages(records).filter(F.isnotnull("reason"))
    first_invalid, metrics = materialize_with_metrics(
        invalid_records.groupBy("partition_id")
        .agg(
            F.min(F.struct("log_offset", "record_id", "reason")).alias("stop"),
            F.count("*").alias("bad_records"),
        )
        .select(
            "partition_id",
            F.col("stop.log_offset").alias("stop_offset"),
            "stop.reason",
            "bad_records",
        ),
        size=F.count("*"),
    )
    is_before_stop_offset = F.isnull("stop_offset") | (
        F.col("log_offset") < F.col("stop_offset")
    )
    return (
        records.select("partition_id", "log_offset")
        .join(
            broadcast_if_small(first_invalid, metrics["size"]), "partition_id", "left"
        )
        .groupBy("partition_id", "stop_offset", "reason")
        .agg(
            F.count_if(is_before_stop_offset).alias("good_before"),
            F.zeroifnull(F.max("bad_records")).alias("bad_records"),
        )
    )


def find_redeliveries(records: DataFrame) -> DataFrame:
    """Return duplicated status ids with their delivery and partition counts, first record and arrival time span."""
    records_with_id = with_status_id(records, "payload").filter(
        F.isnotnull("status_id")
    )
    partition_deliveries = records_with_id.groupBy("status_id", "partition_id").agg(
        F.count("*").alias("deliveries"),
        F.min(F.struct("appended_at", "record_id")).alias("first"),
        F.max("appended_at").alias("last_at"),
    )
    return (
        partition_deliveries.groupBy("status_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("partitions"),
            F.min("first")["record_id"].alias("first_record_id"),
            (
                F.unix_millis(F.max("last_at"))
                - F.unix_millis(F.min("first.appended_at"))
            ).alias("span_ms"),
        )
        .filter("deliveries > 1")
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile top-level and ``user`` fields by JSON type, with record counts and first and last arrival times."""
    messages = parse_variant(records, F.col("payload"), "message")
    scopes = F.create_map(
        F.lit("top"),
        F.col("message"),
        F.lit("user"),
        F.try_variant_get("message", "$.user", "variant"),
    )
    objects = messages.select(
        _arrival_ms().alias("arrival_ms"), F.explode(scopes).alias("scope", "object")
    )
    fields = objects.lateralJoin(
        records.sparkSession.tvf.variant_explode(F.col("object").outer())
    )
    return (
        fields.filter(F.isnotnull("key"))
        .groupBy("scope", F.col("key").alias("field"), json_kind("value").alias("kind"))
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
    )


def compute_filter_funnel(records: DataFrame) -> DataFrame:
    """Count the records that pass each of the main job's filters, per arrival minute."""
    is_countable = F.isnull("reason") & F.isnotnull("lang")
    return (
        parse_messages(records)
        .groupBy(floor_to(_arrival_ms(), MINUTE_MS).alias("minute_ms"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("reason")).alias("valid"),
            F.count_if(is_countable).alias("counted"),
            F.count_if(is_countable & F.col("lang_is_null")).alias("null_lang"),
            F.count_if(is_countable & (F.col("lang") == ENGLISH)).alias("english"),
            F.sum(F.when(is_countable, F.size(split_words("text"))).otherwise(0)).alias(
                "words"
            ),
        )
    )
