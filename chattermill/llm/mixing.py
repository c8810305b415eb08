"""Weighted source mixing using only DataFrame operations.

Each source's documents are concatenated in random order and split into blocks with a fixed word count. Each source
contributes an exact quota of blocks. The quotas are split over a binary tree of output shards, with a multivariate
hypergeometric draw at each node, so shards are evenly sized and have the same source distribution as after a global
shuffle. Each shard then takes a disjoint range of every source's permuted blocks and shuffles them locally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermill.llm.documents import WORD_PATTERN, deduplicate_by_row_key, row_key
from chattermill.llm.sampling import count_sampled_before, permute_index
from chattermill.operators.running import with_row_number, running_sum
from chattermill.session import cores
from chattermill.storage.scratch import (
    Workspace,
    materialize,
    materialize_with_metrics,
    workspace,
)

_LEVELS_PER_CHECKPOINT = 4
_PASSAGE_SQL = "if(n_words = size, text, array_join(slice(words, int(first_word + 1), int(n_words)), ''))"


@dataclass(frozen=True)
class MixPlan:
    """A block-level sampling plan for a data mix. No text is shuffled until ``passages`` is evaluated.

    ``sources`` holds each source's size and target, ``layout`` each document's word offset within its source, and
    ``draws`` the block assigned to each position of each shard.
    """

    docs: DataFrame
    block_words: int
    sources: DataFrame
    layout: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = F.sum(F.greatest("n_words", F.lit(0))).alias("taken")
        by_row = (
            self._pieces("left")
            .groupBy("serial", "row.doc_id", "size", "origin")
            .agg(sampled_words)
        )
        return by_row.join(self.sources, "origin").select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def passages(self) -> DataFrame:
        """Return the mixed text, partitioned by shard and sorted, with one row per document span in a block.

        The columns are ``shard``, ``position`` (of the block in the shard), ``offset`` (in the block), ``doc_id``,
        ``source``, ``epoch``, ``first_word`` (in the document), ``n_words`` and ``text``.
        """
        span = F.struct(
            "shard",
            "position",
            "offset",
            "origin.source",
            "epoch",
            "first_word",
            "n_words",
        )
        spans_by_doc = (
            self._pieces("inner").filter("n_words > 0").groupBy("serial", "row", "size")
        )
        texts = deduplicate_by_row_key(
            self.docs.select(row_key(), "text"), F.col("row")
        )
        words = F.regexp_extract_all(
            "text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        )
        return (
            texts.join(spans_by_doc.agg(F.collect_list(span).alias("places")), "row")
            .withColumn(
                "words",
                F.when(F.expr("exists(places, place -> place.n_words < size)"), words),
            )
            .select("row.doc_id", "size", "text", "words", F.inline("places"))
            .withColumn("text", F.expr(_PASSAGE_SQL))
            .select(
                "shard",
                "position",
                "offset",
                "doc_id",
                "source",
                "epoch",
                "first_word",
                "n_words",
                "text",
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "position", "offset")
        )

    def _pieces(self, how: str) -> DataFrame:
        """Join each document to every sampled block it overlaps, and compute the overlapping word span."""
        block_words = self.block_words
        block_ids_sql = f"if(size > 0, sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}), array(-1 - serial))"
        # The draws table scales with the corpus, but is so compact on disk that Spark might broadcast it without a hint.
        draws = self.draws.hint("shuffle_hash")
        spans = self.layout.withColumn("block", F.explode(F.expr(block_ids_sql))).join(
            draws, ["origin", "block"], how
        )
        begin = F.greatest("start", F.col("block") * block_words)
        end = F.least(
            F.col("start") + F.col("size"),
            F.col("block") * block_words + F.coalesce("words", F.lit(0)),
        )
        return spans.withColumns(
            {
                "offset": begin - F.col("block") * block_words,
                "first_word": begin - F.col("start"),
                "n_words": end - begin,
            }
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    ranked = with_row_number(
        sorted_sources.withColumn("order", F.monotonically_increasing_id()),
        ["order"],
        "rank",
    )
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(pattern)), pattern_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated across ``source`` values by ``weights``.

    A document's size is its word count, split on ASCII whitespace; a null text has size 0. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. The mix samples exactly the
    rounded target from each source, without replacement within an epoch.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Duplicate rows count
    separately. The plan is deterministic for the same rows and ``seed``, regardless of partitioning.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    with workspace(docs.sparkSession) as work:
        doc_sizes = work.store(docs.select(row_key(), source_key, word_count))
        totals = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        source_weights = weights.groupBy(source_key).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = work.store(
            totals.join(source_weights, "origin", "left").withColumn(
                "weight", F.greatest("weight", F.lit(0))
            )
        )

        words_per_weight = _solve_words_per_weight(weighted, share, max_epochs)
        targets = weighted.withColumn(
            "target",
            F.least(
                F.col("source_size") * max_epochs, F.col("weight") * words_per_weight
            ),
        )
        sources, metrics = materialize_with_metrics(
            _with_quota(targets, block_words), blocks=F.sum("quota")
        )
        draw_ranges = split_quotas(
            work,
            sources.select("origin", "quota"),
            metrics["blocks"] or 0,
            shard_blocks,
            seed,
        )
        layout = materialize(_with_start_offsets(doc_sizes, sources, seed))
        return MixPlan(
            docs,
            block_words,
            sources,
            layout,
            materialize(_sample_blocks(draw_ranges, sources, block_words, seed)),
        )


def _solve_words_per_weight(sources: DataFrame, share: float, max_epochs: int) -> float:
    """Solve for words per unit weight by water-filling, until the uncapped sources cover the remaining budget."""
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        )
        next_level = sources.select(
            F.try_divide(remaining_words, uncapped_weight.cast("double"))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_quota(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``wanted`` (rounded word target), ``per_epoch`` (blocks per epoch) and ``quota`` (blocks to sample)."""
    size_sql = "greatest(source_size, 1)"
    return sources.selectExpr(
        "*",
        "bigint(round(target)) AS wanted",
        f"(source_size + {block_words - 1}) DIV {block_words} AS per_epoch",
        f"wanted DIV {size_sql} * per_epoch + (wanted % {size_sql} + {block_words - 1}) DIV {block_words} AS quota",
    )


def _with_start_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the ``start`` word offset. A source of n documents is hashed into sqrt(n) buckets to avoid task skew."""
    bucketed = doc_sizes.join(
        sources.select("origin", "documents"), "origin"
    ).selectExpr(
        "row",
        "origin",
        "size",
        f"xxhash64({seed}, row) AS lot",
        "pmod(lot, ceil(sqrt(documents))) AS cell",
    )
    # Duplicate rows all hash to the same bucket, so collapse them here and expand them after assigning offsets.
    row_counts = bucketed.groupBy("origin", "cell", "lot", "row", "size").count()
    word_count = F.col("size") * F.col("count")
    buckets = row_counts.groupBy("origin", "cell").agg(F.sum(word_count).alias("words"))
    bucket_start = F.sum("words").over(
        Window.partitionBy("origin").orderBy("cell")
    ) - F.col("words")
    offset_in_bucket = (
        F.sum(word_count).over(
            Window.partitionBy("origin", "cell").orderBy("lot", "row")
        )
        - word_count
    )
    with_offsets = row_counts.join(
        buckets.select("origin", "cell", bucket_start.alias("cell_start")),
        ["origin", "cell"],
    )
    return (
        with_offsets.select(
            "row",
            "origin",
            "size",
            "count",
            (F.col("cell_start") + offset_in_bucket).alias("start"),
        )
        .withColumn("batch", F.explode(F.expr("sequence(0L, count - 1, 65536L)")))
        .withColumn(
            "copy",
            F.explode(F.expr("sequence(batch, least(batch + 65535, count - 1))")),
        )
        .selectExpr(
            "row",
            "origin",
            "size",
            "start + copy * size AS start",
            "monotonically_increasing_id() AS serial",
        )
    )


def split_quotas(
    work: Workspace, quotas: DataFrame, num_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` across shards, returning ``shard``, ``origin``, ``first_draw`` and ``count``.

    The quotas must sum to ``num_blocks``. Each tree node covers the shard range ``[low, high)`` and orders its
    ``total`` blocks by source. Each row holds one source's block range ``[begin, end)`` within a node.
    """
    num_shards = max(math.ceil(num_blocks / shard_blocks), 1)
    hashed_quotas = quotas.filter("quota > 0").selectExpr(
        "*", "xxhash64(origin) AS lot", "xxhash64(1, origin) AS tie"
    )
    nodes = running_sum(
        hashed_quotas, ["lot", "tie"], F.col("quota"), "end"
    ).selectExpr(
        "origin",
        "0L AS low",
        f"{num_shards}L AS high",
        f"{num_blocks}L AS total",
        "end - quota AS begin",
        "end",
        "0L AS first_draw",
    )
    base_size, remainder = divmod(num_blocks, num_shards)
    left_count_sql = count_sampled_before("edge", "total", "room", f"{seed}, low, high")
    children_sql = """inline(array(
        struct(low, middle AS high, room AS total, gone[0] AS begin, gone[1] AS end, first_draw),
        struct(middle AS low, high, total - room AS total, begin - gone[0] AS begin, end - gone[1] AS end,
            first_draw + gone[1] - gone[0] AS first_draw)))"""
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_CHECKPOINT == 0:
            nodes = work.store(nodes).repartition(
                cores(quotas.sparkSession), "low", "origin"
            )
        nodes = (
            nodes.withColumn("middle", F.expr("(low + high + 1) DIV 2"))
            .withColumn(
                "room",
                F.expr(
                    f"(middle - low) * {base_size} + least(middle, {remainder}) - least(low, {remainder})"
                ),
            )
            .withColumn(
                "gone",
                F.expr(f"transform(array(begin, end), edge -> {left_count_sql})"),
            )
            .selectExpr("origin", children_sql)
            .filter("end > begin")
        )
    return work.store(
        nodes.selectExpr("low AS shard", "origin", "first_draw", "end - begin AS count")
    )


def _sample_blocks(
    draw_ranges: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return ``shard``, ``position``, ``origin``, ``epoch``, ``block`` and ``words`` (sampled prefix length) per draw.

    Each epoch uses its own permutation of a source's full blocks, followed by the trailing partial block.
    A source's final draw is truncated to meet its target.
    """
    full_blocks_sql = f"(source_size DIV {block_words})"
    remaining_words_sql = (
        f"least(source_size, wanted - epoch * source_size) - slot * {block_words}"
    )
    permuted_block_sql = permute_index(
        "slot", full_blocks_sql, f"{seed}, origin, epoch"
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "origin", "draw"), "origin", "draw"
    )
    return (
        draw_ranges.join(sources, "origin")
        .repartition(cores(sources.sparkSession), "shard")
        .withColumn(
            "draw", F.explode(F.expr("sequence(first_draw, first_draw + count - 1)"))
        )
        .withColumn("position", F.row_number().over(shuffle_window) - 1)
        .withColumns(
            {"epoch": F.expr("draw DIV per_epoch"), "slot": F.expr("draw % per_epoch")}
        )
        .withColumn(
            "block", F.expr(f"if(slot < {full_blocks_sql}, {permuted_block_sql}, slot)")
        )
        .withColumn("words", F.expr(f"least({block_words}, {remaining_words_sql})"))
        .select("shard", "position", "origin", "epoch", "block", "words")
    )
