"""An inverted index of all trigrams in a corpus, built using only DataFrame operations.

The index is independent of the search patterns, so it can be reused for any set of regexes. Documents are numbered
densely, and each posting is a 64-bit mask over a block of 64 documents. This spreads even the most frequent trigram
across all blocks and reduces posting intersection to bitwise operations.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.llm.trigram_query import MATCH_ALL, AllOf, Query, trigrams_in
from chattermill.storage.scratch import create_session_folder

_POSITIONS_PER_BATCH = 65536


@dataclass(frozen=True)
class TrigramIndex:
    """A trigram index backed by two tables.

    ``documents`` has ``slot``, ``doc_id`` and ``text``; ``postings`` has ``trigram``, ``block`` and ``mask``.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "TrigramIndex":
        """Index the byte trigrams of the lowercased texts and write the index to a new folder (temporary by default).

        Each row gets a unique ``slot``, and null text is stored as an empty string.
        """
        spark = docs.sparkSession
        folder = folder or create_session_folder(spark, "trigrams")
        numbered = docs.selectExpr(
            "monotonically_increasing_id() AS slot",
            "doc_id",
            "coalesce(text, '') AS text",
        )
        numbered.write.parquet(f"{folder}/documents", compression="zstd")
        last_position = (
            f"least(stretch + {_POSITIONS_PER_BATCH - 1}, length(bytes) - 2)"
        )
        postings = (
            spark.read.parquet(f"{folder}/documents")
            .selectExpr(
                "slot DIV 64 AS block",
                "shiftleft(1L, int(slot % 64)) AS bit",
                "binary(lower(text)) AS bytes",
            )
            .withColumn(
                "stretch",
                F.explode(
                    F.expr(
                        f"sequence(1, greatest(length(bytes), 1), {_POSITIONS_PER_BATCH})"
                    )
                ),
            )
            .filter("stretch <= length(bytes) - 2")
            .withColumn(
                "place", F.explode(F.expr(f"sequence(stretch, {last_position})"))
            )
            .groupBy(F.expr("substring(bytes, place, 3) AS trigram"), "block")
            .agg(F.bit_or("bit").alias("mask"))
        )
        postings.sortWithinPartitions("trigram", "block").write.parquet(
            f"{folder}/postings", compression="zstd"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TrigramIndex":
        """Load an existing index from ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/documents"),
            spark.read.parquet(f"{folder}/postings"),
        )

    def candidates(self, queries: Sequence[Query]) -> DataFrame:
        """Return all documents with a boolean ``candidate`` array indicating which trigram queries each one matches."""
        query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
        block_masks = (
            self.postings.filter(
                F.col("trigram").isin([trigram.encode() for trigram in query_trigrams])
            )
            .groupBy("block")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(string(trigram), mask))) AS postings"
                )
            )
            .select("block", F.array(*map(_query_bitmask, queries)).alias("masks"))
        )
        candidate_flags = [
            (
                F.lit(True)
                if query == MATCH_ALL
                else F.expr(f"bit_get(masks[{i}], int(slot % 64)) <=> 1")
            )
            for i, query in enumerate(queries)
        ]
        docs_with_masks = self.documents.join(
            block_masks, F.expr("slot DIV 64 = block"), "left"
        )
        return docs_with_masks.select(
            "doc_id", "text", F.array(*candidate_flags).alias("candidate")
        )


def _query_bitmask(query: Query) -> Column:
    """Return the bitmask of documents in a block that match ``query``."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    combine, identity = (
        (Column.bitwiseAND, -1) if isinstance(query, AllOf) else (Column.bitwiseOR, 0)
    )
    return functools.reduce(
        combine, map(_query_bitmask, query.parts), F.lit(identity).cast("bigint")
    )
