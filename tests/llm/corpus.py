"""Helpers for building small synthetic corpora and checking results."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.sources.tables import table_path
from tests.comparing import collect_sorted_rows

CONFLICTING_COLUMNS = (
    "row doc node key id size count digest score copies edit origin start slot block matches spans shard _place a.b"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bé dü an el or is".split()


def make_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(make_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that collide with operators' internal names."""
    fields = [field.split(" ", 1) for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    table = pa.table(
        {
            name: pa.array(values, arrow_types[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_statement(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match a DuckDB query."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "embeddings"):
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert collect_sorted_rows(actual_df) == sort_rows(expected.fetchall())
