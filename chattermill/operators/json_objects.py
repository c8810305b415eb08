"""Parse schemaless JSON text once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chattermill.functions.json_values import with_variant_leaves

MALFORMED = "malformed"
NOT_OBJECT = "not_object"

_CORRUPT_RECORD_COLUMN = "_misfit_text"
# The parser accepts these scalars only when followed by whitespace, but this module ignores any trailing content.
_JSON_SCALAR_PATTERN = r"\A[ \t\r\n]*(true|false|null|-?\d)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst inlines a regular column's expression into every pushed-down filter. It does not
    inline generators, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def parse_variant(df: DataFrame, json_col: Column, name: str) -> DataFrame:
    """Add the leading JSON value of ``json_col`` as a VARIANT column, or null if there is none.

    Duplicate keys resolve to the last value. Spark supports this only through a session config, which
    is enabled here and left on because plans read it at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return evaluate_once(df, name, F.try_parse_json(json_col))


def parse_fields(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the keys in ``schema`` from the leading JSON object of ``json_col``, adding ``fields`` and ``json_fault``.

    ``fields`` mirrors ``schema`` with VARIANT leaves, which distinguishes a missing key (SQL null)
    from JSON null. If there is no object, ``fields`` is null and ``json_fault`` gives the reason.

    ``from_json`` skips unrequested keys and is more than twice as fast as parsing the full
    value. The few rows it rejects, either malformed or with a scalar in place of a nested
    object, fall back to a full parse to distinguish the two cases.
    """
    variant_schema = with_variant_leaves(schema)
    parse_schema = StructType(
        [*variant_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = evaluate_once(
        df, "_skimmed", F.from_json(json_col, parse_schema, _STRICT_JSON_OPTIONS)
    )
    with_fallback = parse_variant(
        parsed, F.col(f"_skimmed.{_CORRUPT_RECORD_COLUMN}"), "_whole"
    )
    matches_schema = F.expr(
        f"_skimmed IS NOT NULL AND _skimmed.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    fields = F.when(
        matches_schema, F.col("_skimmed").dropFields(_CORRUPT_RECORD_COLUMN)
    ).otherwise(F.col("_whole").try_cast(variant_schema))
    parse_error = F.expr(f"""
        CASE WHEN fields IS NOT NULL THEN NULL
             WHEN _whole IS NOT NULL OR _skimmed.{_CORRUPT_RECORD_COLUMN} RLIKE r'{_JSON_SCALAR_PATTERN}' THEN '{NOT_OBJECT}'
             ELSE '{MALFORMED}'
        END""")
    return (
        evaluate_once(with_fallback, "fields", fields)
        .withColumn("json_fault", parse_error)
        .drop("_skimmed", "_whole")
    )
