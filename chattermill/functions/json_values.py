"""Expressions for JSON values stored as VARIANT, where SQL null means missing and JSON null is a value.

Each expression takes the name of a column or the path of a nested field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

_DECIMAL_PATTERN = r"\A\s*[+-]?\d+\.\d*\s*\z"
_SCIENTIFIC_NOTATION_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d{1,3}\s*\z"


def json_kind(col_name: str) -> Column:
    """Return the JSON type of a non-missing value: null, string, number, boolean, object or array."""
    # Detect objects with a cast, because schema_of_variant would infer the schema of every nested field.
    return F.expr(f"""
        CASE WHEN is_variant_null({col_name}) THEN 'null'
             WHEN try_cast({col_name} AS struct<any: variant>) IS NOT NULL THEN 'object'
             ELSE coalesce(
                 try_element_at(map('STR', 'string', 'BOO', 'boolean', 'ARR', 'array'),
                                left(schema_of_variant({col_name}), 3)),
                 'number')
        END""")


def as_text(col_name: str) -> Column:
    """Cast to string, mapping JSON null to ``"null"`` and objects and arrays to ``""``. Missing values stay null."""
    return F.expr(f"""
        CASE WHEN is_variant_null({col_name}) THEN 'null'
             WHEN substring_index(schema_of_variant({col_name}), '<', 1) IN ('OBJECT', 'ARRAY') THEN ''
             ELSE string({col_name})
        END""")


def as_integer(col_name: str) -> Column:
    """Cast a number or numeric string to BIGINT, truncating toward zero. Return 0 for other values or on overflow."""
    string_sql = f"string({col_name})"
    return F.expr(f"""
        coalesce(
            try_cast({string_sql} AS bigint),
            CASE WHEN {string_sql} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(substring_index({string_sql}, '.', 1) AS bigint)
                 WHEN {string_sql} RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}'
                     THEN try_cast(try_cast({string_sql} AS decimal(38, 18)) AS bigint)
            END,
            0)""")


def with_variant_leaves(data_type: DataType) -> DataType:
    """Replace every scalar type with VARIANT, preserving the nesting of structs and arrays."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_variant_leaves(data_type.elementType))
    return VariantType()


def as_declared_type(col_name: str, data_type: DataType) -> Column:
    """Convert a column of type ``with_variant_leaves(data_type)`` to ``data_type`` without type coercion.

    Leaves may be STRING, BIGINT or BOOLEAN. A JSON type mismatch sets only the affected leaf to null.
    """
    return F.expr(_declared_type_sql(col_name, data_type))


def _declared_type_sql(col_name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = [
            f"'{field.name}', {_declared_type_sql(f'{col_name}.`{field.name}`', field.dataType)}"
            for field in data_type
        ]
        return f"if({col_name} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({col_name}, item -> {_declared_type_sql('item', data_type.elementType)})"
    type_name = data_type.simpleString().upper()
    return f"if(schema_of_variant({col_name}) = '{type_name}', cast({col_name} AS {type_name}), NULL)"
