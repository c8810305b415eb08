"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in exprs.items()]
