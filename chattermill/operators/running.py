"""Running sums and maxima over a global ordering, without moving all rows to a single partition.

Rows are range-partitioned into slices of roughly equal size. The first pass aggregates each slice; the
second runs a window function within each slice and combines it with the total of the preceding slices.
Boundaries are sampled from the full sort key, so a burst of rows with the same timestamp is split like
any other range. They affect only how work is distributed, never the result.

``order`` must name non-null BIGINT columns that together form a unique key.
"""

import itertools
import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermill.session import cores
from chattermill.storage.scratch import materialize_with_metrics

_ROWS_PER_SLICE = 2_000_000
_SLICES_PER_CORE = 4
# These two limits bound the data collected to the driver: the sampled keys and one total per slice.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16


def running_sum(
    rows: DataFrame, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of a non-null integer ``value``, including the current row."""
    sliced = with_slices(rows, order)
    totals = _collect_slice_totals(sliced, F.sum(value))
    prefix_sum = _lookup_by_slice(
        totals, itertools.accumulate(totals.values(), initial=0)
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.withColumn(name, prefix_sum + F.sum(value).over(window)).drop(
        "_slice"
    )


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``."""
    return running_sum(rows, order, F.lit(1), name)


def preceding_max(
    rows: DataFrame, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum of a non-null integer ``value`` over all preceding rows; null for the first row."""
    sliced = with_slices(rows, order)
    totals = _collect_slice_totals(sliced, F.max(value))
    prefix_max = _lookup_by_slice(
        totals, [None, *itertools.accumulate(totals.values(), max)]
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced.withColumn(
        name, F.greatest(prefix_max, F.max(value).over(window))
    ).drop("_slice")


def with_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Materialize the rows and add ``_slice``, a range ID that increases with ``order`` and is stable across passes."""
    df, metrics = materialize_with_metrics(rows, size=F.count("*"))
    row_count = max(metrics["size"], 1)
    num_slices = max(
        math.ceil(row_count / _ROWS_PER_SLICE),
        _SLICES_PER_CORE * cores(rows.sparkSession),
    )
    fraction = min(1.0, min(num_slices, _MAX_SLICES) * _SAMPLES_PER_SLICE / row_count)
    sample = sorted(df.select(*order).sample(fraction, seed=0).collect())
    boundaries = [
        key.asDict() for key in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    return _assign_slices(df, boundaries, order)


def _assign_slices(
    df: DataFrame, boundaries: list[dict], order: Sequence[str]
) -> DataFrame:
    """Set ``_slice`` to the number of sorted boundaries at or before each row, by binary search (one step per bit)."""
    keys_type = f"array<struct<{', '.join(f'{name}: bigint' for name in order)}>>"
    slice_id = F.col("_slice")
    sort_key = F.struct(*order)
    df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _collection_literal(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], keys_type
        )
        df = df.withColumn(
            "_slice",
            2 * slice_id
            + F.when(F.get(midpoints, slice_id) <= sort_key, 1).otherwise(0),
        )
    return df


def _collect_slice_totals(sliced: DataFrame, aggregate: Column) -> dict[int, int]:
    return dict(sorted(sliced.groupBy("_slice").agg(aggregate).collect()))


def _lookup_by_slice(slice_ids: Iterable[int], values: Iterable[int | None]) -> Column:
    value_by_slice = dict(zip(slice_ids, values))
    dense_values = [
        value_by_slice.get(slice_id)
        for slice_id in range(max(value_by_slice, default=0) + 1)
    ]
    return F.get(_collection_literal(dense_values, "array<bigint>"), F.col("_slice"))


def _collection_literal(values: list, data_type: str) -> Column:
    """Encode a large list as a single literal; ``F.lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
