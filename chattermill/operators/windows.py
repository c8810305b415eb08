"""Batch aggregations over epoch-aligned event-time windows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermill.functions.columns import ColumnOrName, to_column
from chattermill.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    is_valid_event_time,
)

_WINDOWS_PER_MASK = 12
_LOOKBACKS_PER_BLOCK = 32


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of length ``size_ms`` that start at every multiple of ``slide_ms``.

    A *pane* is the interval between consecutive window starts. A window's *label* is the start of its last pane.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms or self.size_ms % self.slide_ms:
            raise ValueError(
                f"a window of {self.size_ms} ms cannot slide by {self.slide_ms} ms"
            )

    @property
    def panes(self) -> int:
        """The number of panes per window, which is also the number of windows containing any timestamp."""
        return self.size_ms // self.slide_ms

    def last_start(self, time_ms: ColumnOrName) -> Column:
        """Return the start of the latest window containing the timestamp, which is also the start of its pane."""
        return floor_to(time_ms, self.slide_ms)

    def first_start(self, time_ms: ColumnOrName) -> Column:
        """Return the start of the earliest window containing the timestamp."""
        return self.last_start(time_ms) - (self.size_ms - self.slide_ms)

    def label(self, start_ms: ColumnOrName) -> Column:
        """Return the label of the window starting at ``start_ms``."""
        return to_column(start_ms) + (self.size_ms - self.slide_ms)

    def missed(self, time_ms: ColumnOrName, watermark_ms: Column) -> Column:
        """Count the windows containing the timestamp whose last millisecond is at or before the watermark."""
        panes_behind = (
            self.last_start(watermark_ms + 1) - self.last_start(time_ms)
        ) / self.slide_ms
        return F.least(F.greatest(panes_behind, F.lit(0)), F.lit(self.panes)).cast(
            "int"
        )


def tumbling_windows(size_ms: int) -> SlidingWindows:
    """Create contiguous, non-overlapping windows."""
    return SlidingWindows(size_ms, size_ms)


LANGUAGE_WINDOWS = tumbling_windows(10 * SECOND_MS)
WORD_WINDOWS = SlidingWindows(MINUTE_MS, 10 * SECOND_MS)


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    missed_windows: Column | None = None,
) -> DataFrame:
    """Count rows per ``event_ms`` window and key, returning ``window_start_ms``, the keys and ``n``.

    Each row is excluded from its earliest ``missed_windows`` windows. Rows failing ``is_valid_event_time`` are dropped.

    Window membership is encoded as a bitmask to avoid duplicating each row per window. Each key has one
    row of counters per block of consecutive windows, which is exploded after the only shuffle.
    """
    if windows.panes == 1 and missed_windows is None:
        window_start = windows.last_start("event_ms").alias("window_start_ms")
        return (
            events.filter(is_valid_event_time("event_ms"))
            .groupBy(window_start, *keys)
            .agg(F.count("*").alias("n"))
        )
    return _count_bits(
        _with_window_masks(events, windows, missed_windows), keys, windows
    )


def window_distinct_counts(
    events: DataFrame, keys: Sequence[str], distinct_col: str, windows: SlidingWindows
) -> DataFrame:
    """Like ``window_counts``, but ``n`` is the exact distinct count of ``distinct_col``."""
    merged = (
        _with_window_masks(events, windows)
        .groupBy("_block", *keys, distinct_col)
        .agg(F.bit_or("_mask").alias("_mask"))
    )
    return _count_bits(merged, keys, windows)


def _with_window_masks(
    events: DataFrame, windows: SlidingWindows, missed_windows: Column | None = None
) -> DataFrame:
    """Explode each event into one row per ``_block`` it overlaps, with a ``_mask`` of its windows in that block."""
    slide_ms = windows.slide_ms
    block_ms = _WINDOWS_PER_MASK * windows.slide_ms
    first_start = windows.first_start("event_ms")
    if missed_windows is not None:
        first_start += missed_windows.cast("bigint") * slide_ms
    blocks = F.sequence(
        floor_to("_first_ms", block_ms), floor_to("_last_ms", block_ms), F.lit(block_ms)
    )
    low_bit = f"int(greatest((_first_ms - _block) div {slide_ms}, 0))"
    high_bit = (
        f"int(least((_last_ms - _block) div {slide_ms}, {_WINDOWS_PER_MASK - 1}))"
    )
    return (
        events.filter(is_valid_event_time("event_ms"))
        .withColumns(
            {"_first_ms": first_start, "_last_ms": windows.last_start("event_ms")}
        )
        .withColumn(
            "_block", F.explode(F.when(F.expr("_first_ms <= _last_ms"), blocks))
        )
        .withColumn(
            "_mask", F.expr(f"shiftleft(2, {high_bit}) - shiftleft(1, {low_bit})")
        )
    )


def _count_bits(
    masks: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    counters = ", ".join(
        f"sum(shiftright(_mask, {bit}) & 1)" for bit in range(_WINDOWS_PER_MASK)
    )
    return (
        masks.groupBy("_block", *keys)
        .agg(F.expr(f"array({counters}) AS counters"))
        .select("_block", *keys, F.posexplode("counters").alias("bit", "n"))
        .filter("n > 0")
        .select(
            F.expr(f"_block + bigint(bit) * {windows.slide_ms} AS window_start_ms"),
            *keys,
            "n",
        )
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    spans: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Add a per-key trailing sum of ``value`` for each ``name: (min_lag, max_lag)`` in ``spans``.

    Both bounds are inclusive, and an empty range sums to 0. ``order_col`` is split into blocks, each
    with a copy of the previous block's tail, so no task needs a key's full history.
    """
    lookback = max(max_lag for _, max_lag in spans.values())
    block_size = lookback * _LOOKBACKS_PER_BLOCK
    current_block = floor_to(order_col, block_size)
    overlap_block = floor_to(F.col(order_col) + lookback, block_size)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)

    def cumulative_sum(lag: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, -lag)
            ),
            F.lit(0),
        )

    # Subtract cumulative sums: Spark recomputes a sliding frame for every row but updates a growing one incrementally.
    sums = {
        name: cumulative_sum(min_lag) - cumulative_sum(max_lag + 1)
        for name, (min_lag, max_lag) in spans.items()
    }
    return (
        df.withColumn(
            "_block", F.explode(F.array_distinct(F.array(current_block, overlap_block)))
        )
        .withColumns(sums)
        .filter(F.col("_block") == current_block)
        .drop("_block")
    )
