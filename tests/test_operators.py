"""Tests comparing the operators with plain Python reference implementations on skewed data."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chattermill.operators.lookups import build_lookup
from chattermill.operators.ranking import top_n_per_group
from chattermill.operators.running import (
    with_row_number,
    preceding_max,
    running_sum,
    with_slices,
)
from chattermill.operators.windows import (
    SlidingWindows,
    trailing_sums,
    window_counts,
    window_distinct_counts,
)
from chattermill.session import scoped_conf
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

WINDOW_SPECS = [SlidingWindows(10, 10), SlidingWindows(60, 10), SlidingWindows(280, 7)]


@pytest.fixture
def rng():
    return random.Random(7)


def generate_events(rng) -> list[tuple]:
    return [
        (rng.randint(-400, 400), rng.choice("aabc"), rng.randrange(4))
        for _ in range(300)
    ]


def get_window_starts(event_ms: int, windows: SlidingWindows) -> list[int]:
    return [
        start
        for start in range(event_ms - windows.size_ms + 1, event_ms + 1)
        if start % windows.slide_ms == 0
    ]


@pytest.mark.parametrize("windows", WINDOW_SPECS)
def test_window_counts_exclude_missed_windows(spark, rng, windows):
    rows = generate_events(rng)
    expected = Counter(
        (start, key)
        for event_ms, key, missed_count in rows
        for start in get_window_starts(event_ms, windows)[missed_count:]
    )
    counts_df = window_counts(
        make_df(spark, "event_ms bigint, key string, m int", rows),
        ["key"],
        windows,
        F.col("m"),
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS)
def test_distinct_counts_include_each_value_once_per_window(spark, rng, windows):
    rows = generate_events(rng)
    distinct_rows = {
        (start, key, value)
        for event_ms, key, value in rows
        for start in get_window_starts(event_ms, windows)
    }
    expected = Counter((start, key) for start, key, _ in distinct_rows)
    counts_df = window_distinct_counts(
        make_df(spark, "event_ms bigint, key string, m int", rows),
        ["key"],
        "m",
        windows,
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_window_is_missed_once_watermark_reaches_its_last_millisecond(spark):
    windows = SlidingWindows(60, 10)
    rows = list(itertools.product([-11, -10, 0, 9], [None, *range(-20, 70)]))
    expected = [
        sum(
            watermark is not None and start + 59 <= watermark
            for start in get_window_starts(event_ms, windows)
        )
        for event_ms, watermark in rows
    ]
    missed_df = make_df(spark, "time bigint, mark bigint", rows).select(
        windows.missed("time", F.col("mark"))
    )
    assert [count for (count,) in missed_df.collect()] == expected


@pytest.mark.parametrize(("size", "slide"), [(60, 0), (60, 7), (10, 60)])
def test_window_size_must_be_a_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="cannot slide"):
        SlidingWindows(size, slide)


def test_trailing_sums_span_block_boundaries(spark, rng):
    rows = generate_events(rng)
    expected = [
        (
            event_ms,
            key,
            n,
            sum(
                other_n
                for other_ms, other_key, other_n in rows
                if other_key == key and 2 <= event_ms - other_ms <= 5
            ),
        )
        for event_ms, key, n in rows
    ]
    sums_df = trailing_sums(
        make_df(spark, "at bigint, key string, n int", rows),
        ["key"],
        "at",
        F.col("n"),
        {"s": (2, 5)},
    )
    assert collect_sorted_rows(sums_df) == sorted(expected)


def test_running_aggregates_follow_global_order_across_slices(spark, rng):
    rows = [
        (rng.choice([0, rng.randint(-50, 50)]), row_id, rng.randint(-99, 99))
        for row_id in range(2000)
    ]
    values = [value for _, _, value in sorted(rows)]
    result_df = with_row_number(
        make_df(spark, "time bigint, id bigint, value bigint", rows),
        ["time", "id"],
        "place",
    )
    result_df = running_sum(result_df, ["time", "id"], F.col("value"), "total")
    result_df = preceding_max(result_df, ["time", "id"], F.col("total"), "peak")
    totals = list(itertools.accumulate(values))
    expected = zip(
        itertools.count(1), totals, [None, *itertools.accumulate(totals, max)]
    )
    assert collect_sorted_rows(result_df, "place", "total", "peak") == list(expected)


def test_slices_stay_balanced_when_half_the_rows_share_a_timestamp(spark):
    skewed_df = spark.range(200_000).selectExpr("if(id % 2 = 0, 7L, id) AS time", "id")
    sizes = [
        size
        for _, size in collect_sorted_rows(
            with_slices(skewed_df, ["time", "id"]).groupBy("_slice").count()
        )
    ]
    assert len(sizes) > 2 and max(sizes) < 3 * sum(sizes) / len(sizes)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, rng):
    rows = generate_events(rng)
    times_by_key = defaultdict(list)
    for event_ms, key, _ in sorted(rows):
        times_by_key[key].append(event_ms)
    top_df = top_n_per_group(
        make_df(spark, "time bigint, key string, n int", rows).repartition(4),
        ["key"],
        ["time"],
        3,
    )
    assert collect_sorted_rows(top_df, "key", "position", "time") == [
        (k, n + 1, times_by_key[k][n]) for k in "abc" for n in range(3)
    ]
    assert (
        "row_number(), 3, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_skew_join_optimization_applies_to_lookup_but_not_plain_aggregate(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 7) AS key"
    )

    def uses_skew_join(lookup_df) -> bool:
        joined_df = skewed_df.join(lookup_df, "key").agg(F.sum("id"), F.max("count"))
        assert joined_df.collect()[0][1] == 90_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    with scoped_conf(spark, skew_join_conf):
        assert uses_skew_join(build_lookup(skewed_df, ["key"], count=F.count("*")))
        assert not uses_skew_join(skewed_df.groupBy("key").count())
