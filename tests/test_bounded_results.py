"""Check that approximate and nondeterministic query results stay within their expected bounds."""

import random
from collections import Counter

import pytest

from chattermill.analytics.estimates import (
    build_author_sketches,
    find_heavy_hitters,
    estimate_reach,
)
from chattermill.plans.accounts import approx_distinct_authors
from chattermill.plans.feed import stream_ingest_metrics
from chattermill.plans.statements import load_bounds_statement
from chattermill.plans.streams import stream_lang_counts_live
from chattermill.plans.watermarks import approx_arrival_delay_quantiles
from tests.builders import make_df
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[tuple], num_key_columns: int) -> dict:
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def query_exact_results(
    data_dir: str, num_key_columns: int, statement_name: str
) -> dict:
    return index_by_key(
        connect_duckdb(data_dir).sql(load_bounds_statement(statement_name)).fetchall(),
        num_key_columns,
    )


def assert_totals_equal_and_estimates_near(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, (total, distinct) in exact.items():
        assert (
            estimates[key] == (total, pytest.approx(distinct, rel=0.05))
            and estimates[key][1] >= 1
        )


def assert_heavy_hitters_within_bounds(estimates: dict, exact: dict) -> None:
    assert estimates.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.005 * total
    }
    for key, (estimate, total_words) in estimates.items():
        n, total = exact[key]
        assert (
            total_words == total
            and n >= 0.003 * total
            and abs(estimate - n) <= 0.001 * total
        )


def test_heavy_hitters_within_bounds_when_vocabulary_exceeds_sketch_size(spark):
    counts = Counter({f"w{n}": n for n in range(250, 600, 10)})
    counts.update(f"rare{n}" for n in range(100_000 - counts.total()))
    words = random.Random(1).sample(list(counts.elements()), 100_000)
    texts_df = make_df(
        spark,
        "event_ms bigint, text string",
        [(0, " ".join(words[n::50])) for n in range(50)],
    )
    exact = {(0, word): (n, 100_000) for word, n in counts.items()}
    assert_heavy_hitters_within_bounds(
        index_by_key(
            collect_sorted_rows(find_heavy_hitters(texts_df.repartition(8))), 2
        ),
        exact,
    )


def test_approx_distinct_authors_within_bounds(spark, folder):
    estimates = index_by_key(
        collect_sorted_rows(approx_distinct_authors(spark, folder)), 3
    )
    assert_totals_equal_and_estimates_near(
        estimates, query_exact_results(folder, 3, "distinct_authors")
    )


def test_author_active_in_multiple_minutes_is_counted_once(spark):
    posts_df = spark.range(600_000).selectExpr(
        "id % 200000 user_id", "id timestamp_ms", "struct('en' lang) author"
    )
    total = (
        estimate_reach(build_author_sketches(posts_df)).filter("grain = 'all'").first()
    )
    assert (total.messages, total.authors) == (
        600_000,
        pytest.approx(200_000, rel=0.05),
    )


def test_author_estimates_ignore_row_order_and_duplicates(spark):
    posts_df = spark.range(20_000).selectExpr(
        "id user_id", "id * 50 timestamp_ms", "struct('en' lang) author"
    )
    baseline_df, shuffled_df = (
        estimate_reach(build_author_sketches(df).repartition(n))
        for df, n in [(posts_df, 1), (posts_df.union(posts_df), 3)]
    )
    assert collect_sorted_rows(baseline_df.drop("messages")) == collect_sorted_rows(
        shuffled_df.drop("messages")
    )


def test_arrival_delay_quantiles_within_bounds(spark, folder):
    exact = query_exact_results(folder, 2, "sorted_arrival_delays")
    estimates = index_by_key(
        collect_sorted_rows(approx_arrival_delay_quantiles(spark, folder)), 2
    )
    assert estimates.keys() == exact.keys()
    for key, (count, max_delay, *quantiles) in estimates.items():
        (delays,) = exact[key]
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            acceptable_delays = [
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - probability * count) <= 0.002 * count + 1
            ]
            assert quantile in acceptable_delays


def test_live_stream_drops_only_late_records(spark, folder):
    bounds = query_exact_results(folder, 2, "timely_and_total_counts")
    counts = index_by_key(
        collect_sorted_rows(stream_lang_counts_live(spark, folder)), 2
    )
    assert counts.keys() <= bounds.keys() and (0,) not in counts.values()
    for key, (on_time_count, total_count) in bounds.items():
        assert on_time_count <= counts.get(key, (0,))[0] <= total_count


def test_ingest_metrics_sum_across_batches(spark, folder):
    [(*totals, num_batches, kept_per_s)] = collect_sorted_rows(
        stream_ingest_metrics(spark, folder)
    )
    assert tuple(totals) == query_exact_results(folder, 0, "feed_totals")[()]
    assert num_batches >= 2 and kept_per_s > 0
