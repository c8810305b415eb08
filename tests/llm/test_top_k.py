import math
import random

import pytest

from chattermill.llm import queries, statements
from chattermill.llm.top_k import _pack_partitions, top_k
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_statement


def make_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"id bigint, vector array<{element_type}>"
    ).selectExpr("*", "1 AS shard", "2 AS score")


def brute_force(query_rows, corpus_rows, k):
    def filter_valid(rows):
        return [
            (i, tuple(v))
            for i, v in rows
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in set(filter_valid(query_rows)):
        dot_products = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid(corpus_rows)
            if i != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in dot_products
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("k", "tile_rows"), [(5, 8192), (5, 12), (500, 60)])
def test_top_k_matches_brute_force(spark, k, tile_rows):
    rng = random.Random(1)
    rows = [(n - 50, [rng.randint(-2, 2) for _ in range(3)]) for n in range(150)]
    rows += [(200 + n, [1, 1, 1]) for n in range(70)] + [(300, [2, 2, 2])] * 3
    rows += [
        (301, None),
        (302, [1, None, 1]),
        (None, [9, 9, 9]),
        (303, []),
        (304, [3]),
        (305, [1, 1, 1, 50]),
    ]
    rows += [
        (306, [2**31 + 1, 1, 0]),
        (307, [2**31 - 1, 3, 0]),
        (-(2**63), [-(2**62), 0, 0]),
        (308, [2**62, 5, 0]),
    ]
    query_rows = rows[::9] + rows[-14:]
    result = top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        k,
        tile_rows,
        fan_in=3,
    )
    assert collect_sorted_rows(result) == sorted(brute_force(query_rows, rows, k))


def test_short_vectors_are_not_padded_to_longest_vector(spark):
    rows = [(n, [n % 7 - 3, n % 11]) for n in range(3000)] + [
        (-1, [2] * 400_000),
        (-2, [1] * 300_000),
    ]
    corpus_df = make_vectors_df(spark, rows)
    query_rows = rows[:3] + rows[-2:]
    packed_df, _ = _pack_partitions(
        corpus_df.select("id", "vector"), "shard", k=4, most_rows=65536, wanted_parts=1
    )
    assert packed_df.selectExpr("sum(length(content))").first()[0] < 1_000_000
    assert collect_sorted_rows(
        top_k(make_vectors_df(spark, query_rows), corpus_df, 4)
    ) == sorted(brute_force(query_rows, rows, 4))


def test_scores_are_exact_at_dtype_boundaries_with_empty_partitions(spark):
    rows = list(enumerate([value] for value in (127, 128, -128, -129, 2**15, 2**31, 1)))
    assert collect_sorted_rows(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 9, 1)
    ) == sorted(brute_force(rows, rows, 9))
    doubles_df = make_vectors_df(
        spark, [(1, [1.0]), (2, [1e300]), (3, [70000.0]), (4, [0.1])], "double"
    )
    assert collect_sorted_rows(
        top_k(doubles_df.filter("id = 1"), doubles_df, 3, 1), "score"
    ) == [(0.1,), (70000.0,), (1e300,)]


def test_scores_float_vectors_and_skips_non_finite_vectors(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (1, [0.5, 1.0]),
            (2, [0.25, 0.0]),
            (3, [math.nan, 1.0]),
            (4, [-math.inf, 0.0]),
        ],
        "double",
    )
    assert collect_sorted_rows(
        top_k(vectors_df.filter("id != 2"), vectors_df, 9, skip_own_id=False)
    ) == [(1, 1, 1, 1.25), (1, 2, 2, 0.125)]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(single_df, empty_df, 3).collect()
        == top_k(empty_df, single_df, 3).collect()
        == top_k(single_df, single_df, 3).collect()
        == []
    )


def test_nearest_vectors_query_matches_sql(spark, data_dir):
    assert_matches_statement(
        queries.nearest_vectors(spark, data_dir), statements.NEAREST_VECTORS, data_dir
    )
