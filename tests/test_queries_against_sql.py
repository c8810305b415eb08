"""Compare every query that has an exact result with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chattermill.plans.catalog import get_all_queries
from chattermill.plans.statements import load_all_statements
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
STATEMENTS = load_all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, odd_dir, empty_dir, name):
    input_dirs = [data_dir, odd_dir, empty_dir]
    # Small queries leave most cores idle, so run the three datasets concurrently, each in its own session.
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda input_dir: QUERIES[name](spark.newSession(), input_dir).toArrow(),
            input_dirs,
        )
        for input_dir, result in zip(input_dirs, results, strict=True):
            assert_matches_sql(result, STATEMENTS[name], input_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_count = 1 if name == "stream_ingest_metrics" else 0
    assert QUERIES[name](spark, empty_dir).count() == expected_count
