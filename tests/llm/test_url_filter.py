import random
import re

import pytest

from chattermill.llm import queries, statements
from chattermill.llm.url_filter import compile_rules, classify_urls
from chattermill.session import scoped_conf
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import ASCII_LOWER, assert_matches_statement, documents, sort_rows

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string, rule string, host string"
COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(ASCII_LOWER)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("max_copied_bytes", [0, 1 << 30])
def test_verdicts_match_brute_force(spark, max_copied_bytes):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é", "test"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/a", "/ü", "/en/"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    urls = [
        f"https://{random_host().upper()}{random_path()}{rng.choice(['', '?x=/a', '#/en/'])}"
        for _ in range(500)
    ]
    urls += [None, "", "test/a", "://", "x://a?u=y://b/", "x://a\n.b/\n"]
    urls += ["x://" + "a." * 200_000 + "test" + "/a" * 200_000]
    rows = [(i % 400 or None, url) for i, url in enumerate(urls)]
    pages_df = documents(
        spark, [(*row, "mine", "mine") for row in rows] * 2, PAGES_SCHEMA
    )
    invalid_rules = [(None, "/", "block"), ("a", "/", None), ("a/b", "", "block")]
    index = compile_rules(
        documents(
            spark, [*rules, *invalid_rules, ("TEST", None, "block")], RULES_SCHEMA
        ),
        40,
        max_copied_bytes,
    )

    expected = [brute_force(*row, [*rules, ("test", "", "block")]) for row in rows]
    assert index.shards > 3
    assert collect_sorted_rows(classify_urls(pages_df, index), *COLUMNS) == sort_rows(
        expected * 2
    )


def test_handles_empty_rules_and_empty_pages(spark):
    index = compile_rules(documents(spark, [], RULES_SCHEMA))
    pages_df = documents(spark, [(1, "http://a.test/x", None, None)], PAGES_SCHEMA)
    assert collect_sorted_rows(
        classify_urls(pages_df, index, default="block"), *COLUMNS
    ) == [(1, "a.test", "/x", None, "block")]
    assert classify_urls(documents(spark, [], PAGES_SCHEMA), index).collect() == []


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_url_verdicts_query_matches_sql_even_with_empty_rule_partitions(
    spark, data_dir, coalesced
):
    with scoped_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesced}
    ):
        assert_matches_statement(
            queries.url_verdicts(spark, data_dir), statements.URL_VERDICTS, data_dir
        )
