import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermill.llm import queries
from chattermill.llm.secret_scan import BASE_RULES, VENDOR_RULES, Rule, scan_secrets
from chattermill.llm.trigram_index import TrigramIndex
from chattermill.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    build_trigram_query,
    trigrams_in,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_text, read_sample_rows

PLAIN_RULES = (
    BASE_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", min_chars=18),
    Rule("hex", "[0-9a-f]+", min_chars=16),
)

# All credentials below are fake test data.
FRAGMENTS = [
    "ToKeN",
    "api_key",
    "apikey'",
    "secret",
    "passwd",
    "to\u212aen",
    " = ",
    ":",
    '"',
    "AKIA",
    "MADEUP0FOR0TEST",
    "0123abcd",
    "not-a-real-one",
    "ghp_" + "x" * 36,
    "-----BEGIN PRIVATE KEY-----",
    " ",
    "\n",
    "İ",
    "\U0001f600",
]


def brute_force(text, rules):
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_spans_and_candidates_match_full_scan(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n % 290 or None, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(600)
    ]
    rows += [
        (1, None),
        (2, "ab"),
        (3, "token=secret = not-a-real-one"),
        *[(4, "token:0123abcd0123abcd")] * 2,
    ]
    rows += [
        (5, "z" * 65_534 + "AKIAMADEUP0FOR0TEST"),
        (6, f"{make_text(1, 30)} 0123abcd0123abcd " * 5000),
    ]
    TrigramIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = TrigramIndex.open(spark, str(tmp_path / "index"))

    expected = sort_rows(
        (doc_id, brute_force(text, PLAIN_RULES + VENDOR_RULES)) for doc_id, text in rows
    )
    assert collect_sorted_rows(scan_secrets(index)) == expected
    trigram_queries = [
        build_trigram_query(rule.pattern) for rule in BASE_RULES + VENDOR_RULES
    ]
    for row in index.candidates(trigram_queries).collect():
        assert row.candidate == [
            matches_query(query, row.text) for query in trigram_queries
        ]
    assert scan_secrets(index, BASE_RULES[2:]).filter("size(spans) = 5000").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(TrigramIndex.build(documents(spark, []))).collect() == []


def test_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigrams_in(build_trigram_query("api_?key")) == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "pik",
        "ike",
    }
    assert [
        rule.kind
        for rule in BASE_RULES + VENDOR_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "ab",
        "(abc)?d",
        "abc|d",
        "[^a]bc",
        "ééé",
        r"\p{L}abc",
        "[a[b]]cde",
        r"ab\vc",
        "abc{,2}",
    ],
)
def test_patterns_without_safe_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "d_e", "[ab]", "[a-z]", "[^b]", "é", r"\d"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
        ),
    ),
    max_leaves=8,
)


@settings(database=None, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdeBé_7")),
    )


def test_secret_spans_query_matches_full_scan(spark, data_dir):
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        base_spans, all_spans = brute_force(text, PLAIN_RULES), brute_force(
            text, PLAIN_RULES + VENDOR_RULES
        )
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
            for spans in (base_spans, all_spans)
        ]
        counts = [
            sum(span[2] == rule.kind for span in base_spans) for rule in PLAIN_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized[0].encode()).hexdigest(),
                serialized[1],
            )
        )
    assert collect_sorted_rows(queries.secret_spans(spark, data_dir)) == sort_rows(
        expected
    )
