import random
from itertools import combinations

import pytest

from chattermill.llm import near_dedup, queries, statements
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    assert_matches_statement,
    documents,
    sort_rows,
    make_text,
    split_words,
    make_words,
)


def brute_force(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * (
            len(shingle_sets[a])
            + len(shingle_sets[b])
            - len(shingle_sets[a] & shingle_sets[b])
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_edge_case_corpus():
    rng = random.Random(1)
    base_words = make_words(1, 100)
    chain_words = make_words(2, 400)
    variant_rows = []
    for n in range(150):
        mutated_indices = set(rng.sample(range(0, 100, 5), rng.randint(2, 9)))
        variant_rows.append(
            (
                1000 - n,
                " ".join(
                    f"x{i}" if i in mutated_indices else word
                    for i, word in enumerate(base_words)
                ),
            )
        )
    chain_rows = [
        (200 + n, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(30)
    ]
    threshold_words = make_words(3, 11)
    return [
        *variant_rows,
        *chain_rows,
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Word"),
        (5, "word\n"),
        (6, "É"),
        (7, "é"),
        (8, "a b a b a"),
        (9, "b a b"),
        (10, " ".join(threshold_words)),
        (11, " ".join(threshold_words[:9])),
        (12, " ".join(threshold_words[3:])),
        (13, make_text(4, 150_000)),
        (14, make_text(4, 140_000)),
        (15, make_text(5, 30)),
        (15, make_text(5, 30)),
        (15, make_text(6, 30)),
        (None, make_text(5, 30)),
        (None, make_text(7, 30)),
        (None, None),
        (-(2**63), make_text(8, 30)),
        (2**63 - 1, make_text(8, 30)),
    ]


def test_groups_match_brute_force_with_small_tiles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_SIDE", 8)
    monkeypatch.setattr(near_dedup, "_SHINGLES_PER_BLOCK", 1500)
    monkeypatch.setattr(near_dedup, "_LINKS_PER_TASK", 40)
    rows = make_edge_case_corpus()
    assert collect_sorted_rows(
        near_dedup.find_near_duplicates(documents(spark, rows), shingle_words=2)
    ) == brute_force(rows, 2)


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    text = make_text(1, 200)
    rows = [(3, text), (3, text), (5, text + " more"), (None, text)]
    rows += [(3, make_text(2, 50)), (7, None), (8, None), (9, "a b")]
    docs_df = documents(spark, rows)
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [rows[0], *rows[4:]]
    )


def test_empty_input_produces_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        near_dedup.find_near_duplicates(documents(spark, []), threshold=80)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.near_duplicate_groups(spark, data_dir),
        statements.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
