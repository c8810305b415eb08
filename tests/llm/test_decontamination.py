import random
import re
import string
from collections import Counter

from chattermill.llm import queries
from chattermill.llm.decontamination import contamination_report, drop_contaminated
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_text,
    read_sample_rows,
    make_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+",
        (text or "").casefold(),
    )
    return list(zip(words, words[1:], words[2:]))


def brute_force(rows, items):
    """Yield expected report rows by comparing every document window with every benchmark item."""
    bags = [(item_id, Counter(shingles(text))) for item_id, text in items]
    item_frequency = Counter(shingle for _, bag in bags for shingle in bag)

    def sum_idf_weights(bag):
        idf_offset = 2 + len(bags).bit_length()
        return sum(
            n * (idf_offset - max(item_frequency[shingle], 1).bit_length())
            for shingle, n in bag.items()
        )

    for doc_id, text in rows:
        doc_shingles, matches = shingles(text), []
        for item_id, bag in bags:
            windows = [
                Counter(doc_shingles[start : start + bag.total()])
                for start in range(max(len(doc_shingles) - bag.total(), 0) + 1)
            ]
            similarities = [
                sum_idf_weights(window & bag) / sum_idf_weights(window | bag)
                for window in windows
            ]
            if max(similarities) >= 0.6:
                matches.append(
                    (item_id, similarities.index(max(similarities)), max(similarities))
                )
        yield doc_id, bool(matches), matches


def test_report_matches_brute_force_and_default_radius_has_high_recall(spark):
    rng = random.Random(2)
    items = [
        (n, "which of the following is " * (n % 2) + make_text(n, 8 + 5 * (n // 2)))
        for n in range(12)
    ]
    rows = []
    for doc_id in range(120):
        passage = [word for word in rng.choice(items)[1].split() if rng.random() > 0.07]
        rows.append(
            (
                doc_id,
                " ".join(
                    make_words(100 + doc_id, doc_id % 9)
                    + passage
                    + make_words(300 + doc_id, doc_id % 5)
                ),
            )
        )
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    expected = list(brute_force(rows, items))

    assert 30 < sum(row[1] for row in expected) < 110
    assert (
        collect_sorted_rows(
            contamination_report(
                docs_df, benchmark_df, radius=64, shingles_per_pass=100
            )
        )
        == expected
    )
    assert (
        sum(
            row not in expected
            for row in collect_sorted_rows(contamination_report(docs_df, benchmark_df))
        )
        <= 1
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = make_text(1, 20)
    other_item = make_text(2, 30)
    items = [
        (7, item),
        (9, item),
        (7, item),
        (None, other_item),
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "la " * 10),
    ]
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, f'"{item.upper()}!"'),
        (2, f"{make_text(3, 120_000)} {item}"),
        (3, other_item.replace(" ", ",\n")),
        (4, "la " * 3000),
    ]
    clean_rows = [
        (1, make_text(4, 50)),
        (5, None),
        (6, ""),
        (7, "two words"),
        (None, " ".join(item.split()[:9])),
        (8, "!!!"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)

    assert collect_sorted_rows(
        contamination_report(docs_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "matches",
    ) == [
        (1, [(7, 0, 1.0)]),
        (1, [(7, 0, 1.0)]),
        (2, [(7, 120_000, 1.0)]),
        (3, [(None, 0, 1.0)]),
        (4, [(4, 0, 1.0)]),
        (None, [(7, 0, 1.0)]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(clean_rows)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, make_text(1, 20))]
    assert collect_sorted_rows(
        contamination_report(documents(spark, rows), documents(spark, [], ITEMS_SCHEMA))
    ) == [(1, False, [])]
    assert (
        contamination_report(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_all_exact_matches_and_requires_high_overlap(spark, data_dir):
    items = [text for (text,) in read_sample_rows(data_dir, "benchmark", "text")]
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    is_contaminated = dict(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
    )
    exact_match_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        is_contaminated.keys() == texts.keys()
        and exact_match_ids
        and all(map(is_contaminated.get, exact_match_ids))
    )
    for doc_shingles in (
        set(shingles(texts[doc_id])) for doc_id in filter(is_contaminated.get, texts)
    ):
        assert any(
            len(doc_shingles & set(shingles(item))) >= 0.6 * len(set(shingles(item)))
            for item in items
        )
