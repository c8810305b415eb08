import hashlib
from collections import Counter

import pytest

from chattermill.llm import queries
from chattermill.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_text, read_sample_rows


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        spans = []
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start,
                    start + length,
                )
            )
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def make_edge_case_corpus():
    passage = make_text(1, 150)
    ascii_text = make_text(2, 200).encode("ascii", "ignore").decode()
    return [
        *(
            (
                100 + seed,
                make_text(100 + seed, seed)
                + passage[seed:]
                + make_text(200 + seed, 40),
            )
            for seed in range(40)
        ),
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "é" * 9000 + "end"),
        (8, "<" + ascii_text[:400] + ">"),
        (9, "[" + ascii_text[:400] + "]"),
        (10, "<" + ascii_text[400:799]),
        (11, "[" + ascii_text[400:799]),
        (12, ascii_text[800:1000]),
        (13, ascii_text[1000:1200]),
        (14, ascii_text[800:1200]),
        (15, ascii_text[:400] * 2),
        (16, make_text(3, 90) + "|" + make_text(3, 90)),
        (17, make_text(4, 90)),
        (17, make_text(4, 90)),
        (17, make_text(5, 90)),
        (None, "é" + make_text(6, 90) + "é"),
        (None, "ũ" + make_text(6, 90) + "è"),
        (18, make_text(7, 90_000) + passage),
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(400, 1 << 19), (400, 2000), (64, 600)]
)
def test_substring_dedup_matches_brute_force(spark, length, block_bytes):
    rows = make_edge_case_corpus()
    result = remove_repeated_substrings(documents(spark, rows), length, block_bytes)
    assert collect_sorted_rows(result) == sort_rows(brute_force(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_repeated_substrings_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_sample_rows(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, data_dir)
    ) == sort_rows(expected)
