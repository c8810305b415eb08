import math
import string

import pytest

from chattermill.llm import line_dedup, queries, statements
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    assert_matches_statement,
    documents,
    sort_rows,
    make_text,
)


def brute_force(rows):
    def normalize(line):
        return line.strip(string.whitespace).translate(ASCII_LOWER)

    def get_rank(doc_id):
        return -math.inf if doc_id is None else doc_id

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line.setdefault(key, []).append(get_rank(doc_id))
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), get_rank(doc_id)) == get_rank(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def make_edge_case_corpus():
    footer = "All rights reserved by the Invented Press Company"
    return [
        *(
            (100 + n, "\n".join(make_text(seed, 9) for seed in range(n, 3 * n)))
            for n in range(30)
        ),
        *(
            (
                n,
                f"{'é' * 39}\n{'ü' * 40}\n{'x' * 39} \n{'y' * 40}\r\n{make_text(n + 500, 9)}\n",
            )
            for n in range(10, 16)
        ),
        *((n, "\n".join([make_text(600, 9)] * 9)) for n in range(20, 24)),
        *[(30, make_text(601, 9))] * 4,
        (29, make_text(601, 9)),
        *[(None, make_text(602, 9))] * 5,
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, footer),
        (5, f"\t{footer.upper()}\x0b\nkept\n{footer}"),
        (None, footer),
        (6, f"\xa0{footer}"),
        (7, f"{footer}\nown\n" * 30_000),
        (8, f"{footer}\n{footer}"),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"lines_per_shard": 7}, {"lines_per_shard": 7, "max_copied_bytes": 0}]
)
def test_report_matches_brute_force_for_each_lookup_strategy(spark, monkeypatch, sizes):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 20)
    rows = make_edge_case_corpus()
    assert collect_sorted_rows(
        line_dedup.line_report(documents(spark, rows), **sizes)
    ) == sort_rows(brute_force(rows))


def test_report_avoids_driver_collect_and_text_shuffle(spark, monkeypatch):
    docs_df = documents(spark, make_edge_case_corpus())
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toLocalIterator"):
            patch.setattr(
                type(docs_df), action, lambda *_: pytest.fail("rows were collected")
            )
        report_df = line_dedup.line_report(docs_df, lines_per_shard=7)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_drop_repeated_lines_preserves_input_columns(spark):
    rows = make_edge_case_corpus()
    docs_df = documents(spark, rows)
    deduped_df = line_dedup.drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "edit") == sort_rows(
        (row[0], row[3], "edit") for row in brute_force(rows)
    )


def test_empty_index_leaves_documents_unchanged(spark):
    assert line_dedup.line_report(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        line_dedup.line_report(documents(spark, [(1, "z" * 50)]))
    ) == [(1, 1, 0, "z" * 50)]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.repeated_lines(spark, data_dir), statements.REPEATED_LINES, data_dir
    )
