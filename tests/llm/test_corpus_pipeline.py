import pytest

import corpus_pipeline
from chattermill.sources.tables import table_path
from chattermill.storage.scratch import materialize
from tests.llm.corpus import documents, make_text, split_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents(spark, doc_rows, DOCUMENTS_SCHEMA),
        "labels": documents(spark, label_rows, "doc_id bigint, quality bigint"),
        "benchmark": documents(spark, benchmark_rows, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    footer = make_text(1000, 9)
    item = make_text(1001, 20)
    texts = {
        n: f"{make_text(n, 60 + n % 50)}\n{footer if n < 6 else make_text(2000 + n, 9)}"
        for n in range(200)
    }
    # Add synthetic low-quality documents.
    texts |= {
        300 + n: make_text(300 + n, 60).upper().replace(" ", " ### ") for n in range(50)
    }
    texts |= {
        400: texts[50] + " also",
        401: texts[51],
        402: f"{make_text(402, 60)}\n{item}",
    }
    rows = [
        (n, text, None, [None, "web", "web", "books"][n % 4], None)
        for n, text in texts.items()
    ]
    rows += [
        rows[60],
        (None, f"{make_text(500, 70)}\n{make_text(501, 9)}", "en", "web", 1),
    ]
    edge_cases = [
        (600, None, None, None, None),
        (601, "", "", "", 0),
        (602, make_text(602, 100_000), "en", "web", 5),
    ]
    labels = [
        *((n, 1) for n in range(0, 200, 2)),
        (0, 1),
        (300, 0),
        (None, 1),
        (301, None),
    ]
    data_dir = write_tables(
        spark, tmp_path, rows + edge_cases, labels, [(1, item), (2, None)]
    )

    stage_dfs = [spark.read.parquet(table_path(data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    *stage_rows, mix_rows = (df.collect() for df in stage_dfs)
    ids = [
        {row.doc_id for row in output_rows} - {600, 601, 602}
        for output_rows in stage_rows
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(300, 350)),
        set(),
        {400, 401},
        {402},
    ]
    assert [row.doc_id for row in stage_rows[2] if footer in (row.text or "")] == [5]
    assert all(
        row.n_chars == len(row.text) for row in stage_rows[2] if row.text is not None
    )
    assert [
        sum(row.doc_id == 60 for row in output_rows) for output_rows in stage_rows
    ] == [2, 2, 2, 1, 1]
    assert {row.doc_id for row in mix_rows} <= {row.doc_id for row in stage_rows[4]}
    assert sum(row.n_words for row in mix_rows) == pytest.approx(
        sum(len(split_words(row.text)) for row in stage_rows[4]), abs=2
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
