import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chattermill.llm import queries
from chattermill.llm.quality import drop_low_quality, fit_quality_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_text, read_sample_rows, make_words


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    words = make_words(seed, 80)
    variants = [
        " > ".join(words),
        " ".join(words).upper(),
        " ".join(words[:4] * 30),
        " 12 345 ".join(words),
    ]
    return random.Random(seed).choice(variants)


def make_trusted_ids_df(spark, doc_ids):
    return documents(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_model_trains_without_negative_labels_and_handles_edge_cases(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else make_text(n, 40 + n % 90))
        for n in range(800)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (902, make_text(1, 150_000)),
        (None, make_low_quality_text(1)),
        (903, make_low_quality_text(2)),
        (903, make_low_quality_text(2)),
    ]
    docs_df = documents(spark, rows + edge_cases)
    trusted_df = make_trusted_ids_df(spark, [None, 1, 5000, *range(1, 800, 4)])
    model = fit_quality_model(docs_df, trusted_df, max_examples=500)
    assert model.prior == pytest.approx(0.75, abs=0.03)
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs_df.repartition(5), trusted_df, max_examples=500).weights,
    )

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} - {902} == {
        n for n in range(800) if n % 4
    }
    scores = dict(docs_df.select("doc_id", model.score(spark, F.col("text"))).collect())
    assert scores[900] == scores[901] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_non_blank_documents_when_none_are_trusted(spark, rows):
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df, make_trusted_ids_df(spark, [9]))
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[:1]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [(n, make_text(n, 40 + n % 90)) for n in range(300)])
    assert (
        drop_low_quality(
            docs_df,
            fit_quality_model(docs_df, make_trusted_ids_df(spark, range(0, 300, 3))),
        ).count()
        == 300
    )


def test_query_is_accurate_on_held_out_labels_for_both_classes(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert not {
        row.doc_id for row in queries.trusted_documents(spark, data_dir).collect()
    } & {row.doc_id for row in scored_rows if row.held_out}
    for label in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9
