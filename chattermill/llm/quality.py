"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the only labels.

An initial model separates trusted from unlabelled documents. Its scores over the full corpus estimate the class prior,
the fraction of high-quality documents. The classifier then minimises the non-negative PU risk under that prior.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.llm.documents import ROW_KEY_DDL, keyed_texts
from chattermill.llm.kernels import positive_unlabelled
from chattermill.llm.kernels.text_statistics import (
    NUM_FEATURES,
    has_words,
    compute_text_statistics,
)
from chattermill.llm.tasks import (
    Batches,
    binary_as_rows,
    make_arrow_udf,
    map_batches,
    rows_as_binary,
    iter_text_chunks,
    iter_batches_with_texts,
)
from chattermill.storage.scratch import workspace

ACCEPTANCE_THRESHOLD = 0.5

_SCORE_BINS = 1000
_CORPUS_PASSES = 2
_MIN_FEATURE_SCALE = 0.02
_INLIER_DEVIATIONS = 2


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the deviations of a text's statistics from the mean of the trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        """Build the feature matrix: an intercept and each z-score's log-scaled excess above and below the inlier range."""
        z_scores = (statistics - self.centre) / self.spread
        excess = np.log1p(
            np.maximum(np.hstack([z_scores, -z_scores]) - _INLIER_DEVIATIONS, 0)
        )
        return np.column_stack([np.ones(len(excess)), excess])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return quality scores from 0 to 1, where higher means more likely to be high quality."""
        logits = (self.inputs(statistics) * self.weights).sum(axis=1)
        return positive_unlabelled.sigmoid(logits) * has_words(statistics)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a column that scores each full text independently. Null texts and texts without words score 0."""
        return make_arrow_udf(spark, _score_texts, "double", model=self)(
            text.cast("binary")
        )


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model with documents whose ``doc_id`` is in ``trusted_ids`` as positives and all documents as unlabelled.

    At most ``max_examples`` trusted documents are sampled by hash. The prior and the unlabelled risk cover all
    documents: gradient steps run on an unlabelled sample with the same size limit, then are repeated with the sample's
    risk and gradient corrected to match the full corpus. Null and duplicate trusted ids are ignored. If no document is
    trusted, the model is left untrained and every text with words scores 0.5.
    """
    default_model = QualityModel(
        np.zeros(NUM_FEATURES),
        np.ones(NUM_FEATURES),
        np.zeros(2 * NUM_FEATURES + 1),
        prior=1.0,
    )
    features = map_batches(
        keyed_texts(docs), _extract_features, f"{ROW_KEY_DDL}, statistics binary"
    )
    labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    with_labels = features.selectExpr(
        "row.doc_id", "xxhash64(row) AS lot", "statistics"
    ).join(labels, "doc_id", "left")
    with workspace(docs.sparkSession) as work:
        corpus, counts = work.store_measured(
            with_labels.drop("doc_id"), trusted=F.count("trusted"), all=F.count("*")
        )
        if not counts["trusted"]:
            return default_model
        positives = _sample_rows(
            corpus.filter("trusted"), counts["trusted"], max_examples
        )
        unlabelled = _sample_rows(corpus, counts["all"], max_examples)
        model = replace(
            default_model,
            centre=positives.mean(axis=0),
            spread=np.maximum(positives.std(axis=0), _MIN_FEATURE_SCALE),
        )
        examples = model.inputs(positives), model.inputs(unlabelled)
        ranker = replace(
            model, weights=positive_unlabelled.fit_labelled_vs_unlabelled(*examples)
        )
        prior = _estimate_class_prior(corpus, ranker)
        weights = positive_unlabelled.fit_non_negative_pu(
            *examples, prior, ranker.weights
        )
        for _ in range(_CORPUS_PASSES):
            sample_terms = positive_unlabelled.compute_risk_and_gradient(
                examples[1], weights
            )
            # Round so that the correction does not depend on the floating-point summation order across tasks.
            correction = np.round(
                _aggregate_risk_terms(corpus, replace(model, weights=weights))
                - sample_terms,
                7,
            )
            weights = positive_unlabelled.fit_non_negative_pu(
                *examples, prior, weights, correction
            )
    return replace(model, weights=weights, prior=prior)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep documents that score at least 0.5, preserving all columns. Duplicate rows are all kept or all dropped."""
    return docs.filter(
        model.score(docs.sparkSession, F.col("text")) >= ACCEPTANCE_THRESHOLD
    )


def _sample_rows(corpus: DataFrame, num_rows: int, sample_size: int) -> np.ndarray:
    """Sample the rows with the smallest hashes, pre-filtering so that each task does not emit a full-size sample."""
    hash_cutoff = min(2 * sample_size * 2**64 // num_rows, 2**64 - 1) - 2**63
    (min_hash,) = corpus.select(F.min("lot")).first()
    sample = (
        corpus.filter(F.col("lot") <= max(hash_cutoff, min_hash))
        .orderBy("lot")
        .limit(sample_size)
        .select("statistics")
        .toArrow()
    )
    return binary_as_rows(sample["statistics"], np.float32, NUM_FEATURES).astype(
        np.float64
    )


def _estimate_class_prior(corpus: DataFrame, ranker: QualityModel) -> float:
    score_udf = make_arrow_udf(
        corpus.sparkSession, _score_statistics, "double", model=ranker
    )
    binned = corpus.select(
        "trusted", F.floor(score_udf("statistics") * _SCORE_BINS).alias("bin")
    )
    histogram = binned.groupBy("bin").agg(F.count("trusted"), F.count("*")).collect()
    _, positive_counts, unlabelled_counts = np.array(sorted(histogram)).T
    return positive_unlabelled.estimate_best_bin_prior(
        positive_counts, unlabelled_counts
    )


def _aggregate_risk_terms(corpus: DataFrame, model: QualityModel) -> np.ndarray:
    partial_sums = map_batches(
        corpus.select("statistics"),
        _sum_risk_terms,
        "term bigint, total double, size bigint",
        model=model,
    )
    return np.array(
        sorted(
            partial_sums.groupBy("term").agg(F.sum("total") / F.sum("size")).collect()
        )
    )[:, 1]


def _sum_risk_terms(batches: Batches, model: QualityModel) -> Batches:
    for batch in batches:
        inputs = model.inputs(
            binary_as_rows(batch["statistics"], np.float32, NUM_FEATURES)
        )
        totals = len(inputs) * positive_unlabelled.compute_risk_and_gradient(
            inputs, model.weights
        )
        yield pa.record_batch(
            {
                "term": range(len(totals)),
                "total": totals,
                "size": [len(inputs)] * len(totals),
            }
        )


def _extract_features(batches: Batches) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        yield pa.record_batch(
            {
                "row": batch["row"],
                "statistics": rows_as_binary(compute_text_statistics(texts)),
            }
        )


def _score_statistics(statistics: pa.Array, model: QualityModel) -> pa.Array:
    return pa.array(model.scores(binary_as_rows(statistics, np.float32, NUM_FEATURES)))


def _score_texts(column: pa.Array, model: QualityModel) -> pa.Array:
    scores = np.empty(len(column))
    for row_slice, texts in iter_text_chunks(column):
        scores[row_slice] = model.scores(compute_text_statistics(texts))
    return pa.array(scores)
