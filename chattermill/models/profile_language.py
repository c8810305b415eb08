"""Predict the profile language of a status with naive Bayes.

The model is a table of counts per feature. Training is an aggregation and inference is a join,
so it scales to any number of locations and languages in the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.columns import alias_columns
from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import materialize, materialize_with_metrics

ACCOUNT_FEATURES = ("zone", "location", "client")

# Candidate smoothing strengths: account pseudo-counts added to each feature value, split by overall label frequency.
_CANDIDATE_PRIORS = [3.0**power for power in range(14)]


def extract_features(statuses: DataFrame) -> DataFrame:
    """Return one row per status with its IDs, ``actual`` profile language and hashed features.

    Nulls are hashed like any other value.
    """
    features = {
        "detected": F.xxhash64("lang"),
        "zone": F.xxhash64("author.time_zone", "author.utc_offset"),
        "location": F.xxhash64("author.location"),
        "client": F.xxhash64("source_html"),
    }
    return statuses.select(
        "status_id",
        "user_id",
        F.col("author.lang").alias("actual"),
        *alias_columns(features)
    ).distinct()


@dataclass(frozen=True)
class LanguageModel:
    """Counts of each ``label`` per detected language, and the lift each account feature applies to them."""

    candidates: DataFrame
    lifts: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, labelled: DataFrame) -> "LanguageModel":
        """Fit the model on rows from ``extract_features`` that have an ``actual`` language."""
        labelled = labelled.withColumnRenamed("actual", "label")
        candidates = materialize(
            labelled.groupBy("detected", "label").agg(F.count("*").alias("score"))
        )
        most_common = (
            candidates.groupBy("label")
            .agg(F.sum("score").alias("n"))
            .orderBy(F.desc("n"), "label")
            .first()
        )
        return cls(
            candidates,
            _compute_feature_lifts(labelled),
            most_common.label if most_common else None,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows from ``extract_features``, scoring each distinct feature combination once."""
        features = ["detected", *ACCOUNT_FEATURES]
        scored = df.select(*features).distinct().join(self.candidates, "detected")
        for feature in ACCOUNT_FEATURES:
            lifts = self.lifts.filter(F.col("trait") == feature).select(
                F.col("value").alias(feature), "label", "lift"
            )
            scored = scored.join(lifts, [feature, "label"], "left")
            scored = scored.withColumn(
                "score", F.col("score") * F.coalesce("lift", F.lit(1.0))
            ).drop("lift")
        best_label = F.min(F.struct(-F.col("score"), "label"))["label"]
        predictions = df.join(
            build_lookup(scored, features, predicted=best_label), features, "left"
        )
        return predictions.withColumn(
            "predicted", F.coalesce("predicted", F.lit(self.commonest))
        )


def impute_profile_language(statuses: DataFrame, is_held_out: Column) -> DataFrame:
    """Return the ``predicted`` language for unlabelled and held-out statuses, with ``actual`` where known."""
    features = materialize(extract_features(statuses))
    is_training = F.isnotnull("actual") & ~F.coalesce(is_held_out, F.lit(False))
    model = LanguageModel.fit(features.filter(is_training))
    return model.predict(features.filter(~is_training)).select(
        "status_id", "actual", "predicted"
    )


def _compute_feature_lifts(labelled: DataFrame) -> DataFrame:
    """Compute each label's lift for a feature value, relative to a label never observed with that value.

    These features are account-level, so each account counts as one observation regardless of how often it posts.
    """
    features = F.explode(
        F.map_from_arrays(F.lit(list(ACCOUNT_FEATURES)), F.array(*ACCOUNT_FEATURES))
    ).alias("trait", "value")
    counts, metrics = materialize_with_metrics(
        labelled.select("user_id", "label", features)
        .distinct()
        .groupBy("trait", "value", "label")
        .count(),
        total=F.sum("count"),
    )
    label_shares = build_lookup(
        counts, ["label"], share=F.sum("count") / (metrics["total"] or 1)
    )
    counts = counts.join(label_shares, "label")
    lift = 1 + F.col("count") / (F.col("prior") * F.col("share"))
    return materialize(
        counts.join(_select_best_priors(counts), "trait").select(
            "trait", "value", "label", lift.alias("lift")
        )
    )


def _select_best_priors(counts: DataFrame) -> DataFrame:
    """Select each feature's ``prior`` by maximum leave-one-out log-likelihood of the account labels.

    An uninformative feature gets a large prior, so it has almost no effect on predictions.
    """
    leave_one_out_prob = F.expr("(count - 1 + prior * share) / (of_value - 1 + prior)")
    return (
        counts.join(
            counts.groupBy("trait", "value").agg(F.sum("count").alias("of_value")),
            ["trait", "value"],
        )
        .withColumn("prior", F.explode(F.lit(_CANDIDATE_PRIORS)))
        .groupBy("trait", "prior")
        .agg(
            F.round(F.sum(F.col("count") * F.log(leave_one_out_prob)), 3).alias(
                "likelihood"
            )
        )
        .groupBy("trait")
        .agg(F.max(F.struct("likelihood", "prior"))["prior"].alias("prior"))
    )
