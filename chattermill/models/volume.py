"""Forecast each language's document count for the next window.

Windows are indexed by consecutive *steps*, so outages leave no gaps. The expected count is a weighted sum
of the language's trailing moving averages; a single set of weights is fitted across all languages.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.operators.running import with_row_number
from chattermill.operators.windows import trailing_sums
from chattermill.storage.scratch import materialize, materialize_with_metrics

MOVING_AVERAGE_SPANS = (1, 6, 30, 180)

_STEPS_PER_BLOCK = 4096
# Counts below this level are mostly noise, so their relative error is not meaningful.
_NOISE_LEVEL = 10


def backtest(counts: DataFrame, test_divisor: int = 5) -> DataFrame:
    """Train on the earlier windows and make one-step-ahead forecasts for the last ``1 / test_divisor`` of all windows.

    Returns one row per test window and language seen in training, with the ``actual`` count
    (0 if there are no documents), the ``naive`` last-value baseline, and the ``predicted`` count.
    """
    window_starts = counts.select("window_start_ms").distinct()
    steps, metrics = materialize_with_metrics(
        with_row_number(window_starts, ["window_start_ms"], "step"), size=F.count("*")
    )
    last_step = metrics["size"]
    is_training = F.col("step") <= last_step - last_step // test_divisor
    observed = materialize(
        counts.join(steps, "window_start_ms").select("lang", "step", "doc_count")
    )
    series = _zero_fill_counts(
        observed, observed.filter(is_training).select("lang").distinct(), last_step
    )
    history = materialize(
        trailing_sums(
            series,
            ["lang"],
            "step",
            F.col("actual"),
            {f"sum_{span}": (1, span) for span in MOVING_AVERAGE_SPANS},
        )
    )
    predicted = forecast(fit(history.filter(is_training & (F.col("step") > 1))))
    return (
        history.filter(~is_training)
        .join(steps, "step")
        .select(
            "window_start_ms",
            "lang",
            "actual",
            F.col("sum_1").alias("naive"),
            predicted.alias("predicted"),
        )
    )


def fit(history: DataFrame) -> list[float]:
    """Fit one weight per moving average by least squares, aggregating the normal equations in a single pass.

    Errors are normalized by the recent level and counts are clipped at twice that level,
    so neither the largest language nor a single spike dominates the weights.
    """
    means = _moving_averages()
    level = F.greatest(*means) + _NOISE_LEVEL
    features = [mean / level for mean in means]
    target = F.least(F.col("actual") / level, F.lit(2))
    products = [
        F.sum(a * b) for a, b in itertools.product(features, [*features, target])
    ]
    sums = np.array(
        history.agg(*map(F.zeroifnull, products)).first(), dtype=float
    ).reshape(len(means), -1)
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-6)[0].tolist()


def forecast(weights: Sequence[float]) -> Column:
    """Return the approximate Poisson median for the expected count, since the median minimizes absolute error."""
    expected = sum(weight * mean for weight, mean in zip(weights, _moving_averages()))
    return F.greatest(F.floor(expected + 1 / 3), F.lit(0)).cast("double")


def _moving_averages() -> list[Column]:
    return [
        F.col(f"sum_{span}") / F.least(F.col("step") - 1, F.lit(span))
        for span in MOVING_AVERAGE_SPANS
    ]


def _zero_fill_counts(
    observed: DataFrame, languages: DataFrame, last_step: int
) -> DataFrame:
    """Return the zero-filled ``actual`` count for each given language and step. Steps are generated in blocks."""
    blocks = languages.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(last_step // _STEPS_PER_BLOCK)))
    )
    block_start = F.col("block").cast("bigint") * _STEPS_PER_BLOCK
    return (
        blocks.repartition("lang", "block")
        .select(
            "lang",
            F.explode(
                F.sequence(block_start, block_start + _STEPS_PER_BLOCK - 1)
            ).alias("step"),
        )
        .filter(F.col("step").between(1, last_step))
        .join(observed, ["lang", "step"], "left")
        .select("lang", "step", F.zeroifnull("doc_count").alias("actual"))
    )
