"""Cluster trending terms into stories.

A term is *trending* if, in some window, far more accounts use it than its overall frequency
predicts. Each trending term is linked to the stronger term it co-occurs with most, and each
resulting tree is a story. This is mode seeking as in Vedaldi and Soatto, "Quick Shift and Kernel
Methods for Mode Seeking" (2008), so the number of clusters is inferred from the data. Terms are
paired only with the strongest term in their message, which keeps the cost linear in text length.

*Occurrences* are rows of ``status_id``, ``user_id``, ``window_start_ms`` and ``term``, one per
distinct term in a status.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.functions.text import Tokeniser, normalized_terms
from chattermill.functions.times import MINUTE_MS, floor_to
from chattermill.operators.graphs import find_roots
from chattermill.operators.lookups import build_lookup
from chattermill.operators.ranking import top_n_per_group
from chattermill.storage.scratch import materialize, materialize_with_metrics

# Thresholds for a term to trend in a window: distinct accounts, and the ratio of observed to expected accounts.
_MIN_ACCOUNTS = 3
_MIN_LIFT = 2
# Thresholds for linking a term to a parent: the count and fraction of its messages where the parent is the lead term.
_MIN_SHARED_MESSAGES = 2
_MIN_SHARE = 0.15


def build_story_timeline(
    statuses: DataFrame,
    window_ms: int = 10 * MINUTE_MS,
    max_keywords: int = 10,
    tokeniser: Tokeniser = normalized_terms,
) -> DataFrame:
    """Return the ``messages`` count, ``share`` of the window and ``keywords`` for each window and ``story``.

    A story is named after its strongest term. Each message is assigned to the story containing its lead term.
    """
    window_start = floor_to("timestamp_ms", window_ms).alias("window_start_ms")
    deduped = statuses.select("status_id", "user_id", window_start, "text").distinct()
    messages = materialize(
        deduped.withColumn("terms", F.array_distinct(tokeniser(F.col("text")))).drop(
            "text"
        )
    )
    occurrences = messages.withColumn("term", F.explode("terms")).drop("terms")
    trending = materialize(find_trending_terms(occurrences))
    occurrences = materialize(_with_lead_terms(occurrences.join(trending, "term")))
    stories = materialize(_assign_stories(occurrences, trending))

    ranked = top_n_per_group(
        stories, ["story"], [F.desc("strength"), F.desc("term")], max_keywords
    )
    story_keywords = ranked.groupBy("story").agg(
        F.sort_array(F.collect_list(F.struct("position", "term")))["term"].alias(
            "keywords"
        )
    )
    return (
        occurrences.filter("term = lead")
        .join(stories, "term")
        .groupBy("window_start_ms", "story")
        .agg(F.count("*").alias("messages"))
        .join(messages.groupBy("window_start_ms").count(), "window_start_ms")
        .join(story_keywords, "story")
        .select(
            "window_start_ms",
            "story",
            "keywords",
            "messages",
            F.expr("messages / count as share"),
        )
    )


def find_trending_terms(occurrences: DataFrame) -> DataFrame:
    """Return each trending ``term`` and its ``strength``, the maximum Poisson log-likelihood ratio across windows.

    The threshold grows with the number of terms and windows, so about one false positive is expected.
    """
    counts, metrics = materialize_with_metrics(
        occurrences.groupBy("window_start_ms", "term").agg(
            F.count_distinct("user_id").alias("accounts")
        ),
        size=F.count("*"),
        total=F.sum("accounts"),
    )
    window_totals = build_lookup(
        counts, ["window_start_ms"], of_window=F.sum("accounts")
    )
    term_totals = (
        counts.groupBy("term")
        .agg(F.sum("accounts").alias("of_term"))
        .filter(F.col("of_term") >= _MIN_ACCOUNTS)
    )
    observed = F.col("accounts")
    expected = F.col("of_window") / (metrics["total"] or 1) * F.col("of_term")
    return (
        counts.filter(observed >= _MIN_ACCOUNTS)
        .join(window_totals, "window_start_ms")
        .join(term_totals, "term")
        .filter(observed >= _MIN_LIFT * expected)
        .groupBy("term")
        .agg(
            F.max(observed * F.log(observed / expected) - (observed - expected)).alias(
                "strength"
            )
        )
        .filter(F.col("strength") > math.log(metrics["size"] + 1))
    )


def _with_lead_terms(occurrences: DataFrame) -> DataFrame:
    """Add ``lead``, the strongest term in the status, to each trending term occurrence."""
    lead_terms = occurrences.groupBy("status_id").agg(
        F.max(F.struct("strength", "term"))["term"].alias("lead")
    )
    return occurrences.join(lead_terms, "status_id").select(
        "window_start_ms", "term", "lead"
    )


def _assign_stories(occurrences: DataFrame, trending: DataFrame) -> DataFrame:
    """Link each trending term to its most frequent lead term, and add the root of its tree as ``story``."""
    cooccurrences = occurrences.groupBy("term", "lead").count()
    candidate_edges = (
        cooccurrences.filter(
            (F.col("term") != F.col("lead")) & (F.col("count") >= _MIN_SHARED_MESSAGES)
        )
        .join(
            cooccurrences.groupBy("term").agg(F.sum("count").alias("messages")), "term"
        )
        .filter(F.col("count") >= _MIN_SHARE * F.col("messages"))
    )
    parent_edges = top_n_per_group(
        candidate_edges, ["term"], [F.desc("count"), "lead"], 1
    ).select("term", "lead")
    roots = (
        find_roots(parent_edges.toDF("node", "target"))
        .select("node", "target")
        .toDF("term", "story")
    )
    return trending.join(roots, "term", "left").withColumn(
        "story", F.coalesce("story", "term")
    )
