"""Top-N word and entity rankings per window.

The word functions take *messages*: rows with ``event_ms`` and ``text``. Ties are broken by ascending
code point order, so rankings are deterministic regardless of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.text import Tokeniser, split_words
from chattermill.functions.times import MINUTE_MS
from chattermill.operators.ranking import top_n_per_group
from chattermill.operators.windows import (
    WORD_WINDOWS,
    SlidingWindows,
    tumbling_windows,
    window_counts,
    window_distinct_counts,
)

TOP_N = 10
ENTITY_WINDOWS = SlidingWindows(5 * MINUTE_MS, MINUTE_MS)


def explode_words(messages: DataFrame, tokeniser: Tokeniser = split_words) -> DataFrame:
    """Tokenise each message's text and return one row per ``word``."""
    return messages.withColumn("word", F.explode(tokeniser(F.col("text")))).drop("text")


def count_words(
    messages: DataFrame,
    windows: SlidingWindows = WORD_WINDOWS,
    tokeniser: Tokeniser = split_words,
) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word`` per window."""
    return window_counts(explode_words(messages, tokeniser), ["word"], windows)


def top_words(
    messages: DataFrame,
    *,
    per: Sequence[str] = (),
    tokeniser: Tokeniser = split_words,
    windows: SlidingWindows = WORD_WINDOWS,
    size: int = TOP_N,
    missed: Column | None = None,
) -> DataFrame:
    """Return the most frequent words per window: ``label_ms``, the ``per`` columns, ``position``, ``word``, ``n``.

    Words are ranked separately for each group of the ``per`` columns. ``missed`` is the number of a
    message's earliest windows that had already closed when it arrived.
    """
    counts = window_counts(
        explode_words(messages, tokeniser), [*per, "word"], windows, missed
    )
    return _with_window_label(_top_n_per_window(counts, per, "word", size), windows)


def top_words_by_reach(
    messages: DataFrame,
    *,
    tokeniser: Tokeniser = split_words,
    windows: SlidingWindows = WORD_WINDOWS,
    size: int = TOP_N,
) -> DataFrame:
    """Rank words like ``top_words``, but by distinct ``user_id`` count, returned as ``authors``."""
    words = explode_words(messages.filter(F.isnotnull("user_id")), tokeniser)
    counts = window_distinct_counts(words, ["word"], "user_id", windows)
    return _with_window_label(
        _top_n_per_window(counts, (), "word", size), windows
    ).withColumnRenamed("n", "authors")


def top_words_overall(
    messages: DataFrame, size: int, tokeniser: Tokeniser = split_words
) -> DataFrame:
    """Return the most frequent words overall: ``position``, ``word``, ``n`` and document frequency (``lines``)."""
    words = tokeniser(F.col("text"))
    words_by_count_mode = F.create_map(
        F.lit("every"), words, F.lit("once"), F.array_distinct(words)
    )
    counts = (
        messages.select(F.explode(words_by_count_mode).alias("counting", "words"))
        .select("counting", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(counting = 'every') as n"),
            F.expr("count_if(counting = 'once') as lines"),
        )
    )
    top_counts = counts.orderBy(F.desc("n"), "word").limit(size)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("n"), "word", "n", "lines"))
    )
    entries = top_counts.agg(sorted_entries.alias("entries")).select(
        F.posexplode("entries")
    )
    return entries.select(
        (F.col("pos") + 1).alias("position"), "col.word", "col.n", "col.lines"
    )


def nest_top_words(ranked: DataFrame) -> DataFrame:
    """Collect the top-N rows for each ``label_ms`` into an ordered ``top_words`` array of (``word``, ``n``) structs."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "word", "n")))
    entries = F.transform(sorted_entries, lambda entry: entry.dropFields("position"))
    return ranked.groupBy("label_ms").agg(entries.alias("top_words"))


def top_trending_words(
    messages: DataFrame,
    window_ms: int = 5 * MINUTE_MS,
    min_count: int = 3,
    size: int = TOP_N,
) -> DataFrame:
    """Return each window's top words by growth over the previous window, ``(n + 1) / (previous_n + 1)``."""
    # Emit each count for both its own window and the next one to avoid a self-join.
    stack_expr = (
        f"stack(2, window_start_ms, n, 0L, window_start_ms + {window_ms}, 0L, n)"
    )
    trending_words = (
        count_words(messages, tumbling_windows(window_ms))
        .selectExpr("word", f"{stack_expr} AS (window_start_ms, n, previous_n)")
        .groupBy("window_start_ms", "word")
        .agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
        .filter((F.col("n") >= min_count) & (F.col("n") > F.col("previous_n")))
        .withColumn("growth", (F.col("n") + 1) / (F.col("previous_n") + 1))
    )
    ranked = top_n_per_group(
        trending_words,
        ["window_start_ms"],
        [F.desc("growth"), F.desc("n"), "word"],
        size,
    )
    return ranked.select(
        "window_start_ms", "position", "word", "n", "previous_n", "growth"
    )


def top_entities(
    statuses: DataFrame, windows: SlidingWindows = ENTITY_WINDOWS, size: int = TOP_N
) -> DataFrame:
    """Return the top hashtags, URLs and mentioned accounts per window, ranked by distinct status count."""
    stack_expr = """stack(3,
        'hashtag', entities.hashtags,
        'url', entities.urls,
        'mention', cast(entities.user_mentions.id AS array<string>))"""
    status_entities = (
        statuses.selectExpr(
            "status_id", "timestamp_ms AS event_ms", f"{stack_expr} AS (kind, items)"
        )
        .select("status_id", "event_ms", "kind", F.explode("items").alias("item"))
        .filter(F.isnotnull("item"))
        .withColumn("item", F.expr("if(kind = 'hashtag', lower(item), item)"))
        .distinct()
    )
    return _top_n_per_window(
        window_counts(status_entities, ["kind", "item"], windows),
        ["kind"],
        "item",
        size,
    )


def _top_n_per_window(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, size: int
) -> DataFrame:
    ranked = top_n_per_group(
        counts, ["window_start_ms", *group_cols], [F.desc("n"), item_col], size
    )
    return ranked.select("window_start_ms", *group_cols, "position", item_col, "n")


def _with_window_label(ranked: DataFrame, windows: SlidingWindows) -> DataFrame:
    return ranked.select(
        windows.label("window_start_ms").alias("label_ms"), *ranked.columns[1:]
    )
