import math
from collections import Counter

import pytest

from chattermill.llm import queries, sampling
from chattermill.llm.mixing import assign_cyclic_weights, mix_sources, split_quotas
from chattermill.storage.scratch import workspace
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_text,
    split_words,
    read_sample_rows,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    weights = {
        source: (5, 2, 1)[rank % 3]
        for rank, (source,) in enumerate(sort_rows(zip(source_sizes)))
    }
    capped = {}
    while True:
        remaining_words, uncapped = (
            source_sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining_words * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped
            if shares[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return source_sizes, capped | shares
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    source_sizes, targets = expected_targets(rows)
    doc_sizes = sort_rows((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert sort_rows((row.doc_id, row.size) for row in usage) == doc_sizes
    for row in usage:
        epochs = round(row.target) / max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.floor(epochs) + 1, 3) * row.size
        )
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.5
        )


def test_passages_match_planned_usage_and_are_deterministic(spark):
    sources = ["hot", "hot", "hot", "Z", "", "é", None, "\U0001f600", "\uffff"]
    rows = [(n, make_text(n, n % 70) + "\n", sources[n % 9]) for n in range(200)]
    rows += [
        (300, " a\tb ", "tiny"),
        (301, None, "void"),
        (302, make_text(1, 6000), "hot"),
        (None, make_text(2, 9), "Z"),
    ]
    rows += [(303, make_text(3, 25), "é")] * 4
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    weights = assign_cyclic_weights(docs_df, (5, 2, 1))
    mix = mix_sources(docs_df, weights, block_words=16, shard_blocks=40)
    usage = mix.usage().collect()
    passages = mix.passages().collect()
    assert_meets_targets(usage, rows)

    words_by_doc = {doc_id: split_words(text) for doc_id, text, _ in rows}
    sampled_word_counts = Counter()
    block_sizes = Counter()
    for passage in passages:
        assert (
            split_words(passage.text)
            == words_by_doc[passage.doc_id][passage.first_word :][: passage.n_words]
        )
        assert passage.offset == block_sizes[passage.shard, passage.position]
        sampled_word_counts[passage.doc_id] += passage.n_words
        block_sizes[passage.shard, passage.position] += passage.n_words
    assert sampled_word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )
    passage_counts = Counter(
        (passage.doc_id, passage.epoch, passage.first_word)
        for passage in passages
        if passage.doc_id != 303
    )
    blocks_per_shard = Counter(shard for shard, _ in block_sizes)
    assert max(passage_counts.values()) == 1 and max(block_sizes.values()) == 16
    assert (
        len(blocks_per_shard) > 16
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )

    repartitioned_mix = mix_sources(
        docs_df.repartition(7), weights, block_words=16, shard_blocks=40
    )
    assert collect_sorted_rows(repartitioned_mix.passages()) == sort_rows(passages)


def test_split_quotas_preserves_marginal_totals_with_hypergeometric_variance(spark):
    quotas = {"a": 5000, "b": 2999, "c": 2000, "d": 1, "e": 0}
    with workspace(spark) as scratch:
        quotas_df = spark.createDataFrame(
            list(quotas.items()), "origin string, quota bigint"
        )
        allocations = collect_sorted_rows(
            split_quotas(scratch, quotas_df, 10_000, 100, seed=1)
        )
    assert Counter(
        shard for shard, _, _, count in allocations for _ in range(count)
    ) == dict.fromkeys(range(100), 100)
    for source, quota in quotas.items():
        draws = [
            start + n
            for _, origin, start, count in allocations
            if origin == source
            for n in range(count)
        ]
        assert draws == list(range(quota))
    assert (
        15
        < sum((count - 50) ** 2 for _, origin, _, count in allocations if origin == "a")
        / 100
        < 38
    )


def test_sample_counts_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(6000).selectExpr(
        sampling.count_sampled_before("7L", "20L", "9L", "id") + " AS hits"
    )
    observed = dict(samples_df.groupBy("hits").count().collect())
    for hits in range(8):
        expected = (
            6000 * math.comb(7, hits) * math.comb(13, 9 - hits) / math.comb(20, 9)
        )
        assert observed.get(hits, 0) == pytest.approx(
            expected, abs=4 * math.sqrt(expected) + 1
        )


def test_permute_index_is_bijective_with_few_fixed_points(spark):
    for size in (1, 2, 97):
        permuted = [
            row[0]
            for row in spark.range(size)
            .selectExpr(sampling.permute_index("id", str(size), "5"))
            .collect()
        ]
        assert sorted(permuted) == list(range(size))
    assert sum(map(int.__eq__, permuted, range(97))) < 9


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert collect_sorted_rows(mix.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.passages().collect() == []


def test_query_meets_source_targets(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, data_dir).collect(), rows)
