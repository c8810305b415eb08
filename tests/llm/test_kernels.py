import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermill.llm.kernels import digest_array, hyperminhash, positive_unlabelled
from chattermill.llm.kernels.minimizers import iter_segments
from chattermill.llm.kernels.perfect_hash import PerfectHash
from chattermill.llm.kernels.simhash import HammingIndex, compute_fingerprints
from chattermill.llm.kernels.suffix_sort import SuffixSorter
from chattermill.llm.kernels.words import RaggedHashes, build_shingle_sets

BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"A",
        b"b",
        b" ",
        b"\n",
        b"\x0b",
        b"\x00",
        b"abcdefgh",
        b"\xc3\xa9",
        b"\xc2\xa0",
    ]
)


def random_words(seed, *shape):
    return np.random.default_rng(seed).integers(0, 2**64, shape, np.uint64)


def repetitive_text(seed, min_length):
    rng, text = random.Random(seed), b"ab"
    while len(text) < min_length:
        start = rng.randrange(len(text))
        chunk = bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 9)))
        text += rng.choice(
            [chunk, chunk * 40, text[start : start + rng.randint(1, 700)]]
        )
    return text


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(BYTE_FRAGMENTS, max_size=25).map(b"".join), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    hashed = [values.tolist() for values in build_shingle_sets(texts, width).by_text()]
    assert list(map(len, hashed)) == list(map(len, shingle_sets))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("depth", [64, 101, 400])
@pytest.mark.parametrize("seed", range(3))
def test_concatenated_buckets_form_suffix_array(seed, depth):
    text = repetitive_text(seed, 6000)
    starts = np.arange(len(text) - depth + 1)
    buckets = list(SuffixSorter(text, depth).buckets(starts, 512))
    suffix_array, is_group_start = map(np.concatenate, zip(*buckets))
    suffixes = [text[start : start + depth] for start in suffix_array]
    assert len(buckets) > 8 and sorted(suffix_array) == list(starts)
    assert suffixes == sorted(suffixes)
    assert is_group_start.tolist() == [
        previous != current for previous, current in zip([None, *suffixes], suffixes)
    ]


@pytest.mark.parametrize("gram", [12, 92, 100])
def test_segments_cover_all_windows_and_equal_windows_share_a_key(gram):
    text, key_by_window, anchor_counts, window_counts, num_covered = (
        repetitive_text(4, 10_000),
        {},
        {},
        {},
        0,
    )
    for segment_start, num_windows, key, num_anchors in np.concatenate(
        list(iter_segments(text, 100, gram)), axis=1
    ).T:
        assert segment_start == num_covered
        num_covered += num_windows
        anchor_counts[key] = anchor_counts.get(key, 0) + num_anchors
        for window in (
            text[start : start + 100] for start in range(segment_start, num_covered)
        ):
            assert key_by_window.setdefault(window, key) == key
            window_counts[window] = window_counts.get(window, 0) + 1
    assert num_covered == len(text) - 99
    assert all(
        anchor_counts[key_by_window[window]] >= count
        for window, count in window_counts.items()
    )


@pytest.mark.parametrize("size", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = random_words(size, size, 2)
    keys[:10, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.marks) <= 4 * size + 256
    assert perfect_hash.slots(random_words(0, 1000, 2)).max() < size


def test_digest_array_resolves_hash_collisions(tmp_path):
    keys = [b"a", b"bb", b"", b"c"]
    serialized = digest_array.serialize_shard(
        3, np.array([9, 9, 9, 2], np.uint64), keys, [b"1", b"2", b"", b"4"]
    )
    (tmp_path / "shard").write_bytes(serialized)
    array = digest_array.DigestArray(str(tmp_path / "shard"))
    matches = array.find(
        np.array([9, 9, 2, 2**64 - 1, 9], np.uint64),
        [b"bb", b"impostor", b"c", b"a", b""],
    )
    assert (array.shard, list(matches)) == (3, [(0, b"2"), (2, b"4"), (4, b"")])


@pytest.mark.parametrize("radius", [0, 7, 8, 23])
def test_hamming_index_finds_all_matches_within_radius(radius):
    fingerprints = random_words(1, 300)
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).within_radius(probes), expected
    )


def test_sliding_fingerprints_match_per_window_fingerprints():
    hashes = random_words(2, 40)
    weights = np.arange(40) % 5 + 1
    expected = [
        compute_fingerprints(hashes[i : i + 9], weights[i : i + 9], np.array([0]), 9)[0]
        for i in range(32)
    ]
    assert compute_fingerprints(hashes, weights, np.arange(32), 9).tolist() == expected


def sketch_pairs(num_pairs, set_size, intersection_size):
    pool = random_words(set_size, num_pairs, 2 * set_size - intersection_size)
    sizes = np.full(num_pairs, set_size)
    sets = (
        RaggedHashes(np.sort(hashes).ravel(), sizes)
        for hashes in (pool[:, :set_size], pool[:, -set_size:])
    )
    return *map(hyperminhash.sketch, sets), sizes


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(size):
    left, right, sizes = sketch_pairs(1000, size, size * 8 // 9)
    width = hyperminhash.choose_band_width(0.8)
    assert (
        (hyperminhash.band_keys(left, width) == hyperminhash.band_keys(right, width))
        .any(axis=1)
        .all()
    )
    assert hyperminhash.may_reach_threshold(left, right, sizes, sizes, 0.8).all()
    assert hyperminhash.estimate_jaccard(
        left, right, sizes, sizes
    ).mean() == pytest.approx(0.8, abs=0.005)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, sizes = sketch_pairs(4000, 1000, 0)
    expected = hyperminhash.expected_collisions(sizes, sizes).sum()
    assert np.count_nonzero((left == right) & (left != 0)) == pytest.approx(
        expected, abs=4 * expected**0.5
    )
    assert not (
        hyperminhash.band_keys(left, 6) == hyperminhash.band_keys(right, 6)
    ).any()


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_class_prior_and_labels(prior):
    rng = np.random.default_rng(0)

    def make_examples(is_positive):
        features = rng.normal(4.0 * is_positive - 2, 1, (2, len(is_positive))).T
        return np.column_stack([np.ones(len(is_positive)), features])

    true_labels = rng.random(4000) < prior
    positives = make_examples(np.ones(2000))
    unlabelled = make_examples(true_labels)
    ranker = positive_unlabelled.fit_labelled_vs_unlabelled(positives, unlabelled)
    scores = (
        positive_unlabelled.sigmoid(examples @ ranker)
        for examples in (positives, unlabelled)
    )
    histograms = (np.histogram(group_scores, 200, (0, 1))[0] for group_scores in scores)
    estimated_prior = positive_unlabelled.estimate_best_bin_prior(*histograms)
    weights = positive_unlabelled.fit_non_negative_pu(
        positives, unlabelled, estimated_prior, ranker
    )
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ weights >= 0) == true_labels) > 0.97
