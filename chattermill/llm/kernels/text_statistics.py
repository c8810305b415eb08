"""Language-agnostic document features that separate prose from menus, keyword lists, all-caps and repetitive text."""

import string
from collections.abc import Sequence

import numpy as np

from chattermill.llm.kernels.arrays import is_run_start, counts_to_offsets
from chattermill.llm.kernels.words import distinct, hash_shingles, hash_words

# ASCII character classes used for ratio features. Lowercase letters and non-ASCII bytes make up the remainder.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"-()",
    "#$%&*+=@^_`~",
    "/<>[\\]{|}",
)
_CHAR_CLASS_MEMBERSHIP = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    np.float64,
)
_REPEAT_WIDTHS = (1, 2, 5)

NUM_FEATURES = len(_CHAR_CLASSES) + len(_REPEAT_WIDTHS) + 5


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per text. Ratios are square-rooted and sizes are log-scaled to stabilise variance."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_class_ratios = (
        histograms
        @ _CHAR_CLASS_MEMBERSHIP
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    words, lengths = hash_words(texts)
    offsets = counts_to_offsets(words.counts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[offsets]) / np.maximum(words.counts, 1)

    repeats_previous = ~is_run_start(words.values)
    repeats_previous[offsets[:-1][words.counts > 0]] = False
    word_ratios = [
        average_over_words(lengths == 1),
        average_over_words((lengths > 1) & (lengths <= 3)),
        average_over_words(repeats_previous),
    ]
    for width in _REPEAT_WIDTHS:
        shingles = hash_shingles(words, width)
        word_ratios.append(
            (shingles.counts - distinct(shingles).counts)
            / np.maximum(shingles.counts, 1)
        )

    sqrt_ratios = np.sqrt(np.column_stack([char_class_ratios, *word_ratios]))
    return np.column_stack(
        [sqrt_ratios, np.log1p(words.counts), np.log1p(average_over_words(lengths))]
    ).astype(np.float32)


def has_words(features: np.ndarray) -> np.ndarray:
    """Return a mask of the feature rows whose text has at least one word."""
    return features[:, -2] > 0
