"""Feature extraction for line quality, based on each line and its neighbours.

Features capture structure rather than vocabulary, so one model works for all space-delimited
languages.
"""

import sys
import unicodedata
from collections.abc import Iterable
from operator import eq
from typing import NamedTuple

import numpy as np

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Character classes, matched by punctuation group first and then by Unicode category.
_PUNCTUATION_GROUPS = (".,;:'\"()", "!?", "|<>[]{}", "#*$%&@^~=_")
_UNICODE_CATEGORIES = ("Lu", "L", "N", "Z")
_NUM_CHAR_CLASSES = len(_PUNCTUATION_GROUPS) + len(_UNICODE_CATEGORIES) + 1
_NUM_BASE_FEATURES = _NUM_CHAR_CLASSES + 7
NUM_FEATURES = 3 * _NUM_BASE_FEATURES + 1
# Added to the denominator of ratio features, which are otherwise noisy for very short lines.
_SMOOTHING = 2


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts, concatenated in order.

    Attributes:
        per_text: The number of lines in each text.
        sizes: The number of characters in each line.
        features: One row per line: its base features, those of the previous and next lines, and a
            bias term. At text boundaries, a line's own features replace the missing neighbour's.
    """

    per_text: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Iterable[str]) -> LineFeatures:
    """Split texts into lines and compute features for each non-blank line."""
    line_counts, lines, word_counts = [], [], []
    for text in texts:
        first_line, seen_trigrams = len(lines), set()
        for line in text.split("\n"):
            if words := line.split():
                lines.append(line)
                word_counts.append(_count_words(words, seen_trigrams))
        line_counts.append(len(lines) - first_line)

    sizes = np.array([len(line) for line in lines], np.int64)
    words, *repeat_counts = np.array(word_counts, float).reshape(-1, 4).T
    repeat_ratios = np.column_stack(repeat_counts) / (words + _SMOOTHING)[:, None]
    base_features = np.column_stack(
        [
            np.sqrt(_count_char_classes(lines, sizes) / (sizes + _SMOOTHING)[:, None]),
            repeat_ratios,
            repeat_ratios[:, 0] ** 2,
            1 / words,
            np.log(words) / np.log(words + 100),
            np.tanh(sizes / words / 10),
        ]
    )
    line_ids = np.arange(len(lines))
    ends = np.cumsum(line_counts, dtype=np.int64)
    line_counts = np.array(line_counts, np.int64)
    prev_ids = np.maximum(line_ids - 1, np.repeat(ends - line_counts, line_counts))
    next_ids = np.minimum(line_ids + 1, np.repeat(ends - 1, line_counts))
    features = np.column_stack(
        [
            base_features,
            base_features[prev_ids],
            base_features[next_ids],
            np.ones(len(lines)),
        ]
    )
    return LineFeatures(line_counts, sizes, features)


def _count_words(
    words: list[str], seen_trigrams: set[tuple[str, ...]]
) -> tuple[int, int, int, int]:
    """Count a line's total words, duplicate words, consecutive repeats and repeated trigrams.

    ``seen_trigrams`` holds the text's word trigrams so far and is updated in place.
    """
    num_seen = len(seen_trigrams)
    seen_trigrams.update(zip(words, words[1:], words[2:]))
    repeated_trigrams = max(len(words) - 2, 0) - (len(seen_trigrams) - num_seen)
    return (
        len(words),
        len(words) - len(set(words)),
        sum(map(eq, words, words[1:])),
        repeated_trigrams,
    )


def _count_char_classes(lines: list[str], sizes: np.ndarray) -> np.ndarray:
    """Count the characters of each class in each line."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    present = np.flatnonzero(np.bincount(code_points))
    class_lookup[present] = [_classify_char(chr(code_point)) for code_point in present]
    flat_indices = (
        np.repeat(np.arange(len(lines)) * _NUM_CHAR_CLASSES, sizes)
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(lines) * _NUM_CHAR_CLASSES).reshape(
        -1, _NUM_CHAR_CLASSES
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    matches = [
        *(character in group for group in _PUNCTUATION_GROUPS),
        *map(category.startswith, _UNICODE_CATEGORIES),
    ]
    return [*matches, True].index(True)
