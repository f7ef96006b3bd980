"""Tests for the Simple-8b codec against hand-computed words and a greedy reference encoder."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.tokens.simple8b import (
    BITS,
    BLOCK_SIZE,
    COUNTS,
    ESCAPE,
    decode,
    encode,
)

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


def generate_values(runs: list[tuple[int, int]]) -> np.ndarray:
    rng = np.random.default_rng(len(runs))
    arrays = [rng.integers(0, 2**bits, count, dtype=np.uint64) for bits, count in runs]
    return np.concatenate([np.empty(0, np.uint64), *arrays])


def reference_greedy_pack(values: list[int]) -> list[int]:
    words = []
    while values:
        for selector, (count, bits) in enumerate(zip(COUNTS, BITS)):
            if len(values) >= count and max(values[:count]) < 2**bits:
                slots = enumerate(values[:count])
                words.append(
                    selector << 60 | sum(value << slot * bits for slot, value in slots)
                )
                values = values[count:]
                break
    return words


def test_encode_matches_hand_computed_words():
    values = np.array([0] * 120 + [1, 2, 3, 2**14, 2**64 - 1], np.uint64)
    words = [1 << 60, 12 << 60 | 1 | 2 << 15 | 3 << 30 | 2**14 << 45, 15 << 60 | ESCAPE]
    assert encode(values).tolist() == [125, 0, 3, 0, 1, *words, 2**64 - 1]


def test_escape_boundary_values_round_trip():
    values = np.array([ESCAPE - 1, ESCAPE, ESCAPE + 1, 0], np.uint64)
    assert decode(encode(values)).tolist() == values.tolist()


@settings(deadline=None, max_examples=60)
@given(RUNS)
def test_encoded_blocks_match_greedy_reference(runs):
    values = generate_values(runs)
    clamped = np.minimum(values, ESCAPE).tolist()
    blocks = [
        clamped[start : start + BLOCK_SIZE]
        for start in range(0, len(values), BLOCK_SIZE)
    ]
    body = [word for block in blocks for word in reference_greedy_pack(block)]
    body += values[values >= ESCAPE].tolist()
    assert encode(values)[2 * len(blocks) + 3 :].tolist() == body


@settings(deadline=None)
@given(RUNS, st.integers(0, 4000), st.integers(0, 4000))
def test_decodes_arbitrary_ranges(runs, start, stop):
    values = generate_values(runs)
    assert decode(encode(values)).tolist() == values.tolist()
    assert decode(encode(values), start, stop).tolist() == values[start:stop].tolist()
