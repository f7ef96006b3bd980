"""Simple-8b codec: bit-pack as many unsigned integers as possible into each 64-bit word.

See Anh and Moffat, "Index compression using 64-bit words" (2010). A word's top 4 bits are a
selector for the layout of the other 60. An encoded array consists of these words:

    number of values | word offset of each block | escape offset of each block | words | escapes

Words never span blocks, so encoding is vectorized across blocks and each decodes independently.
A value too wide for a word is replaced by ``ESCAPE`` and stored in full in the escapes section.
"""

import numpy as np

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_DTYPE = np.dtype("<u8")
BLOCK_SIZE = 1024
ESCAPE = 2**60 - 1
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_NO_SELECTOR = 255


def encode(values: np.ndarray) -> np.ndarray:
    """Encode any unsigned 64-bit values, greedily choosing the densest selector for each word."""
    values = values.astype(WORD_DTYPE)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE

    best_selectors = _densest_selectors(values)
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), WORD_DTYPE)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        indices = np.flatnonzero(selectors == selector)
        starts = word_starts[indices]
        packed = np.full(len(indices), selector << 60, WORD_DTYPE)
        for slot in range(COUNTS[selector] if BITS[selector] else 0):
            packed |= values[starts + slot] << slot * BITS[selector]
        words[indices] = packed

    block_bounds = np.arange(_count_blocks(len(values)) + 1) * BLOCK_SIZE
    sections = (
        [len(values)],
        word_starts.searchsorted(block_bounds),
        escape_indices.searchsorted(block_bounds),
        words,
        escapes,
    )
    return np.concatenate([np.asarray(section, WORD_DTYPE) for section in sections])


def decode(coded: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values ``[start:stop]``, unpacking only the blocks that contain them."""
    num_values = int(coded[0])
    start, stop, _ = slice(start, stop).indices(num_values)
    if start >= stop:
        return np.empty(0, WORD_DTYPE)
    offsets, payload = np.split(coded[1:], [2 * (_count_blocks(num_values) + 1)])
    word_offsets, escape_offsets = offsets.reshape(2, -1)
    start_block = start // BLOCK_SIZE
    stop_block = _count_blocks(stop)
    words = payload[word_offsets[start_block] : word_offsets[stop_block]]
    escapes = payload[word_offsets[-1] :][
        escape_offsets[start_block] : escape_offsets[stop_block]
    ]

    selectors = (words >> 60).astype(np.uint8)
    counts = COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), WORD_DTYPE)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        indices = np.flatnonzero(selectors == selector)
        starts = word_starts[indices]
        packed = words[indices]
        bits = BITS[selector]
        for slot in range(COUNTS[selector] if bits else 0):
            values[starts + slot] = (packed >> slot * bits) & (2**bits - 1)
    if len(escapes):
        values[values == ESCAPE] = escapes
    return values[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _count_blocks(num_values: int) -> int:
    return -(-num_values // BLOCK_SIZE)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    widths = np.full(_count_blocks(len(values)) * BLOCK_SIZE, _NO_SELECTOR, np.uint8)
    widths[: len(values)] = np.frexp(values)[1]
    padding = ((0, 0), (0, COUNTS[0]))
    widths = np.pad(
        widths.reshape(-1, BLOCK_SIZE), padding, constant_values=_NO_SELECTOR
    )

    max_widths = widths[:, :BLOCK_SIZE].copy()
    selectors = np.full(max_widths.shape, len(BITS) - 1, np.uint8)
    for selector in reversed(range(len(BITS) - 1)):
        for lookahead in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths,
                widths[:, lookahead : lookahead + BLOCK_SIZE],
                out=max_widths,
            )
        # Values that fit one selector also fit all the sparser ones.
        fits = max_widths <= BITS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, vectorizing the scan across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while positions.size:
        is_start[positions] = True
        positions += COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
