"""Tests for sequence packing: the heuristic against brute force, and exact token coverage."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import queries
from gustline.llm.tokens.packing import (
    Piece,
    choose_fill_level,
    pack_documents,
    pack_windows,
)
from gustline.llm.tokens.vocabulary import ids_to_bytes, resolve_tokenizer_path
from tests.llm.corpora import create_corpus_df, generate_prose, read_stored_documents
from tests.support.compare import collect_sorted_rows

TOKENIZER = "byte_bpe_50k.json"


def pack_lengths(
    lengths: list[int], capacity: int, least_gap: int
) -> list[list[Piece]]:
    documents = (
        Piece(n, 0, size, ids_to_bytes(*range(size))) for n, size in enumerate(lengths)
    )
    return list(pack_windows(documents, capacity, least_gap))


def assert_each_id_once(
    windows: list[list[Piece]], lengths: list[int], capacity: int
) -> None:
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(piece for window in windows for piece in window):
        assert piece.length and piece.start * 4 == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {
        doc_id: ids_to_bytes(*range(size)) for doc_id, size in enumerate(lengths)
    }
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 9))
def test_choose_fill_level_minimizes_sum_of_squares(open_windows, length):
    counts = [0, *open_windows, 0]

    def placement_cost(level: int) -> tuple[int, int]:
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + length] += 1
        return sum(count**2 for count in new_counts[1:-1]), -level

    candidates = [level for level in range(11 - length) if level == 0 or counts[level]]
    assert choose_fill_level(np.array(counts), length) == min(
        candidates, key=placement_cost
    )


def test_prefers_fill_level_with_more_windows_over_best_fit():
    windows = pack_lengths([6, 6, 7, 2], capacity=10, least_gap=10)
    assert sorted([piece.length for piece in window] for window in windows) == [
        [6],
        [6, 2],
        [7],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=60), st.integers(1, 16), st.integers(1, 16)
)
def test_each_token_is_packed_exactly_once(lengths, capacity, least_gap):
    windows = pack_lengths(lengths, capacity, least_gap)
    assert_each_id_once(windows, lengths, capacity)
    gaps = [capacity - sum(piece.length for piece in window) for window in windows]
    assert sum(gap >= least_gap for gap in gaps) <= 1


def test_heuristic_reaches_high_utilization_without_splitting():
    lengths = random.Random(0).choices(range(20, 700), k=20_000)
    windows = pack_lengths(lengths, capacity=1024, least_gap=1024)
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) > 0.99 * 1024 * len(windows)


def test_buffer_stays_bounded_when_windows_never_fill(monkeypatch):
    monkeypatch.setattr("gustline.llm.tokens.packing._IDS_IN_MEMORY", 100)
    documents = (Piece(doc_id, 0, 7, ids_to_bytes(*range(7))) for doc_id in range(1000))
    windows = pack_windows(documents, capacity=10, least_gap=1)
    next(windows)
    assert next(documents).doc_id < 20
    assert_each_id_once(pack_lengths([7] * 1000, 10, 1), [7] * 1000, 10)


def test_packed_pieces_cover_documents_and_fill_sequences(spark, any_corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    ids_by_doc = {}
    uncovered = defaultdict(int)
    for doc_id, text, _ in read_stored_documents(any_corpus):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ids_by_doc[doc_id, len(ids)] = ids
        uncovered[doc_id, len(ids)] += np.ones(len(ids), int)

    sequences = defaultdict(list)
    pieces = collect_sorted_rows(queries.packed_pieces(spark, any_corpus))
    for doc_id, start, length, checksum, doc_length, sequence_id, offset in pieces:
        assert checksum == zlib.crc32(
            ids_to_bytes(*ids_by_doc[doc_id, doc_length][start : start + length])
        )
        uncovered[doc_id, doc_length][start : start + length] -= 1
        sequences[sequence_id].append((offset, length))
    assert not any(counts.any() for counts in uncovered.values())
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        *expected, end = accumulate(lengths, initial=0)
        assert list(offsets) == expected and end <= 1024
    assert len(sequences) <= 1.005 * sum(piece[2] for piece in pieces) / 1024 + 3


def test_pads_sequence_unless_length_is_power_of_two(spark):
    def pack_text(text: str) -> list[tuple]:
        packed_df = pack_documents(
            create_corpus_df(spark, [text]),
            resolve_tokenizer_path(TOKENIZER),
            7,
            capacity=8,
        )
        return collect_sorted_rows(packed_df, "n_tokens", "ids")

    assert pack_text("a a") == [(3, ids_to_bytes(64, 257, 7, 7, 7, 7, 7, 7))]
    assert pack_text("a a a") == [(4, ids_to_bytes(64, 257, 257, 7))]


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = create_corpus_df(
        spark, [generate_prose(5 + seed, seed) for seed in range(60)]
    ).coalesce(1)
    sorted_dfs = (
        docs.orderBy(order).limit(60) for order in (F.asc("doc_id"), F.desc("doc_id"))
    )
    asc_df, desc_df = (
        pack_documents(df, resolve_tokenizer_path(TOKENIZER), 0, 256)
        for df in sorted_dfs
    )
    assert collect_sorted_rows(asc_df, "sequence_id", "ids") == collect_sorted_rows(
        desc_df, "sequence_id", "ids"
    )
