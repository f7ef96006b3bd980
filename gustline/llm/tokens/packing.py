"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin
Packing" (2006). The algorithm keeps the counts of open context windows (bins) small and balanced
across fill levels, so nearly every later document has a window that it fills exactly.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.corpus import doc_id, valid_utf8_text
from gustline.llm.tokens.vocabulary import ID_BYTES, Encoder, ids_to_bytes
from gustline.llm.workers import WorkerLocal, split_batches
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_IDS_IN_MEMORY = 2**23
_IDS_PER_BATCH = 2**20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    least_gap: int = 16,
) -> DataFrame:
    """Tokenize and pack a corpus into sequences of at most ``capacity`` tokens, without a shuffle.

    Each row is one document, encoded as its token ids followed by ``end_id``, so null or empty text
    produces one token. A long document fills complete sequences first, and its remainder is
    bin-packed. Duplicate rows and rows with a null id are packed normally, an empty corpus returns
    no sequences, and other columns are ignored.

    Each partition is sorted by row hash and packed independently, so task retries produce the same
    sequences. Repartition first to mix documents from different files.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file.
        least_gap: Minimum gap, in tokens, to fill by splitting documents at the end of a partition.
            Set it to ``capacity`` to never split a document that fits in one sequence.

    Returns:
        A unique ``sequence_id``; ``n_tokens``; ``ids`` as little-endian unsigned 32-bit integers,
        padded to ``capacity`` with ``end_id`` unless the token count is a power of two; and
        ``pieces``, which ``sequence_pieces`` explodes into rows.
    """
    if capacity < 1 or least_gap < 1:
        raise ValueError("capacity and least_gap must be at least 1")
    encoder = Encoder.on_workers(docs.sparkSession, tokenizer_path)
    pack = partial(_pack_partition, encoder, ids_to_bytes(end_id), capacity, least_gap)
    texts = docs.select(doc_id(), valid_utf8_text())
    sorted_texts = texts.sortWithinPartitions(
        F.xxhash64("doc_id", "text"), "doc_id", "text"
    )
    return sorted_texts.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece.

    A piece's ``ids`` are the ``length`` tokens from position ``start`` of document ``doc_id``,
    which has ``doc_tokens`` tokens in total. The piece begins at ``offset`` in sequence
    ``sequence_id``, and ``ids_crc32`` is the checksum of its ids.
    """
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start_byte = F.col("offset") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    ids = F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice ``[start:stop]``, with token offsets relative to this piece."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Choose the fill level that minimizes the sum of squared counts. Ties go to the highest.

    ``counts[level]`` is the number of open windows at each fill level from 0 to the capacity. Level
    0 represents a new window. Both level 0 and the full level are excluded from the sum.
    """
    eligible_counts = counts[: len(counts) - length]
    removal_cost = np.where(eligible_counts > 0, 1 - 2 * eligible_counts, np.inf)
    insertion_cost = 1 + 2 * counts[length:]
    removal_cost[0] = insertion_cost[-1] = 0
    return (
        len(eligible_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
    )


def pack_windows(
    documents: Iterable[Piece], capacity: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, yielding each window as soon as it is complete."""
    counts = np.zeros(capacity + 1, np.int64)
    windows_by_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]
    buffered_tokens = 0
    for document in documents:
        aligned_length = document.length - document.length % capacity
        for start in range(0, aligned_length, capacity):
            yield [document.part(start, start + capacity)]
        if aligned_length == document.length:
            continue

        remainder = document.part(aligned_length, document.length)
        level = choose_fill_level(counts, remainder.length)
        window = windows_by_level[level].pop() if level else []
        window.append(remainder)
        counts[level] = len(windows_by_level[level])
        level += remainder.length
        buffered_tokens += remainder.length
        if level == capacity:
            buffered_tokens -= capacity
            yield window
        else:
            windows_by_level[level].append(window)
            counts[level] += 1
        # Some length distributions never fill a window exactly, so flush to bound memory usage.
        if buffered_tokens > _IDS_IN_MEMORY:
            yield from _flush_open_windows(windows_by_level, capacity, least_gap)
            counts[:], buffered_tokens = 0, 0
    yield from _flush_open_windows(windows_by_level, capacity, least_gap)


def _flush_open_windows(
    windows_by_level: list[list[list[Piece]]], capacity: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Flush all open windows, filling gaps in the fullest with pieces from the emptiest."""
    windows: deque[list[Piece]] = deque()
    for bucket in windows_by_level:
        windows.extendleft(bucket)
        bucket.clear()
    while windows:
        window = windows.popleft()
        gap = capacity - sum(piece.length for piece in window)
        while gap >= least_gap and windows:
            piece = windows[-1].pop()
            if piece.length > gap:
                windows[-1].append(piece.part(gap, piece.length))
            elif not windows[-1]:
                windows.pop()
            window.append(piece.part(0, gap))
            gap -= window[-1].length
        yield window


def _pack_partition(
    encoder: WorkerLocal[Encoder],
    ending: bytes,
    capacity: int,
    least_gap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        for batch in split_batches(batches):
            encoded = encoder.get().encode(batch["text"])
            for document_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield Piece(document_id, 0, len(ids) // ID_BYTES + 1, ids + ending)

    def build_row(sequence_id: int, window: list[Piece]) -> dict:
        *offsets, num_tokens = accumulate((piece.length for piece in window), initial=0)
        padding = 0 if num_tokens.bit_count() == 1 else capacity - num_tokens
        return {
            "sequence_id": sequence_id,
            "n_tokens": num_tokens,
            "ids": b"".join(piece.ids for piece in window) + ending * padding,
            "pieces": [
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
                for piece, offset in zip(window, offsets)
            ],
        }

    first_sequence_id = TaskContext.get().partitionId() << 32
    windows = enumerate(
        pack_windows(tokenize_documents(), capacity, least_gap), first_sequence_id
    )
    while rows := [
        build_row(*entry) for entry in islice(windows, _IDS_PER_BATCH // capacity + 1)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
