"""Count tokens for a SentencePiece BPE model without materializing token ids."""

from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gustline.llm.corpus import doc_id, valid_utf8_text
from gustline.llm.tokens.vocabulary import PROBE_TEXT, WordCache
from gustline.llm.workers import WorkerLocal, split_batches
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``sentencepiece`` library, excluding BOS and EOS tokens. Null or empty text has
    zero tokens, and there is no length limit. Duplicate rows and rows with a null id are counted
    normally, an empty corpus returns no rows, and other columns are ignored.

    Args:
        model_path: Path to a SentencePiece BPE model with byte fallback. Other types are rejected.
    """
    counter = WorkerLocal(
        docs.sparkSession, PieceCounter, Path(model_path).read_bytes()
    )
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        partial(_count_batches, counter),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges in a word, applying the lowest rank first and the leftmost on ties.

    Each symbol is identified by the index of its first character. Symbols form a doubly linked list
    and candidate pairs are kept in a heap, so a word of n characters takes O(n log n).
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if not left < right < size or next_pos[right] != end:
            continue  # Stale heap entry: one of the two symbols has already been merged.
        next_pos[left], next_pos[right], prev_pos[end] = end, 0, left
        num_merges += 1
        if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return num_merges


class PieceCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges.

    An in-vocabulary character is one symbol; any other falls back to one symbol per byte. Text is
    split into words between adjacent bytes that never occur as a pair in a vocabulary piece. Counts
    are cached, so each distinct word is merged only once.
    """

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._normalize = processor.normalize
        self._ranks = {
            processor.id_to_piece(piece_id).replace(_SPACE, " "): -processor.get_score(
                piece_id
            )
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._known = {ord(piece): None for piece in self._ranks if len(piece) == 1}
        self._words = WordCache(self._count_word)
        # Indexed by (previous byte, next byte). Never split before a UTF-8 continuation byte.
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            self._separates[pair] = False

        zero_rank_pieces = (piece for piece, rank in self._ranks.items() if rank == 0)
        probes = [PROBE_TEXT, *PROBE_TEXT.split(), *zero_rank_pieces]
        if self.count(probes).tolist() != [
            len(processor.encode(text)) for text in probes
        ]:
            raise ValueError("Only BPE models with byte fallback can be counted")

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the total token count of each text."""
        normalized = pa.array(
            [self._normalize(text).replace(_SPACE, " ") for text in texts]
        )
        tokens_per_word = self._words.map_words(normalized, self._breaks, pa.int64())
        prefix_sums = np.append(0, np.cumsum(tokens_per_word.values.to_numpy()))
        return np.diff(prefix_sums[tokens_per_word.offsets.to_numpy()])

    def _breaks(self, text_bytes: np.ndarray) -> np.ndarray:
        return self._separates[np.roll(text_bytes, 1), text_bytes]

    def _count_word(self, word: str) -> int:
        oov_chars = word.translate(self._known)
        num_symbols = len(word) - len(oov_chars) + len(oov_chars.encode())
        return num_symbols - count_merges(word, self._ranks)


def _count_batches(
    counter: WorkerLocal[PieceCounter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": counter.get().count(batch["text"].to_pylist()),
            }
        )
