"""Tokenizer loading and per-word caching for fast corpus tokenization."""

import os
import re
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gustline.llm.workers import WorkerLocal
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4
# A fast path is enabled only if it matches the tokenizer's own output on this text.
PROBE_TEXT = "It's  a naïve,\tUnusually odd\n\n   TEST:  1234 re-encodings don't 🙂 differ?\nNo\n Été ꙮꙮ "

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 24
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(*ids: int) -> bytes:
    """Pack token IDs as little-endian uint32, the format shared by all operators."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n strings and their n + 1 boundary offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordCache(dict):
    """A bounded cache that memoizes a per-word function.

    When full, it evicts the newest entries, since words first seen late are likely to be rare.
    """

    def __init__(
        self, compute: Callable[[str], object], capacity: int = _MAX_CACHED_WORDS
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = value
        return value

    def map_words(
        self,
        texts: pa.Array,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        dtype: pa.DataType,
    ) -> pa.ListArray:
        """Split each text into words and return the cached result for each word.

        ``find_boundaries`` returns a mask of the bytes that start a word. Only the distinct words
        in the batch are converted to Python objects.
        """
        data, offsets = _flatten_strings(texts)
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(list(map(self.__getitem__, distinct_words)), dtype)
        return pa.ListArray.from_arrays(
            boundaries.searchsorted(offsets), results.take(words.indices)
        )


class Encoder:
    """Encode text as packed token IDs, matching ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level tokenizers never merge across the start of a word, or a letter with punctuation.
    Each distinct word is therefore tokenized once and cached, and words of plain letters go
    straight to the subword model. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spell(" a")[:-1]
        self._words = WordCache(self._word)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*added_tokens)
        self._is_sign = np.array([chr(byte) in punctuation for byte in range(256)])
        probe = PROBE_TEXT + "".join(f"a {token} a{token}a " for token in added_tokens)
        self.works_by_words = self._by_words(pa.array([probe]))[
            0
        ].as_py() == self._whole(probe)

    @classmethod
    def on_workers(cls, spark: SparkSession, path: str) -> WorkerLocal["Encoder"]:
        """Broadcast a tokenizer file so that executors do not need a local copy."""
        return WorkerLocal(spark, cls, Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text, without truncation."""
        if self.works_by_words:
            return self._by_words(texts).to_pylist()
        return [self._whole(text) for text in texts.to_pylist()]

    def _whole(self, text: str) -> bytes:
        return ids_to_bytes(*self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        return pc.binary_join(
            self._words.map_words(texts, self._breaks, pa.binary()), b""
        )

    def _breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries. False negatives are harmless."""
        padded = np.append(np.zeros(3, np.uint8), data)
        prev3, prev2, prev1 = (
            padded[offset : offset + len(data)] for offset in range(3)
        )
        # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
        after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
        # All characters with lead byte C3 are letters, except C3 97 and C3 B7.
        after_letter = ((prev1 | 0x20) - ord("a") < 26) | (prev2 == 0xC3) & (
            prev1 | 0x20 != 0xB7
        )
        is_line_end = after_non_space & (data == ord("\n"))
        return (
            after_non_space & (data == ord(" "))
            | after_letter & self._is_sign[data]
            | is_line_end
            | np.roll(is_line_end, 1)
            & (((data | 0x20) - ord("a") < 26) | (data == 0xC3))
        )

    def _word(self, word: str) -> bytes:
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._whole(word)
        return ids_to_bytes(
            *[token.id for token in self._merge(word.translate(self._spelling))]
        )

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize text into the form the subword model expects."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
