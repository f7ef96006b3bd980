"""TF-IDF vectors of word shingles, with exact document frequencies over all distinct texts.

Exploding to one row per shingle would be many times the size of the corpus. Instead, texts are
encoded as 4 bytes per word and hash-partitioned into chunks of bounded size. Each chunk
pre-aggregates its shingle counts and emits one array per hash range. The counts are summed per
range and shuffled back in the same order, so even a shingle that occurs in every text costs only
one entry per chunk.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.corpus import text_digest, valid_utf8_text
from gustline.llm.dedup.similarity import Similarity, WeightedSampler, mix64
from gustline.llm.workers import split_batches
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CACHED_DIGESTS = 200_000
_VECTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "size": pa.int64(),
        "private": pa.float64(),
        "slack": pa.float64(),
        "typicality": pa.float64(),
        "buckets": pa.list_(pa.int64()),
    }
)


def build_shingle_vectors(
    docs: DataFrame, similarity: Similarity, num_texts: int, chunks: int
) -> DataFrame:
    """Build a vector for each distinct text with enough shared weight to have a near-duplicate.

    Args:
        num_texts: The number of distinct texts in ``docs``.
        chunks: The number of chunks, and of hash ranges, to partition the work into.

    Returns:
        One row per text, with its ``digest`` and a unique ``node`` ID; the ``shingles`` it shares
        with other texts and their ``weights``, as raw arrays of length ``size``; ``private``, the
        total weight of its unshared shingles; ``slack``, the maximum private weight of a
        near-duplicate; ``typicality``, the mean log document frequency of its shingles; and its LSH
        ``buckets``, one per band.
    """

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, similarity.shingle_words, chunks)

    def compute_tfidf(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _compute_chunk_tfidf(chunk, totals, similarity, num_texts)

    word_hashes = docs.select(text_digest(), valid_utf8_text()).mapInArrow(
        lambda batches: _hash_words(batches, similarity.shingle_words),
        "digest binary, words binary",
    )
    # Both passes over the chunks reuse this shuffle.
    chunked = (
        word_hashes.withColumn("chunk", F.pmod(F.xxhash64("digest"), F.lit(chunks)))
        .repartition("chunk")
        .dropDuplicates(["chunk", "digest"])
        .groupBy("chunk")
    )
    counts = chunked.applyInArrow(
        count_shingles,
        "chunk bigint, range bigint, shingles array<bigint>, counts array<int>",
    )
    totals = counts.groupBy("range").applyInArrow(
        _sum_document_frequencies,
        "chunk bigint, range bigint, frequencies array<bigint>",
    )
    return chunked.cogroup(totals.groupBy("chunk")).applyInArrow(
        compute_tfidf, from_arrow_schema(_VECTOR_SCHEMA)
    )


class _ShingleOccurrences(NamedTuple):
    """A chunk's sorted distinct ``shingles`` and their sparse per-text counts, ordered by text."""

    shingles: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray


def _hash_words(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Hash each text's words, padding to one shingle and skipping texts the task recently saw."""
    seen: set[bytes] = set()
    for batch in split_batches(batches):
        if len(seen) > _MAX_CACHED_DIGESTS:
            seen.clear()
        digests, word_hashes = [], []
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
            if digest not in seen:
                seen.add(digest)
                words = text.lower().encode().split()
                words += [b""] * (shingle_words - len(words))
                digests.append(digest)
                word_hashes.append(
                    np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).tobytes()
                )
        if digests:
            yield pa.record_batch({"digest": digests, "words": word_hashes})


def _find_shingle_occurrences(
    chunk: pa.Table, shingle_words: int
) -> _ShingleOccurrences:
    words = np.frombuffer(b"".join(chunk["words"].to_pylist()), np.uint32)
    lengths = pc.binary_length(chunk["words"]).to_numpy() // words.itemsize
    text_ids = np.repeat(np.arange(chunk.num_rows), lengths)
    num_windows = len(words) - shingle_words + 1
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(shingle_words):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + num_windows]
        hashes *= 0x9E3779B97F4A7C15
    within_text = text_ids[:num_windows] == text_ids[shingle_words - 1 :]
    shingles, shingle_ids = np.unique(mix64(hashes[within_text]), return_inverse=True)
    pair_keys, counts = np.unique(
        text_ids[:num_windows][within_text] << 32 | shingle_ids, return_counts=True
    )
    return _ShingleOccurrences(
        shingles, pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts
    )


def _count_chunk_shingles(
    chunk: pa.Table, shingle_words: int, num_ranges: int
) -> pa.Table:
    occurrences = _find_shingle_occurrences(chunk, shingle_words)
    range_ids = ((occurrences.shingles >> 32) * num_ranges >> 32).view(np.int64)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(range_starts, len(range_ids))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(range_starts)),
            "range": range_ids[range_starts],
            "shingles": pa.ListArray.from_arrays(
                offsets, occurrences.shingles.view(np.int64)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.bincount(occurrences.shingle).astype("i4")
            ),
        }
    )


def _sum_document_frequencies(counts: pa.Table) -> pa.Table:
    _, shingle_ids = np.unique(
        pc.list_flatten(counts["shingles"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(
        shingle_ids, pc.list_flatten(counts["counts"]).to_numpy()
    ).astype(np.int64)
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(counts["shingles"]).to_numpy())
    )
    doc_freqs = pa.ListArray.from_arrays(offsets, totals[shingle_ids])
    return counts.select(["chunk", "range"]).append_column("frequencies", doc_freqs)


def _compute_chunk_tfidf(
    chunk: pa.Table, totals: pa.Table, similarity: Similarity, num_texts: int
) -> pa.Table:
    # Sort so that node IDs are deterministic across task retries.
    chunk = chunk.sort_by("digest")
    occurrences = _find_shingle_occurrences(chunk, similarity.shingle_words)
    doc_freqs = pc.list_flatten(totals.sort_by("range")["frequencies"]).to_numpy()[
        occurrences.shingle
    ]
    weights = similarity.weights(occurrences.count, doc_freqs, num_texts).astype(
        np.float32
    )
    is_shared = doc_freqs > 1
    total = np.bincount(occurrences.text, weights)
    shared = np.bincount(occurrences.text, weights * is_shared)
    # The intersection with another text is at most the shared weight, and their union is at least
    # this text's total weight plus the other's private weight.
    slack = shared / similarity.cutoff - total

    sampler = WeightedSampler(similarity)
    first_node = chunk["chunk"][0].as_py() << 32
    spans = list(pairwise(occurrences.text.searchsorted(np.arange(chunk.num_rows + 1))))
    vectors = []
    for text_id in np.flatnonzero(slack >= 0).tolist():
        text_slice = slice(*spans[text_id])
        shingles = occurrences.shingles[occurrences.shingle[text_slice]]
        vectors.append(
            {
                "digest": chunk["digest"][text_id].as_py(),
                "node": first_node + text_id,
                "shingles": shingles[is_shared[text_slice]].tobytes(),
                "weights": weights[text_slice][is_shared[text_slice]].tobytes(),
                "size": np.count_nonzero(is_shared[text_slice]),
                "private": total[text_id] - shared[text_id],
                "slack": slack[text_id],
                "typicality": np.log(doc_freqs[text_slice]).mean(),
                "buckets": sampler.buckets(shingles, weights[text_slice]),
            }
        )
    return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)
