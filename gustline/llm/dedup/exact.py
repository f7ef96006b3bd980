"""Exact deduplication by progressive refinement: length, then prefix hash, then full-text hash.

Each step only considers groups that still have multiple rows, so a text is hashed in full only if
it may have a duplicate. Only built-in functions are used.

Joining the candidate groups back to the texts would shuffle the whole corpus. Instead, they are
encoded in a size-bounded Bloom filter that is broadcast to the scan. A false positive costs one
extra hash and ends up in a singleton group, so results are exact at any size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import bitmap_bit_mask
from gustline.llm.corpus import (
    columns_except,
    doc_id,
    text_digest,
    tie_breaker,
    text_or_empty,
)
from gustline.llm.dedup.keepers import elect_keepers
from gustline.operators.joins import skew_join
from gustline.operators.rows import top_n_per_key
from gustline.session import materialize

PREFIX_CHARS = 128
BLOOM_FILTER_WORDS = 2**22
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")
_BITS_PER_GROUP = 4


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size`` and ``kept`` added and ``text`` dropped.

    Texts of any length are compared byte for byte, with null treated as empty. Exactly one row is
    kept per text, even if rows repeat: the one with the largest ``doc_id``, with nulls lowest. Ties
    are broken by the other columns. Input columns named like the three result columns are
    overwritten. An empty corpus returns no rows. Text is never shuffled.

    Args:
        prefix_chars: Number of leading characters hashed in the second step.
        filter_words: Maximum size of the broadcast Bloom filter, in 64-bit words. The filter
            saturates at about forty candidate groups per word.
    """
    passthrough = F.struct(*columns_except(docs, "text", *_RESULT_COLUMNS)).alias(
        "carried"
    )
    rows = docs.select(
        doc_id(),
        tie_breaker(docs),
        passthrough,
        text_or_empty(),
        *_fingerprint_columns(prefix_chars)
    )
    fingerprints = materialize(rows.drop("text", "tie"))
    bloom_filter = _Survivors.among(fingerprints, filter_words)

    singletons = bloom_filter.mark(fingerprints).filter("NOT survives")
    singleton_columns = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    row_id = F.monotonically_increasing_id().alias("row")
    candidates = bloom_filter.mark(rows).filter("survives")
    hashed = materialize(
        candidates.select("doc_id", "tie", "carried", text_digest(), row_id)
    )
    parts = singletons.withColumns(singleton_columns), elect_keepers(hashed, "digest")
    return DataFrame.union(
        *(part.select("carried.*", *_RESULT_COLUMNS) for part in parts)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Only candidate duplicates are shuffled, and they are deduplicated map-side first.
    """
    row_struct = F.struct("*").alias("row")
    rows = docs.select(
        doc_id(),
        tie_breaker(docs),
        row_struct,
        text_or_empty(),
        *_fingerprint_columns(prefix_chars)
    )
    bloom_filter = _Survivors.among(
        materialize(rows.select("length", "prefix")), filter_words
    )
    flagged = bloom_filter.mark(rows)
    hashed = flagged.filter("survives").select("doc_id", "tie", "row", text_digest())
    deduplicated = top_n_per_key(
        hashed, ["digest"], [F.desc("doc_id"), F.desc("tie")], 1, "place"
    )
    return (
        flagged.filter("NOT survives")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _fingerprint_columns(prefix_chars: int) -> list[Column]:
    prefix = F.substring(text_or_empty(), 1, prefix_chars)
    return [
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(prefix).alias("prefix"),
    ]


@dataclass(frozen=True)
class _Survivors:
    """Bloom filter of duplicated ``(length, prefix)`` pairs, stored as a table of 64-bit words."""

    words: DataFrame
    size: int

    @classmethod
    def among(cls, fingerprints: DataFrame, max_words: int) -> "_Survivors":
        def find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
            return materialize(
                rows.groupBy(*keys).count().filter("count > 1").select(*keys)
            )

        fingerprints = fingerprints.select("length", "prefix")
        same_length = skew_join(
            fingerprints,
            find_duplicate_keys(fingerprints, "length"),
            ["length"],
            "left_semi",
        )
        groups = find_duplicate_keys(same_length, "length", "prefix")
        size = min(groups.count() + 1, max_words)
        word_index, mask = cls._place(size)
        return cls(
            groups.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")),
            size,
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``survives`` flag that is false only for rows guaranteed to have no duplicate."""
        word_index, mask = self._place(self.size)
        joined = rows.join(F.broadcast(self.words), word_index == F.col("word"), "left")
        return joined.withColumn(
            "survives", F.zeroifnull("bits").bitwiseAND(mask) == mask
        )

    @staticmethod
    def _place(size: int) -> tuple[Column, Column]:
        group_hash = F.xxhash64("length", "prefix")
        bit_positions = (
            F.shiftright(F.xxhash64(group_hash), 6 * i) for i in range(_BITS_PER_GROUP)
        )
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit), map(bitmap_bit_mask, bit_positions)
        )
        return F.pmod(group_hash, F.lit(size)), mask
