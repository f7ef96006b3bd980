"""A blocked Bloom filter stored as a DataFrame, so it can exceed a single machine's memory.

Each key sets two bits in each of the four words of one block. Building is one aggregation by block
and probing is one equi-join. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007).
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import bitmap_bit_mask

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# Two bytes per key gives a false positive rate of about 0.15%.
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit key hashes, with one table row per non-empty block."""

    table: DataFrame

    @classmethod
    def build(cls, df: DataFrame, key_hash: Column) -> "BloomFilter":
        """Build a filter from the keys in ``df``, sized by their approximate distinct count."""
        hashes_df = df.select(key_hash.alias("_hash"))
        num_keys = hashes_df.agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("_hash"))
        ).first()[0]
        num_blocks = num_keys // _KEYS_PER_BLOCK + 1
        blocks_df = hashes_df.groupBy(_block_index(num_blocks).alias("block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _word_masks().items())
        )
        return cls(blocks_df.withColumn("blocks", F.lit(num_blocks).cast("bigint")))

    def probe(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false only for keys that are definitely absent."""
        size_row = self.table.select("blocks").first()
        hashed_df = df.withColumn("_hash", key_hash)
        probe_df = hashed_df.withColumn(
            "block", _block_index(size_row.blocks if size_row else 1)
        )
        all_bits_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(mask) == mask
                for word, mask in _word_masks().items()
            ),
        )
        return probe_df.join(self.table, "block", "left").select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
        )


def _block_index(num_blocks: int) -> Column:
    return F.pmod("_hash", F.lit(num_blocks))


def _word_masks() -> dict[str, Column]:
    bit_hash = F.xxhash64("_hash")
    masks = [
        bitmap_bit_mask(F.shiftright(bit_hash, 6 * index))
        for index in range(2 * len(_WORD_COLUMNS))
    ]
    return {
        word: first.bitwiseOR(second)
        for word, first, second in zip(_WORD_COLUMNS, masks[::2], masks[1::2])
    }
