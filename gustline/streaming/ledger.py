"""Deduplicate rows across micro-batches without a watermark or time limit."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date
from gustline.functions.numbers import bitmap_bit_mask, bitmap_word_index
from gustline.sources.folders import DatePartitionedFolder

_WORD_KEY = ("day", "lane", "word")
_BITMAP_SCHEMA = (
    "day date, lane int, word bigint, bits bigint, latest bigint, batch bigint"
)
_NEVER = -(2**63)


class ProcessedRowBitmap:
    """A bitmap of the rows a stream has processed, using about one bit per row for dense IDs.

    Args:
        number: The integer column that identifies a row, such as an offset.
        timestamp_col: The row timestamp column. Lookups read only the matching date partitions.
        lane: The column within which IDs are unique, such as the topic partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number: str,
        timestamp_col: str,
        lane: str | None = None,
    ) -> None:
        self._words = DatePartitionedFolder(
            spark, path, _BITMAP_SCHEMA, _WORD_KEY, "day", "word"
        )
        self._micros = F.unix_micros(timestamp_col)
        self._latest = _NEVER if self._words.is_new() else None
        self._place = {
            "day": to_utc_date(F.col(timestamp_col)),
            "lane": F.col(lane) if lane else F.lit(0),
            "word": bitmap_word_index(F.col(number)),
            "bit": bitmap_bit_mask(F.col(number)),
        }

    def size_up(self, df: DataFrame) -> tuple[int, bool]:
        """Return the row count and whether any row is old enough to have been processed already."""
        if self._latest is None:
            (self._latest,) = (
                self._words.read().agg(F.max("latest")).fillna(_NEVER).first()
            )
        row_count, earliest = df.agg(F.count("*"), F.min(self._micros)).collect()[0]
        return row_count, row_count > 0 and earliest <= self._latest

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows not recorded by any micro-batch before ``batch_id``."""
        indexed = df.withColumns(self._place)
        seen = self._words.around(indexed).filter(F.col("batch") < batch_id)
        same_word = [indexed[name] == seen[name] for name in _WORD_KEY]
        is_set = F.col("bits").bitwiseAND(F.col("bit")) != 0
        return indexed.join(seen, [*same_word, is_set], "left_anti").drop(*self._place)

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Mark the rows of a micro-batch as processed."""
        by_word = df.withColumns(self._place).groupBy(*_WORD_KEY)
        observation = Observation()
        words = by_word.agg(
            F.bit_or("bit").alias("bits"), F.max(self._micros).alias("latest")
        )
        observed = words.observe(observation, F.max("latest").alias("latest"))
        self._words.append(observed.withColumn("batch", F.lit(batch_id)))
        self._latest = max(self._latest, observation.get["latest"])
