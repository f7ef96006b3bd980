"""Skew-resistant window operations that avoid sending all of a key's rows to one task.

The caller splits each key's rows into blocks using an expression that is non-decreasing in the sort
order, such as the hour of a timestamp. Blocks are processed independently, and only one or two rows
per block are combined to propagate results across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import time_bucket_index
from gustline.operators.joins import HotKeys, null_safe_join
from gustline.session import materialize

# Spreads a key over 8,640 blocks a day, still few enough for their boundary rows to fit one task.
_BLOCK_SECONDS = 10


@dataclass(frozen=True)
class BlockedOrder:
    """An ascending ``order`` per ``keys``, split into blocks. Only identical rows may tie in a key.

    Attributes:
        is_cut: Predicate for the keys that can span multiple blocks, or None if all can.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    is_cut: Column | None = None

    @classmethod
    def by_instant(
        cls, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
    ) -> "BlockedOrder":
        """Create an ordering led by a timestamp, splitting only hot keys into short time blocks."""
        time_bucket = time_bucket_index(F.col(order_by[0]), _BLOCK_SECONDS)
        return cls(
            keys,
            order_by,
            F.when(hot_keys.is_hot(), time_bucket).otherwise(0),
            hot_keys.is_hot(),
        )

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the preceding row's ``value``, even across blocks; null for a key's first row."""
        block_window = self._within_block()
        lagged_df = df.withColumn("_block", self.block).withColumns(
            {
                output_col: F.lag(value).over(block_window),
                "_opens": F.lag("_block").over(block_window).isNull(),
                "_closes": F.lead("_block").over(block_window).isNull(),
            }
        )
        is_boundary = F.col("_opens") | F.col("_closes")
        if self.is_cut is not None:
            is_boundary &= self.is_cut
        key_window = Window.partitionBy(*self.keys).orderBy(
            *self.order, F.desc("_opens")
        )
        cross_block_lag = F.lag(value).over(key_window)
        boundary_df = lagged_df.filter(is_boundary).withColumn(
            output_col,
            F.when(F.col("_opens"), cross_block_lag).otherwise(F.col(output_col)),
        )
        return (
            lagged_df.filter(~is_boundary)
            .unionByName(boundary_df)
            .drop("_block", "_opens", "_closes")
        )

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._with_running(
            df,
            F.lit(1),
            output_col,
            F.sum,
            lambda rank, offset: rank + F.coalesce(offset, F.lit(0)),
        )

    def with_running_max(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the running maximum of non-null ``value`` per key, including the current row."""
        return self._with_running(df, value, output_col, F.max, F.greatest)

    def _with_running(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        agg_func: Callable[[Column], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        blocked_df = df.withColumn("_block", self.block)
        block_keys = [*self.keys, "_block"]
        prefix_window = Window.partitionBy(*self.keys).orderBy("_block")
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_df = (
            blocked_df.groupBy(*block_keys)
            .agg(agg_func(value).alias("_whole"))
            .select(
                *block_keys,
                agg_func(F.col("_whole")).over(prefix_window).alias("_carried")
            )
        )
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_df = blocked_df.withColumn(
            output_col, agg_func(value).over(running_window)
        )
        return (
            null_safe_join(running_df, prefix_df, block_keys, "left")
            .withColumn(output_col, combine_func(F.col(output_col), F.col("_carried")))
            .drop("_block", "_carried")
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, using the range partitions of Spark's sort as blocks."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    ranked_df = BlockedOrder([], ["_serial"], F.col("_range")).with_row_number(
        sorted_df, output_col
    )
    return ranked_df.drop("_range", "_serial")
