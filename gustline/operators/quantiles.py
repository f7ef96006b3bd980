"""Compute exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import floor_div
from gustline.operators.joins import null_safe_join

# Each log-scale bin spans about 0.1% of its value, so 90,000 bins cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 1024


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentile: int,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the nearest-rank percentile of the integer column ``value_col`` for each group.

    The result is the smallest value with at least ``percentile`` % of the group at or below it.
    Nulls are ignored, and ``weight`` optionally names a column of row counts. A histogram locates
    the bin containing the target rank, and only the distinct values in that bin are sorted.
    """
    value = F.col(value_col).cast("double")
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("_rows"))
        .withColumn("_bin", bin_index)
    )

    group_window = Window.partitionBy(*keys)
    target_rank = floor_div(F.sum("_in_bin").over(group_window) * percentile + 99, 100)
    count_below = F.sum("_in_bin").over(group_window.orderBy("_bin")) - F.col("_in_bin")
    target_bins_df = (
        counts_df.groupBy(*keys, "_bin")
        .agg(F.sum("_rows").alias("_in_bin"))
        .withColumn("_rank", target_rank - count_below)
        .filter(F.col("_rank").between(1, F.col("_in_bin")))
    )
    return (
        null_safe_join(counts_df, target_bins_df, [*keys, "_bin"], "inner")
        .withColumn("_reached", F.sum("_rows").over(group_window.orderBy(value_col)))
        .filter(F.col("_reached") >= F.col("_rank"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
