"""Clean the history into time series of ``station_id``, wall-clock ``second`` and ``wind_mph``.

A station has at most one reading per second, so each of its time blocks has a bounded row count.
That bound keeps window partitions small even for heavily skewed stations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR
from gustline.functions.numbers import floor_div, floor_to
from gustline.functions.wind import is_plausible_wind
from gustline.operators.instants import with_local_seconds
from gustline.operators.sequences import BlockedOrder
from gustline.operators.shuffles import is_large, repartition_if_large

BLOCK_SECONDS = 6 * HOUR
# The wind speed cannot be inferred between readings further apart than this.
MAX_GAP_SECONDS = HOUR
STATION_HOUR_KEY = ("station_id", "hour")


def get_valid_wind_history(history_df: DataFrame) -> DataFrame:
    """Return rows with a valid wind speed and time, keeping duplicates and null station ids."""
    parsed_df = with_local_seconds(
        history_df.filter(is_plausible_wind(F.col("wind_mph")))
    )
    return parsed_df.filter(F.col("second").isNotNull()).select(
        "station_id", "second", "wind_mph"
    )


def clean_readings(history_df: DataFrame) -> DataFrame:
    """Keep the valid reading with the highest wind speed for each station and timestamp.

    A large history is repartitioned so that it is aggregated in small tasks, not in the scan tasks.
    Each scan partition is pre-aggregated, so heavily duplicated readings never overload one task.
    """
    valid_df = get_valid_wind_history(
        history_df.filter(F.col("station_id").isNotNull())
    )
    if not is_large(valid_df):
        return _aggregate_max_wind(valid_df)
    blocked_df = valid_df.withColumns(
        {"block": reading_block(), "reader": F.spark_partition_id()}
    )
    return _aggregate_max_wind(
        _aggregate_max_wind(blocked_df, "block", "reader"), "block"
    ).drop("block")


def _aggregate_max_wind(df: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = repartition_if_large(df, "station_id", *extra_keys).groupBy(
        "station_id", *extra_keys, "second"
    )
    return grouped.agg(F.max("wind_mph").alias("wind_mph"))


def reading_hour() -> Column:
    """Truncate a reading's wall-clock ``second`` to the hour, aliased as ``hour``."""
    return floor_to(F.col("second"), HOUR).alias("hour")


def reading_block() -> Column:
    """Return the index of the time block that contains a reading."""
    return floor_div(F.col("second"), BLOCK_SECONDS)


def get_hourly_peaks(history_df: DataFrame) -> DataFrame:
    """Compute ``peak_mph`` per station and hour in one shuffle; duplicates cannot affect a max."""
    return (
        get_valid_wind_history(history_df.filter(F.col("station_id").isNotNull()))
        .groupBy("station_id", reading_hour())
        .agg(F.max("wind_mph").alias("peak_mph"))
    )


def get_hourly_means(history_df: DataFrame) -> DataFrame:
    """Compute ``mean_mph`` per station and hour."""
    return (
        repartition_if_large(
            clean_readings(history_df).select("*", reading_hour()), *STATION_HOUR_KEY
        )
        .groupBy(*STATION_HOUR_KEY)
        .agg(F.avg("wind_mph").alias("mean_mph"))
    )


def wind_stats_aggregates(threshold_mph: float) -> list[Column]:
    """Return summary aggregates over readings that ``merge_stats_aggregates`` can combine."""
    return [
        F.count("*").alias("readings"),
        F.count_if(F.col("wind_mph") > threshold_mph).alias("high_readings"),
        F.sum("wind_mph").alias("total_mph"),
        F.max("wind_mph").alias("max_mph"),
    ]


def single_reading_stats(threshold_mph: float) -> list[Column]:
    """Return the ``wind_stats_aggregates`` columns for a single reading, without aggregating."""
    wind_mph = F.col("wind_mph")
    return [
        F.lit(1).cast("bigint").alias("readings"),
        (wind_mph > threshold_mph).cast("bigint").alias("high_readings"),
        wind_mph.alias("total_mph"),
        wind_mph.alias("max_mph"),
    ]


def merge_stats_aggregates() -> list[Column]:
    """Return the aggregates that merge rows produced by ``wind_stats_aggregates``."""
    sums = [
        F.sum(name).alias(name) for name in ("readings", "high_readings", "total_mph")
    ]
    return [*sums, F.max("max_mph").alias("max_mph")]


def mean_from_stats() -> Column:
    """Compute ``mean_mph`` from the ``wind_stats_aggregates`` columns."""
    return (F.col("total_mph") / F.col("readings")).alias("mean_mph")


def with_previous_reading(readings_df: DataFrame) -> DataFrame:
    """Add ``previous``, a struct of the time and wind speed of the station's preceding reading."""
    time_order = BlockedOrder(["station_id"], ["second"], reading_block())
    return time_order.with_previous(
        readings_df, F.struct("second", "wind_mph"), "previous"
    )


def with_adjacent_readings(readings_df: DataFrame) -> DataFrame:
    """Add the adjacent readings as ``before`` and ``after``; null beyond ``MAX_GAP_SECONDS``.

    Readings near a block boundary are replicated to the adjacent block, so one shuffle suffices.
    """
    second = F.col("second")
    blocks = F.sequence(
        floor_div(second - MAX_GAP_SECONDS, BLOCK_SECONDS),
        floor_div(second + MAX_GAP_SECONDS, BLOCK_SECONDS),
    )
    window = Window.partitionBy("station_id", "_block").orderBy("second")
    reading = F.struct("second", "wind_mph")
    adjacent_cols = {
        "before": F.lag(reading).over(window),
        "after": F.lead(reading).over(window),
    }
    within_gap_cols = {
        name: F.when(
            F.abs(F.col(name)["second"] - second) <= MAX_GAP_SECONDS, F.col(name)
        )
        for name in adjacent_cols
    }
    return (
        readings_df.withColumn("_block", F.explode(blocks))
        .withColumns(adjacent_cols)
        .filter(F.col("_block") == reading_block())
        .withColumns(within_gap_cols)
        .drop("_block")
    )
