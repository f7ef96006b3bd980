"""Per-station wind time series: episodes, durations, rolling statistics and resampling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    seconds_to_date,
    seconds_to_timestamp_ntz,
)
from gustline.functions.numbers import floor_to
from gustline.operators.readings import (
    MAX_GAP_SECONDS,
    clean_readings,
    mean_from_stats,
    with_adjacent_readings,
    with_previous_reading,
)
from gustline.operators.runs import find_wind_runs
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table


def high_wind_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each station's consecutive high-wind readings into episodes with a start, peak and end.

    ``ended_by`` is ``calm``, ``gap`` (missing readings) or ``open`` (still ongoing).
    """
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    gap = F.col("next_second") - F.col("end")
    ended_by = (
        F.when(gap.isNull(), "open")
        .when(gap > MAX_GAP_SECONDS, "gap")
        .otherwise("calm")
    )
    episodes = find_wind_runs(
        readings, F.col("wind_mph") > settings.threshold_mph
    ).filter("state")
    return episodes.select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("start")).alias("start_time"),
        seconds_to_timestamp_ntz(F.col("end")).alias("end_time"),
        "readings",
        mean_from_stats(),
        "peak_mph",
        seconds_to_timestamp_ntz(F.col("peak_second")).alias("peak_time"),
        ended_by.alias("ended_by"),
    )


def time_above_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the high-wind duration per station and day, accounting for irregular polling.

    Each wind speed is carried forward until the next reading, for at most an hour.
    """
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    start = F.col("previous.second")
    wind = F.col("previous.wind_mph")
    midnight = F.col("midnight")
    end = F.least(F.col("second"), start + MAX_GAP_SECONDS)
    midnights = F.sequence(floor_to(start, DAY), floor_to(end - 1, DAY), F.lit(DAY))
    duration = F.least(end, midnight + DAY) - F.greatest(start, midnight)
    high_seconds = F.when(wind > settings.threshold_mph, duration).otherwise(0)
    return (
        with_previous_reading(readings)
        .filter(start.isNotNull())
        .withColumn("midnight", F.explode(midnights))
        .groupBy("station_id", seconds_to_date(midnight).alias("reading_day"))
        .agg(
            F.sum(duration).alias("covered_seconds"),
            F.sum(high_seconds).alias("high_seconds"),
            (F.sum(wind * duration) / F.sum(duration)).alias("weighted_mph"),
        )
    )


def rolling_wind(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Compute the count, mean and maximum over each reading's trailing window (default one hour).

    A sliding frame would be re-aggregated for every row, over thousands of readings at a busy
    station. Instead, each window is split into a prefix of the current time bucket and a suffix of
    the previous one, both cumulative aggregates. Each reading is therefore replicated into the
    next bucket.
    """
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    replicated = readings.withColumn(
        "is_own", F.explode(F.lit([True, False]))
    ).withColumn(
        "at", F.col("second") + F.when(F.col("is_own"), 0).otherwise(window_seconds)
    )
    bucket_window = Window.partitionBy("station_id", "clock_hour")
    prefix_window = bucket_window.orderBy("at")
    suffix_window = bucket_window.orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggs(
        agg_func: Callable[[Column], Column], value: Column
    ) -> tuple[Column, Column]:
        current = F.when(F.col("is_own"), value)
        previous = F.when(~F.col("is_own"), value)
        return agg_func(current).over(prefix_window), agg_func(previous).over(
            suffix_window
        )

    def rolling_sum(value: Column) -> Column:
        current, previous = partial_aggs(F.sum, value)
        return current + F.coalesce(previous, F.lit(0))

    wind = F.col("wind_mph")
    rolling_stats = {
        "readings": rolling_sum(F.lit(1)),
        "total_mph": rolling_sum(wind),
        "max_mph": F.greatest(*partial_aggs(F.max, wind)),
        "high_readings": rolling_sum((wind > settings.threshold_mph).cast("int")),
    }
    return (
        replicated.withColumn("clock_hour", floor_to(F.col("at"), window_seconds))
        .withColumns(rolling_stats)
        .filter("is_own")
        .select(
            "station_id",
            seconds_to_timestamp_ntz(F.col("second")).alias("reading_time"),
            "wind_mph",
            "readings",
            mean_from_stats(),
            "max_mph",
            "high_readings",
        )
    )


def resample_wind(
    spark: SparkSession, data_dir: str, step_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Resample readings to a regular grid per station, interpolating gaps of up to an hour."""
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    second = F.col("second")
    wind = F.col("wind_mph")
    grid = F.col("grid")
    prev_second = F.col("before.second")
    prev_wind = F.col("before.wind_mph")
    # Each reading generates the grid times in the interval (previous reading, current reading].
    start = floor_to(F.coalesce(prev_second, second - 1), step_seconds) + step_seconds
    grid_times = F.when(start <= second, F.sequence(start, second, F.lit(step_seconds)))
    interpolated = prev_wind + (wind - prev_wind) * (grid - prev_second) / (
        second - prev_second
    )
    return (
        with_adjacent_readings(readings)
        .withColumn("grid", F.explode(grid_times))
        .select(
            "station_id",
            seconds_to_timestamp_ntz(grid).alias("grid_time"),
            F.when(grid == second, wind).otherwise(interpolated).alias("wind_mph"),
            (grid != second).alias("interpolated"),
        )
    )
