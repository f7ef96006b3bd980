"""Downsample old readings to hourly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    HOUR,
    seconds_to_date,
    datetime_to_seconds,
    seconds_to_timestamp_ntz,
)
from gustline.functions.wind import is_plausible_wind
from gustline.operators.instants import with_local_seconds
from gustline.operators.readings import (
    STATION_HOUR_KEY,
    clean_readings,
    mean_from_stats,
    single_reading_stats,
    reading_hour,
    wind_stats_aggregates,
)
from gustline.plans.upkeep.history import open_versioned_history
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.folders import DatePartitionedFolder

_SUMMARY_SCHEMA = """station_id bigint, hour bigint, day date,
    readings bigint, high_readings bigint, total_mph double, max_mph double"""


def downsample_old_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: datetime = datetime(2024, 10, 26),
) -> DataFrame:
    """Apply retention: aggregate readings before ``cutoff`` by hour and keep the rest.

    The summaries and quarantined invalid rows are written before the next history version drops
    those rows, so a failure in between loses no data. Returns the summaries and the
    remaining readings.
    """
    cutoff_seconds = datetime_to_seconds(cutoff)
    local_seconds = F.col("second")
    if cutoff_seconds % HOUR:
        raise ValueError(f"The cut-off must be a full hour, not {cutoff}")
    work_path = resolve_work_folder(spark, work_dir)
    versions = open_versioned_history(spark, data_dir, work_path)
    summaries = DatePartitionedFolder(
        spark,
        f"{work_path}/summaries",
        _SUMMARY_SCHEMA,
        STATION_HOUR_KEY,
        "day",
        "hour",
    )

    history = versions.read()
    parsed = with_local_seconds(history)
    passes_checks = (
        F.col("station_id").isNotNull()
        & is_plausible_wind(F.col("wind_mph"))
        & local_seconds.isNotNull()
    )
    is_valid = F.coalesce(passes_checks, F.lit(False))
    if not parsed.filter(~is_valid | (local_seconds < cutoff_seconds)).isEmpty():
        version = versions.next_version()
        # Compare the cutoff as a string to enable predicate pushdown.
        cutoff_str = seconds_to_timestamp_ntz(F.lit(cutoff_seconds)).cast("string")
        expired = clean_readings(history.filter(F.col("local_time") < cutoff_str))
        hourly_stats = expired.groupBy("station_id", reading_hour()).agg(
            *wind_stats_aggregates(settings.threshold_mph)
        )
        summaries.insert_missing(
            hourly_stats.withColumn("day", seconds_to_date(F.col("hour")))
        )
        files.write_once(
            parsed.filter(~is_valid).drop("second"),
            f"{work_path}/quarantine/version={version}",
        )
        versions.publish(
            parsed.filter(is_valid & (local_seconds >= cutoff_seconds)), version
        )

    by_hour = summaries.read().withColumnRenamed("hour", "second")
    recent = clean_readings(versions.read())
    by_reading = recent.select(
        "station_id", local_seconds, *single_reading_stats(settings.threshold_mph)
    )
    return _format_summaries(by_hour, "hour").unionByName(
        _format_summaries(by_reading, "reading")
    )


def _format_summaries(stats: DataFrame, grain: str) -> DataFrame:
    return stats.select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("second")).alias("start_time"),
        F.lit(grain).alias("grain"),
        "readings",
        "high_readings",
        mean_from_stats(),
        "max_mph",
    )
