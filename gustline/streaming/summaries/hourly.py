"""An hourly wind summary, backfilled from history and updated incrementally from the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_date, seconds_to_timestamp_ntz
from gustline.operators.messages import ARRIVAL_ORDER, get_timed_readings
from gustline.operators.readings import STATION_HOUR_KEY, clean_readings, reading_hour
from gustline.operators.rows import first_per_key, union_all
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import DatePartitionedFolder, UpsertFolder
from gustline.sources.tables import read_table
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_READING_KEY = ("station_id", "second")
_READING_SCHEMA = (
    "station_id bigint, second bigint, wind_mph double, hour bigint, day date"
)
_SUMMARY_SCHEMA = """station_id bigint, hour bigint, readings bigint, high_readings bigint,
    min_mph double, mean_mph double, max_mph double, day date"""


def refresh_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the history by station and hour, then upsert the hours affected by new messages.

    Readings are deduplicated by station and time, keeping the history row with the highest wind
    speed, or else the first message. The job stores these readings and recomputes each affected
    hour from them, which prevents double counting.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    readings_table = DatePartitionedFolder(
        spark, f"{source.folder}/readings", _READING_SCHEMA, _READING_KEY, "day", "hour"
    )
    summary_table = UpsertFolder(
        spark,
        f"{source.folder}/summary",
        _SUMMARY_SCHEMA,
        STATION_HOUR_KEY,
        "day",
        "hour",
    )
    readings_table.seed(
        _with_hour_and_day(clean_readings(read_table(spark, data_dir, "wind_history")))
    )
    summary_table.seed(_aggregate_hourly(readings_table.read(), settings.threshold_mph))

    def refresh_affected_hours(batch: MicroBatch) -> None:
        readings_table.insert_missing(batch.rows)
        affected_hours = batch.rows.select(
            *STATION_HOUR_KEY, "day", F.lit(True).alias("new")
        )
        combined = union_all(
            [readings_table.near(affected_hours, STATION_HOUR_KEY), affected_hours]
        )
        totals = _aggregate_hourly(
            combined, settings.threshold_mph, F.bool_or("new").alias("touched")
        )
        summary_table.upsert(totals.filter("touched"), batch.number)

    source.job(
        get_timed_readings(source.messages()),
        refresh_affected_hours,
        condense=_deduplicate_readings,
    ).run()
    hourly_summary = summary_table.read().withColumn(
        "hour", seconds_to_timestamp_ntz(F.col("hour"))
    )
    return hourly_summary.withColumnRenamed("hour", "hour_start").drop("day")


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return _with_hour_and_day(
        first_per_key(readings, _READING_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    )


def _with_hour_and_day(readings: DataFrame) -> DataFrame:
    return readings.select(
        "*", reading_hour(), seconds_to_date(F.col("second")).alias("day")
    )


def _aggregate_hourly(
    readings: DataFrame, threshold_mph: float, *extra_aggregates: Column
) -> DataFrame:
    return readings.groupBy(*STATION_HOUR_KEY, "day").agg(
        F.count("wind_mph").alias("readings"),
        F.count_if(F.col("wind_mph") > threshold_mph).alias("high_readings"),
        F.min("wind_mph").alias("min_mph"),
        F.avg("wind_mph").alias("mean_mph"),
        F.max("wind_mph").alias("max_mph"),
        *extra_aggregates,
    )
