"""Regional warnings for hours in which most reporting stations record high wind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date, truncate_to_utc_hour
from gustline.operators.messages import get_wind_readings
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import DatePartitionedFolder, UpsertFolder
from gustline.sources.tables import read_table
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

MIN_WINDY_STATIONS = 3

_REGION_HOUR_KEY = ("country", "region_name", "day", "hour_start")
_KEY_SCHEMA = "country string, region_name string, day date, hour_start timestamp"
_PEAK_SCHEMA = f"{_KEY_SCHEMA}, station_id bigint, peak_mph double"
_WARNING_SCHEMA = f"{_KEY_SCHEMA}, reporting bigint, windy bigint, peak_mph double"


def get_station_peaks(readings: DataFrame) -> DataFrame:
    """Return the peak wind speed per station and UTC arrival hour."""
    hourly = readings.groupBy(
        "station_id", truncate_to_utc_hour(F.col("broker_ts")).alias("hour_start")
    )
    peaks = hourly.agg(F.max("wind_mph").alias("peak_mph"))
    return peaks.withColumn("day", to_utc_date(F.col("hour_start")))


def build_region_warnings(peaks: DataFrame, threshold_mph: float) -> DataFrame:
    """Aggregate peaks into regional warnings, allowing multiple input rows per station and hour."""
    windy_count = F.col("windy")
    return (
        peaks.groupBy(*_REGION_HOUR_KEY, "station_id")
        .agg(F.max("peak_mph").alias("peak_mph"))
        .groupBy(*_REGION_HOUR_KEY)
        .agg(
            F.count("*").alias("reporting"),
            F.count_if(F.col("peak_mph") > threshold_mph).alias("windy"),
            F.max("peak_mph").alias("peak_mph"),
        )
        .filter(
            (windy_count >= MIN_WINDY_STATIONS) & (2 * windy_count > F.col("reporting"))
        )
    )


def stream_region_warnings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Warn per region and hour when most reporting stations, and at least three, record high wind.

    An hour is finalized once the stream advances past it or ends, so its warning is written once.
    If late readings arrive for that hour, the warning is updated or retracted.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    layout = (_REGION_HOUR_KEY, "day", "hour_start")
    peaks = DatePartitionedFolder(
        spark, f"{source.folder}/station_peaks", _PEAK_SCHEMA, *layout
    )
    warnings = UpsertFolder(
        spark, f"{source.folder}/warnings", _WARNING_SCHEMA, *layout
    )
    open_hour_state = source.state("open_hour", "day date, hour_start timestamp")

    def finalize_hours(hours: DataFrame, version: int) -> None:
        updated_warnings = build_region_warnings(
            peaks.around(hours), settings.threshold_mph
        )
        warnings.replace(
            warnings.around(hours, before=version), updated_warnings, version
        )

    def process_batch(batch: MicroBatch) -> None:
        stations = read_table(spark, data_dir, "stations").dropna(
            subset=["country", "region_name"]
        )
        peaks.append(batch.rows.join(stations, "station_id"))
        affected_hours = batch.rows.select("day", "hour_start").union(
            open_hour_state.read(before=batch.number)
        )
        with cached(affected_hours.distinct()) as hours:
            latest_hour = open_hour_state.publish(
                hours.orderBy(F.desc("hour_start")).limit(1), batch.number
            )
            finalize_hours(
                hours.join(latest_hour, "hour_start", "left_anti"), 2 * batch.number
            )

    def finalize_open_hour() -> None:
        last_batch = open_hour_state.newest_version()
        if last_batch is not None:
            finalize_hours(open_hour_state.read(), 2 * last_batch + 1)

    readings = get_wind_readings(source.messages()).select(
        "station_id", "wind_mph", "broker_ts"
    )
    source.job(
        readings,
        process_batch,
        in_order=False,
        condense=get_station_peaks,
        finish=finalize_open_hour,
    ).run()
    return warnings.read().drop("day")
