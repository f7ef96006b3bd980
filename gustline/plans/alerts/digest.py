"""Aggregate alerts into one digest per recipient and day to reduce notification volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_date, utc_to_local_seconds
from gustline.operators.rows import top_n_per_key
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

TOP_STATIONS = 3

_DIGEST_KEY = ["recipient", "digest_day"]
_BODY_TEMPLATE = "%d alerts about %d readings at %d stations. The peak was %s mph. Windiest stations: %s."


def recipient_daily_digest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a digest message per recipient and local day to an outbox, and return its metrics."""
    day = seconds_to_date(
        utc_to_local_seconds(F.unix_seconds("raised_at"), settings.zone)
    )
    per_station = (
        read_table(spark, data_dir, "alert_outbox")
        .withColumns({"recipient": F.lower(F.trim("recipient")), "digest_day": day})
        .groupBy(*_DIGEST_KEY, "station_id")
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct(F.struct("local_time")).alias("readings"),
            F.max("wind_mph").alias("peak_mph"),
        )
    )
    with cached(per_station):
        totals = per_station.groupBy(*_DIGEST_KEY).agg(
            F.sum("alerts").alias("alerts"),
            F.sum("readings").alias("readings"),
            F.count("station_id").alias("station_count"),
            F.max("peak_mph").alias("peak_mph"),
        )
        digests = totals.join(
            _get_windiest_stations(per_station), _DIGEST_KEY, "left"
        ).withColumn("top_stations", F.coalesce("top_stations", F.array()))
        metric_cols = ("alerts", "readings", "station_count", "peak_mph")
        stations = F.array_join(F.col("top_stations").cast("array<string>"), ", ")
        messages = digests.withColumns(
            {
                "subject": F.concat(
                    F.lit(f"{settings.subject}: digest of "), "digest_day"
                ),
                "body": F.format_string(_BODY_TEMPLATE, *metric_cols, stations),
            }
        )
        return publish(
            messages, f"{resolve_work_folder(spark, work_dir)}/digests"
        ).drop("subject", "body")


def _get_windiest_stations(per_station: DataFrame) -> DataFrame:
    non_null = per_station.filter(F.col("station_id").isNotNull())
    top = top_n_per_key(
        non_null, _DIGEST_KEY, [F.desc("peak_mph"), "station_id"], TOP_STATIONS, "place"
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("place", "station_id")))
    return top.groupBy(*_DIGEST_KEY).agg(
        sorted_by_rank["station_id"].alias("top_stations")
    )
