"""Convert poll timestamps to the producer's and each station's time zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE, format_local_time, utc_to_local_seconds
from gustline.operators.joins import skew_join
from gustline.operators.polls import POLL_COLUMNS
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table

# IANA time zone IDs that Java omits, mapped to their canonical IDs.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def resolve_time_zone(spark: SparkSession, column: str) -> Column:
    """Return a Spark-compatible time zone if the column exactly matches an IANA ID, else null."""
    java = spark._jvm.java
    available_ids = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds())
    quoted_ids = ", ".join(
        f"'{zone}'" for zone in available_ids.split() if not zone.startswith("SystemV/")
    )
    zone = F.when(F.expr(f"`{column}` IN ({quoted_ids})"), F.col(column))
    for alias, canonical_id in _ZONE_ALIASES.items():
        zone = zone.when(F.col(column) == alias, canonical_id)
    return zone


def stamp_station_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each poll's producer local time, station local time and station UTC offset.

    An unknown station or time zone yields nulls instead of failing the job.
    """
    zones = read_table(spark, data_dir, "stations").select(
        "station_id", resolve_time_zone(spark, "tz_id").alias("zone")
    )
    polls = read_table(spark, data_dir, "poll_responses").select(*POLL_COLUMNS)
    polled_at = F.col("polled_at")
    zone = F.col("zone")
    offset_seconds = utc_to_local_seconds(
        F.unix_seconds(polled_at), zone
    ) - F.unix_seconds(polled_at)
    return skew_join(
        polls.distinct(), zones, ["station_id"], "left", keys_like=polls
    ).select(
        "poll_id",
        "station_id",
        format_local_time(polled_at, settings.zone).alias("local_time"),
        format_local_time(polled_at, zone).alias("station_time"),
        (offset_seconds / MINUTE).cast("int").alias("offset_minutes"),
    )
