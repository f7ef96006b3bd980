"""History rewrite jobs. Each job writes a new version and leaves the previous one unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_date, parse_local_seconds, to_utc_date
from gustline.functions.numbers import nan_to_null
from gustline.functions.wind import alert_flag
from gustline.operators.instants import with_utc_instants
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import VersionedFolder, publish
from gustline.sources.history import HISTORY_KEY
from gustline.sources.tables import read_table


def open_versioned_history(
    spark: SparkSession, data_dir: str, work_path: str
) -> VersionedFolder:
    """Open a versioned copy of the history, seeded from the table in the data folder."""
    return VersionedFolder(
        spark, f"{work_path}/history", read_table(spark, data_dir, "wind_history")
    )


def compact_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by key and compact it into large files partitioned by day.

    Keeps the row with the highest wind speed per key, ranking numbers above NaN and NaN above null.
    Rows with a null time are quarantined. The table is published only if the row counts reconcile.
    """
    work_path = resolve_work_folder(spark, work_dir)
    history = read_table(spark, data_dir, "wind_history")
    has_time = F.col("local_time").isNotNull()
    wind = F.col("wind_mph")
    quarantined = publish(history.filter(~has_time), f"{work_path}/quarantine")

    def validate_row_count(staged: DataFrame) -> None:
        actual = (staged.agg(F.sum("copies")).first()[0] or 0) + quarantined.count()
        if actual != (expected := history.count()):
            raise RuntimeError(f"Compaction accounts for {actual} of {expected} rows")

    max_wind_row = F.max(
        F.struct(nan_to_null(wind).alias("number"), wind, "is_alert")
    ).alias("best")
    reading_day = seconds_to_date(parse_local_seconds(F.col("local_time"))).alias(
        "reading_day"
    )
    compacted = (
        history.filter(has_time)
        .groupBy(*HISTORY_KEY)
        .agg(max_wind_row, F.count("*").alias("copies"))
        .select(*HISTORY_KEY, "best.wind_mph", "best.is_alert", "copies", reading_day)
        # Rebalance so small partitions become one file and large ones become evenly sized files.
        .hint("rebalance", "reading_day")
    )
    return publish(
        compacted, f"{work_path}/history", ["reading_day"], validate_row_count
    )


def rekey_history_utc(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Migrate the history from local time strings to UTC timestamps, partitioned by UTC date.

    An ``ambiguous`` time (DST overlap) resolves to the earlier timestamp. ``skipped`` (DST gap) and
    ``unreadable`` times are quarantined. Returns both the migrated and the quarantined rows.
    """
    work_path = resolve_work_folder(spark, work_dir)
    earlier = F.col("earlier")
    reading_ts = F.col("reading_ts")
    status = (
        F.when(F.col("second").isNull(), "unreadable")
        .when(earlier.isNull(), "skipped")
        .when(earlier < F.col("later"), "ambiguous")
        .otherwise("exact")
    )
    converted = (
        with_utc_instants(read_table(spark, data_dir, "wind_history"), settings.zone)
        .withColumns(
            {"reading_ts": F.timestamp_seconds(earlier), "time_status": status}
        )
        .drop("second", "earlier", "later")
    )
    valid_rows = converted.filter(reading_ts.isNotNull()).withColumn(
        "reading_day", to_utc_date(reading_ts)
    )
    migrated = publish(valid_rows, f"{work_path}/history", ["reading_day"])
    quarantined = publish(
        converted.filter(reading_ts.isNull()), f"{work_path}/quarantine"
    )
    return migrated.drop("reading_day").unionByName(quarantined).drop("is_alert")


def reflag_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the alert flags using the current threshold, preserving every row.

    Returns the corrected rows with their old and new flags.
    """
    versions = open_versioned_history(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    history = versions.read()
    expected_flag = alert_flag(F.col("wind_mph"), settings.threshold_mph)
    mismatched = history.filter(F.col("is_alert") != expected_flag)
    if versions.newest_version() is None or not mismatched.isEmpty():
        versions.publish(history.withColumn("is_alert", expected_flag))
    return mismatched.withColumnRenamed("is_alert", "old_flag").withColumn(
        "new_flag", expected_flag
    )
