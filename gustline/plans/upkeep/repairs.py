"""Repair malformed timestamps and backfill missing readings in the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import parse_local_seconds
from gustline.functions.wind import alert_flag, is_plausible_wind
from gustline.operators.cells import parse_cell_number, wind_cells
from gustline.operators.rows import with_computed_column
from gustline.plans.upkeep.history import open_versioned_history
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.cell_store import read_puts
from gustline.sources.folders import publish
from gustline.sources.history import HISTORY_COLUMNS, open_history

_LENIENT_TIME_PATTERN = r"\A *\d{4}-\d{2}-\d{2}[ T]\d{1,2}:\d{2}(:\d{2})? *\z"


def normalize_time(time_str: Column) -> Column:
    """Convert a valid but slightly misformatted time to the producer's format, else return null."""
    normalized = time_str.try_cast("timestamp_ntz").cast("string")
    needs_repair = (
        time_str.rlike(_LENIENT_TIME_PATTERN) & parse_local_seconds(time_str).isNull()
    )
    return F.when(
        needs_repair & parse_local_seconds(normalized).isNotNull(), normalized
    )


def repair_history_times(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize history times that are space-padded or missing seconds or a leading zero.

    All reports skip such rows. The repaired copy preserves every row. Times that include a time
    zone are left unchanged, since converting them would be a guess. Returns the repaired rows.
    """
    versions = open_versioned_history(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    history = with_computed_column(
        versions.read(), "new_time", normalize_time(F.col("local_time"))
    )
    repaired = history.filter(F.col("new_time").isNotNull())
    if versions.newest_version() is None or not repaired.isEmpty():
        versions.publish(
            history.withColumn("local_time", F.coalesce("new_time", "local_time"))
        )
    return repaired.withColumnRenamed("local_time", "old_time").drop("is_alert")


def restore_history_from_cells(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill a copy of the history with readings that exist only in the cell store.

    The two consumers lose rows independently, so each store can fill gaps in the other. Only rows
    with a valid time and a plausible wind speed are restored. Returns the inserted rows.
    """
    work_path = resolve_work_folder(spark, work_dir)
    history = open_history(spark, data_dir, work_path, settings)
    wind = F.col("wind_mph")
    readings = materialize(
        wind_cells(read_puts(spark, data_dir))
        .withColumn("wind_mph", parse_cell_number(F.col("cell_value")))
        .filter(
            is_plausible_wind(wind)
            & parse_local_seconds(F.col("local_time")).isNotNull()
        )
        .withColumn("is_alert", alert_flag(wind, settings.threshold_mph))
        .select(*HISTORY_COLUMNS)
    )
    restored = publish(history.missing(readings), f"{work_path}/restored")
    history.append(restored)
    return restored
