"""Bulk load, backfill and upsert jobs for the observation archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time
from gustline.functions.documents import parse_document
from gustline.functions.wind import alert_flag
from gustline.operators.cells import CELL_KEY, decode_cells, to_puts, get_visible_cells
from gustline.operators.polls import POLL_COLUMNS, POLL_ORDER
from gustline.operators.rows import (
    deduplicate_rows,
    first_per_key,
    union_all,
    with_computed_column,
)
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import VersionedFolder, publish
from gustline.sources.history import HISTORY_KEY, open_history
from gustline.sources.tables import read_table

CELL_MEASURES = (
    "wind_mph",
    "gust_mph",
    "wind_degree",
    "wind_dir",
    "pressure_mb",
    "temp_c",
    "humidity",
)


def _select_with_local_time(
    observations: DataFrame, zone: str, *fields: str
) -> DataFrame:
    local_time = format_local_time(F.col("polled_at"), zone).alias("local_time")
    return observations.select(
        *POLL_COLUMNS, local_time, *(f"obs_current.{name}" for name in fields)
    )


def observations_to_cells(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bulk-load the archive into the key-value layout, with one cell per main measurement.

    Output files are sorted by cell key with non-overlapping key ranges, as bulk import requires.
    """
    observations = read_table(spark, data_dir, "observations")
    puts = to_puts(
        _select_with_local_time(observations, settings.zone, *CELL_MEASURES),
        CELL_MEASURES,
        POLL_ORDER,
    )
    cells = get_visible_cells(puts, POLL_ORDER).orderBy(*CELL_KEY)
    return decode_cells(publish(cells, f"{resolve_work_folder(spark, work_dir)}/cells"))


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill a copy of the history from the archive, inserting only missing keys.

    Returns the inserted rows, each with its source ``poll_id``.
    """
    work_path = resolve_work_folder(spark, work_dir)
    history = open_history(spark, data_dir, work_path, settings)
    observations = read_table(spark, data_dir, "observations")
    candidates = _select_with_local_time(
        observations, settings.zone, "wind_mph"
    ).filter("wind_mph IS NOT NULL")
    existing_keys = history.near(candidates).select(*HISTORY_KEY).distinct()
    is_alert = alert_flag(F.col("wind_mph"), settings.threshold_mph).alias("is_alert")
    missing = (
        first_per_key(candidates, HISTORY_KEY, POLL_ORDER)
        .join(existing_keys, list(HISTORY_KEY), "left_anti")
        .select(*HISTORY_KEY, "wind_mph", is_alert, "poll_id")
    )
    inserted = publish(missing, f"{work_path}/backfills")
    history.append(inserted)
    return inserted


def merge_observation_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert responses into the archive, keyed by station and ``last_updated_epoch``.

    The latest poll for each key replaces the whole row. The result is written as a new version, so
    the previous one stays readable. Returns each row's outcome: ``inserted``, ``updated`` or ``kept``.
    """
    work_path = resolve_work_folder(spark, work_dir)
    archive = VersionedFolder(
        spark, f"{work_path}/archive", read_table(spark, data_dir, "observations")
    )
    responses = _as_observations(read_table(spark, data_dir, "poll_responses"))
    is_archived = F.col("archived")
    updated_epoch = F.col("obs_current.last_updated_epoch")
    candidates = union_all(
        [archive.read().withColumn("archived", F.lit(True)), responses]
    )

    reason = F.when(F.col("unreadable"), "unreadable").otherwise("no_epoch")
    quarantined = (
        candidates.filter(updated_epoch.isNull())
        .withColumn("reason", reason)
        .drop("unreadable")
    )
    row = F.struct("poll_id", "polled_at", "obs_location", "obs_current", is_archived)
    latest_records = (
        candidates.filter(updated_epoch.isNotNull())
        .groupBy("station_id", updated_epoch)
        .agg(
            F.max_by(row, F.struct(*POLL_ORDER, is_archived)).alias("row"),
            F.bool_or(is_archived).alias("known"),
        )
        .select("station_id", "row.*", "known")
    )
    outcome = (
        F.when(is_archived, "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    fields = (f"obs_current.{name}" for name in ("wind_mph", "gust_mph", "temp_c"))
    with cached(responses), cached(latest_records):
        publish(deduplicate_rows(quarantined), f"{work_path}/quarantine")
        archive.publish(latest_records)
        report = latest_records.select(
            "station_id", updated_epoch, "poll_id", *fields, outcome.alias("outcome")
        )
        return publish(report, f"{work_path}/merges")


def _as_observations(responses: DataFrame) -> DataFrame:
    """Convert responses to the archive schema, keeping the raw body only when parsing fails."""
    document = F.col("document")
    parsed = with_computed_column(responses, "document", parse_document(F.col("body")))
    return parsed.select(
        *POLL_COLUMNS,
        document["location"].alias("obs_location"),
        document["current"].alias("obs_current"),
        F.lit(False).alias("archived"),
        document.isNull().alias("unreadable"),
        F.when(document.isNull(), F.col("body")).alias("body"),
    )
