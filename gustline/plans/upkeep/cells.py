"""Compact, read, export and reconcile the key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numbers import nan_to_null
from gustline.functions.wind import alert_flag
from gustline.operators.cells import (
    CELL_KEY,
    COLUMN_FAMILY,
    PUT_ORDER,
    decode_cells,
    parse_cell_number,
    get_latest_puts,
    decode_utf8,
    wind_cells,
)
from gustline.operators.joins import skew_join
from gustline.operators.messages import ARRIVAL_ORDER
from gustline.operators.rows import top_n_per_key, union_all
from gustline.session import cached, materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.cell_store import read_puts
from gustline.sources.external_store import (
    WriterFactory,
    create_folder_writer_factory,
    write_cells,
    read_stored_cells,
)
from gustline.sources.folders import publish
from gustline.sources.history import HISTORY_KEY
from gustline.sources.tables import read_table

_MEASURES = ("wind_mph", "gust_mph", "humidity")
_MATCH_STATUSES = ("agreeing", "differing", "history_only", "cells_only")


def compact_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, versions: int = 2
) -> DataFrame:
    """Rewrite the key-value store sorted by cell key, retaining each cell's latest versions."""
    if versions < 1:
        raise ValueError(
            "Compaction must keep at least the visible version of each cell"
        )
    puts = read_puts(spark, data_dir)
    retained = top_n_per_key(
        puts, CELL_KEY, [F.desc(name) for name in PUT_ORDER], versions, "version_no"
    )
    path = f"{resolve_work_folder(spark, work_dir)}/cells"
    return decode_cells(publish(retained.orderBy(*CELL_KEY, "version_no"), path)).drop(
        *ARRIVAL_ORDER
    )


def cells_to_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the key-value store as a typed table and recompute the alert flag, which is not stored.

    A latest value that is not a plain decimal becomes null, with no fallback to older versions.
    """
    latest_measures = (
        F.max_by(
            "number", F.when(F.col("qualifier") == name, F.struct(*PUT_ORDER))
        ).alias(name)
        for name in _MEASURES
    )
    return (
        read_puts(spark, data_dir)
        .filter(F.col("cell_family") == COLUMN_FAMILY)
        .withColumn("number", parse_cell_number(F.col("cell_value")))
        .groupBy("station_id", "row_key")
        .agg(*latest_measures, F.count("*").alias("puts"))
        .select(
            "station_id",
            decode_utf8(F.col("row_key")).alias("local_time"),
            *(nan_to_null(F.col(name)).alias(name) for name in _MEASURES),
            alert_flag(F.col("wind_mph"), settings.threshold_mph).alias("is_alert"),
            "puts",
        )
    )


def export_cells_to_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mirror: WriterFactory | None = None,
) -> DataFrame:
    """Write the latest version of each cell to a key-value store and return the stored cells.

    The target is ``mirror`` if configured, otherwise a folder under the work directory.
    """
    writer_factory = mirror or create_folder_writer_factory(
        spark, resolve_work_folder(spark, work_dir)
    )
    write_cells(get_latest_puts(read_puts(spark, data_dir)), writer_factory)
    return read_stored_cells(spark, writer_factory).select(
        decode_utf8(F.col("store_key")).alias("store_key"),
        "cell_family",
        "qualifier",
        F.hex("cell_value").alias("value_hex"),
    )


def reconcile_history_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each station's matched, mismatched and missing keys between the history and the store.

    The history table is first-write-wins and the key-value store is last-write-wins, so resends
    and DST transitions make them diverge. The repairs table gets one row per distinct history wind
    speed for every key that does not match.
    """
    history = read_table(spark, data_dir, "wind_history").select(
        *HISTORY_KEY, "wind_mph"
    )
    history = history.filter(
        F.col("local_time").isNotNull() & F.col("wind_mph").isNotNull()
    )
    cells = wind_cells(read_puts(spark, data_dir))

    output_dir = resolve_work_folder(spark, work_dir)
    with cached(_reconcile_cells(history, cells)) as reconciled:
        mismatches = reconciled.filter(F.col("verdict") != "agreeing")
        has_conflicts = F.col("winds") > 1
        conflicting_keys = materialize(
            mismatches.filter(has_conflicts).drop("wind_mph")
        )
        conflicting_rows = skew_join(history, conflicting_keys, HISTORY_KEY).distinct()
        publish(
            mismatches.filter(~has_conflicts)
            .unionByName(conflicting_rows)
            .drop("winds"),
            f"{output_dir}/repairs",
        )
        counts = (
            F.count_if(F.col("verdict") == name).alias(name) for name in _MATCH_STATUSES
        )
        return publish(
            reconciled.groupBy("station_id").agg(*counts), f"{output_dir}/counts"
        )


def _reconcile_cells(history: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each key's match status, cell value, and distinct count and max of history speeds."""
    in_history = F.bool_or("in_history")
    in_cells = F.count("cell_value") > 0
    match_status = (
        F.when(F.bool_or("in_both"), "agreeing")
        .when(in_history & in_cells, "differing")
        .when(in_history, "history_only")
        .otherwise("cells_only")
    )
    source_dfs = [
        history.withColumn("in_history", F.lit(True)),
        cells.withColumn("wind_mph", parse_cell_number(F.col("cell_value"))),
    ]
    return (
        union_all(source_dfs)
        .groupBy(*HISTORY_KEY, "wind_mph")
        .agg(
            in_history.alias("in_history"),
            (in_history & in_cells).alias("in_both"),
            F.max("cell_value").alias("cell_value"),
        )
        .groupBy(*HISTORY_KEY)
        .agg(
            match_status.alias("verdict"),
            F.max("cell_value").alias("cell_value"),
            F.max(F.when(F.col("in_history"), F.col("wind_mph"))).alias("wind_mph"),
            F.count_if("in_history").alias("winds"),
        )
    )
