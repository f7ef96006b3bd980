"""Per-station wind statistics over sliding windows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    HOUR,
    MINUTE,
    seconds_to_date,
    to_utc_date,
    seconds_to_timestamp_ntz,
)
from gustline.functions.numbers import floor_to
from gustline.operators.joins import fits_broadcast
from gustline.operators.messages import get_timed_readings
from gustline.operators.readings import (
    mean_from_stats,
    merge_stats_aggregates,
    single_reading_stats,
)
from gustline.operators.rows import union_all
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import UpsertFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_KEY = ("station_id", "day", "start")
_WINDOW_SCHEMA = """station_id bigint, day date, start bigint,
    readings bigint, high_readings bigint, total_mph double, max_mph double"""


def stream_sliding_wind(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    length_seconds: int = HOUR,
    slide_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Maintain each station's reading count, mean and max wind per sliding event-time window.

    Each micro-batch merges its partial aggregates into the stored windows it affects, so a reading
    updates its windows no matter how late it arrives.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    windows_table = UpsertFolder(
        spark, f"{source.folder}/windows", _WINDOW_SCHEMA, _KEY, "day", "start"
    )

    def merge_batch(batch: MicroBatch) -> None:
        pane_seconds = math.gcd(length_seconds, slide_seconds)
        with cached(
            _aggregate_panes(batch.rows, pane_seconds, settings.threshold_mph)
        ) as panes:
            partitioned_panes = (
                panes
                if fits_broadcast(batch.rows)
                else _repartition_by_station_day(panes)
            )
            updates = _explode_to_windows(
                partitioned_panes, length_seconds, slide_seconds
            )
            combined = union_all(
                [
                    updates.withColumn("new", F.lit(True)),
                    windows_table.near(updates, batch.number),
                ]
            )
            totals = combined.groupBy(*_KEY).agg(
                *merge_stats_aggregates(), F.bool_or("new").alias("changed")
            )
            windows_table.upsert(totals.filter("changed"), batch.number)

    readings = get_timed_readings(source.messages())
    deduplicate = source.without_repeats
    source.job(
        readings, merge_batch, in_order=False, condense=deduplicate, skip_handled=True
    ).run()
    return windows_table.read().select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("start")).alias("window_start"),
        "readings",
        "high_readings",
        mean_from_stats(),
        "max_mph",
    )


def _aggregate_panes(
    readings: DataFrame, pane_seconds: int, threshold_mph: float
) -> DataFrame:
    """Pre-aggregate readings by station and pane, an interval that crosses no window boundary."""
    pane = F.timestamp_seconds(floor_to(F.col("second"), pane_seconds)).alias("pane")
    stats = readings.select("station_id", pane, *single_reading_stats(threshold_mph))
    return stats.groupBy("station_id", "pane").agg(*merge_stats_aggregates())


def _repartition_by_station_day(panes: DataFrame) -> DataFrame:
    """Co-locate adjacent panes so that their exploded rows are combined map-side."""
    return panes.repartition("station_id", to_utc_date(F.col("pane")))


def _explode_to_windows(
    panes: DataFrame, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Explode each pane into one row per window that contains it."""
    window = F.window("pane", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    start = F.unix_seconds("window.start")
    windowed = panes.select("*", window).withColumns(
        {"start": start, "day": seconds_to_date(start)}
    )
    return windowed.drop("window", "pane")
