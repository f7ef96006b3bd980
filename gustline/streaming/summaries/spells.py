"""Gap-based sessionization of high-wind readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE, seconds_to_date, seconds_to_timestamp_ntz
from gustline.operators.messages import get_timed_readings
from gustline.operators.spans import merge_spans, to_spans
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import UpsertFolder
from gustline.sources.lookups import Extent
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_KEY = ("station_id", "start", "end", "end_day")
_SPELL_SCHEMA = """station_id bigint, start bigint, end bigint, readings bigint, peak_mph double,
    end_day date"""


def stream_high_wind_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    gap_seconds: int = 45 * MINUTE,
) -> DataFrame:
    """Sessionize each station's high-wind readings. A gap of ``gap_seconds`` ends a session.

    A late reading can extend a session or merge two, in which case the stored rows are replaced.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    sessions_table = UpsertFolder(
        spark, f"{source.folder}/spells", _SPELL_SCHEMA, _KEY, "end_day", "end"
    )
    max_gap = gap_seconds - 1

    def is_within_gap(_date: str | None, first: Column, last: Column) -> Column:
        ends_after_cutoff = (F.col("end_day") >= seconds_to_date(first - max_gap)) & (
            F.col("end") >= first - max_gap
        )
        return ends_after_cutoff & (F.col("start") <= last + max_gap)

    def merge_batch(batch: MicroBatch) -> None:
        extent = Extent.of(
            batch.rows.withColumn("day", seconds_to_date(F.col("second"))),
            "day",
            "second",
        )
        candidate_sessions = sessions_table.read(
            extent.any_day(is_within_gap), before=batch.number
        )
        existing_sessions = candidate_sessions.join(
            batch.rows.select("station_id").distinct(), "station_id", "left_semi"
        )
        batch_spans = to_spans(
            batch.rows,
            F.col("second"),
            max_gap,
            F.count("*").alias("readings"),
            F.max("wind_mph").alias("peak_mph"),
        )
        merged_sessions = merge_spans(
            batch_spans.unionByName(existing_sessions.drop("end_day")),
            max_gap,
            F.sum("readings").alias("readings"),
            F.max("peak_mph").alias("peak_mph"),
        )
        sessions_table.replace(
            existing_sessions,
            merged_sessions.withColumn("end_day", seconds_to_date(F.col("end"))),
            batch.number,
        )

    high_readings = get_timed_readings(source.messages()).filter(
        F.col("wind_mph") > settings.threshold_mph
    )
    deduplicate = source.without_repeats
    source.job(
        high_readings,
        merge_batch,
        in_order=False,
        condense=deduplicate,
        skip_handled=True,
    ).run()
    return sessions_table.read().select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("start")).alias("start_time"),
        seconds_to_timestamp_ntz(F.col("end")).alias("end_time"),
        "readings",
        "peak_mph",
    )
