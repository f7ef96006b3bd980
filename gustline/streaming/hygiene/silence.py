"""Detect producers that have stopped sending messages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, MICROS_PER_SECOND, to_utc_date
from gustline.operators.rows import union_all
from gustline.operators.spans import merge_spans, to_spans
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import UpsertFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_KEY = ("station_id", "last_seen", "back_at", "back_day")
_SILENCE_SCHEMA = "station_id bigint, last_seen bigint, back_at bigint, back_day date"
_SEEN_SCHEMA = "station_id bigint, first_seen bigint, last_seen bigint"


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    patience_seconds: int = HOUR,
) -> DataFrame:
    """Record each gap in a station's messages that is longer than ``patience_seconds``.

    Time advances with the topic's broker timestamps, not the wall clock. An open gap is written
    with a null ``back_at`` and replaced when the station resumes sending.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    path = f"{source.folder}/silences"
    gap_table = UpsertFolder(spark, path, _SILENCE_SCHEMA, _KEY, "back_day", "back_at")
    station_state = source.state("last_seen", _SEEN_SCHEMA)
    timeout = patience_seconds * MICROS_PER_SECOND
    last_seen = F.col("last_seen")
    back_at = F.col("back_at")

    def to_active_spans(messages: DataFrame) -> DataFrame:
        return to_spans(messages, F.unix_micros("broker_ts"), timeout)

    def update_gaps(batch: MicroBatch) -> None:
        prev_state = station_state.read(before=batch.number)
        spans = batch.rows.withColumnsRenamed(
            {"start": "first_seen", "end": "last_seen"}
        )
        by_station = spans.unionByName(prev_state).groupBy("station_id")
        bounds = F.min("first_seen").alias("first_seen"), F.max(last_seen).alias(
            "last_seen"
        )
        station_state.publish(by_station.agg(*bounds), batch.number)
        time_aggs = (
            F.min("start"),
            F.max(last_seen),
            F.greatest(F.max("end"), F.max(last_seen)),
        )
        batch_start, prev_latest, latest = map(
            F.lit, union_all([batch.rows, prev_state]).agg(*time_aggs).first()
        )

        # Only stations that have sent a message or have just timed out need updating.
        timed_out = prev_state.filter(
            (last_seen >= prev_latest - timeout) & (last_seen < latest - timeout)
        )
        affected = union_all([batch.rows, timed_out]).select("station_id")
        # Read closed gaps as well as open ones, as data from a lagging partition can split them.
        ends_after_start = (F.col("back_day") >= _day_from_micros(batch_start)) & (
            back_at > batch_start
        )
        recent_gaps = gap_table.read(
            F.col("back_day").isNull() | ends_after_start, before=batch.number
        )
        old_gaps, old_bounds = (
            df.join(affected, "station_id", "left_semi")
            for df in (recent_gaps, prev_state)
        )
        active_spans = batch.rows.unionByName(_get_active_spans(old_gaps, old_bounds))
        new_gaps = _find_gaps(
            merge_spans(active_spans.dropna(subset="station_id"), timeout)
        ).filter(back_at.isNotNull() | (latest - last_seen > timeout))
        gap_table.replace(
            old_gaps,
            new_gaps.withColumn("back_day", _day_from_micros(back_at)),
            batch.number,
        )

    arrivals = source.messages().select("station_id", "broker_ts")
    source.job(arrivals, update_gaps, in_order=False, condense=to_active_spans).run()
    timestamp_cols = (
        F.timestamp_micros(name).alias(name) for name in ("last_seen", "back_at")
    )
    return gap_table.read().select("station_id", *timestamp_cols)


def _day_from_micros(micros: Column) -> Column:
    return to_utc_date(F.timestamp_micros(micros))


def _get_active_spans(gaps: DataFrame, station_bounds: DataFrame) -> DataFrame:
    """Return the spans between each station's first and last message, excluding the given gaps."""
    closed_gaps = gaps.filter(F.col("back_at").isNotNull())
    by_station = Window.partitionBy("station_id")
    start = F.coalesce(
        F.lag("back_at").over(by_station.orderBy("last_seen")),
        F.min("first_seen").over(by_station),
    )
    return union_all([closed_gaps, station_bounds]).select(
        "station_id", start.alias("start"), F.col("last_seen").alias("end")
    )


def _find_gaps(spans: DataFrame) -> DataFrame:
    next_start = F.lead("start").over(Window.partitionBy("station_id").orderBy("start"))
    return spans.select(
        "station_id", F.col("end").alias("last_seen"), next_start.alias("back_at")
    )
