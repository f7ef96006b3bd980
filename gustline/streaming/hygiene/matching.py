"""Join the response stream to the topic to find polls whose message never arrived."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_SECOND, MINUTE, seconds_to_date
from gustline.functions.numbers import floor_div
from gustline.operators.instants import with_age
from gustline.operators.joins import skew_join
from gustline.operators.messages import MESSAGE_ID_COLUMNS, decode
from gustline.operators.rows import deduplicate_rows, union_all
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import DatePartitionedFolder, UpsertFolder
from gustline.sources.tables import stream_table
from gustline.streaming.jobs import MicroBatch, get_progress_folder
from gustline.streaming.subscription import subscribe

# Polls and messages match on station and ``stamp``, their local time converted to epoch seconds.
_MATCH_KEY = ("station_id", "stamp", "day")
_MATCH_KEY_SCHEMA = "station_id bigint, stamp bigint, day date"
_EVENT_SCHEMA = f"{_MATCH_KEY_SCHEMA}, at bigint, poll_id bigint, msg_partition int, msg_offset bigint"
_POLL_SCHEMA = f"poll_id bigint, {_MATCH_KEY_SCHEMA}, matches bigint, delay_ms bigint"
_UNMATCHED_SCHEMA = f"poll_id bigint, {_MATCH_KEY_SCHEMA}, overdue_at timestamp"


def build_match_events(
    responses: DataFrame, messages: DataFrame, zone: str, within_seconds: int
) -> DataFrame:
    """Union answered polls with messages that arrived in time to match one.

    The ``at`` column holds the poll or arrival time in epoch microseconds.
    """
    polls = responses.filter(F.col("body").isNotNull()).select(
        "poll_id",
        "station_id",
        F.unix_seconds("polled_at").alias("stamp"),
        F.unix_micros("polled_at").alias("at"),
    )
    decoded = with_age(
        decode(messages.dropna(subset="station_id")), "broker_ts", zone, "age"
    )
    timely_messages = decoded.filter(F.col("age").between(0, within_seconds)).select(
        *MESSAGE_ID_COLUMNS,
        "station_id",
        (F.unix_seconds("broker_ts") - F.col("age")).alias("stamp"),
        F.unix_micros("broker_ts").alias("at"),
    )
    return union_all([polls, timely_messages]).withColumn(
        "day", seconds_to_date(F.col("stamp"))
    )


def match_polls(events: DataFrame, within_seconds: int) -> DataFrame:
    """Return each poll with its number of ``matches`` and the ``delay_ms`` to the first match.

    Running totals avoid a pairwise join of polls and messages: the match count is the number of
    messages with the same key at or after the poll time, minus those after its deadline. Exact
    times matter only in the first and last second of the match window, so all messages in between
    are aggregated into one row before the shuffle.
    """
    is_poll = F.col("poll_id").isNotNull()
    newest_first = Window.partitionBy(*_MATCH_KEY).orderBy(-F.col("at"))
    too_late = newest_first.rangeBetween(
        Window.unboundedPreceding, -within_seconds * MICROS_PER_SECOND - 1
    )
    match_count = F.sum("messages").over(newest_first) - F.coalesce(
        F.sum("messages").over(too_late), F.lit(0)
    )
    next_message_at = F.min(F.when(F.col("messages") > 0, F.col("at"))).over(
        newest_first
    )
    delay_ms = F.when(match_count > 0, floor_div(next_message_at - F.col("at"), 1000))
    is_boundary = (floor_div(F.col("at"), MICROS_PER_SECOND) - F.col("stamp")).isin(
        0, within_seconds
    )
    match_stats = (
        events.groupBy(*_MATCH_KEY, F.when(is_boundary, F.col("at")).alias("moment"))
        .agg(
            F.min("at").alias("at"),
            F.count_if(~is_poll).alias("messages"),
            F.bool_or(is_poll).alias("polled"),
        )
        .withColumns({"matches": match_count, "delay_ms": delay_ms})
        .filter("polled")
        .drop("moment", "messages", "polled")
    )
    return skew_join(
        events.filter(is_poll).drop(*MESSAGE_ID_COLUMNS),
        match_stats,
        [*_MATCH_KEY, "at"],
    )


def stream_match_polls(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    within_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Compute the count and delay of messages arriving shortly after each answered poll.

    Either stream may lag the other by any amount: events from both are persisted, and a poll is
    rematched whenever a new row arrives for its match key. Polls without a match are stored in the
    ``unmatched`` table, with the time at which they become overdue and should be republished.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    source = subscribe(spark, data_dir, work_folder, settings)
    event_key = ("poll_id", *MESSAGE_ID_COLUMNS)
    events = DatePartitionedFolder(
        spark, f"{source.folder}/events", _EVENT_SCHEMA, event_key, "day", "stamp"
    )
    polls = UpsertFolder(
        spark, f"{source.folder}/polls", _POLL_SCHEMA, ["poll_id"], "day", "stamp"
    )
    unmatched = open_unmatched_polls(spark, work_folder, settings)

    def match_batch(batch: MicroBatch) -> None:
        new_events = events.missing(batch.rows.drop("arrival"))
        stored_events = events.matching(
            batch.rows.select(*_MATCH_KEY).distinct(), _MATCH_KEY
        )
        with cached(
            match_polls(new_events.unionByName(stored_events), within_seconds)
        ) as results:
            polls.upsert(results, batch.number)
            overdue_at = F.timestamp_micros(
                F.col("at") + within_seconds * MICROS_PER_SECOND
            )
            pending = results.filter(F.col("matches") == 0)
            pending = pending.select(
                "poll_id", *_MATCH_KEY, overdue_at.alias("overdue_at")
            )
            unmatched.replace(
                unmatched.matching(results, batch.number), pending, batch.number
            )
        events.append(new_events)

    responses = stream_table(spark, data_dir, "poll_responses")
    event_stream = build_match_events(
        responses, source.messages(), settings.zone, within_seconds
    )
    arrivals = event_stream.withColumn("arrival", F.timestamp_micros("at"))
    source.job(
        arrivals,
        match_batch,
        arrival="arrival",
        in_order=False,
        condense=deduplicate_rows,
    ).run()
    return polls.read().drop("stamp", "day")


def open_unmatched_polls(
    spark: SparkSession, work_dir: str, settings: Settings
) -> UpsertFolder:
    """Open the table of polls with no matching message in the job's work folder."""
    path = f"{get_progress_folder(work_dir, settings)}/unmatched"
    return UpsertFolder(spark, path, _UNMATCHED_SCHEMA, ["poll_id"], "day", "stamp")
