"""Republish readings to a topic, either the full history or only undelivered polls."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_SECOND, MINUTE
from gustline.operators.joins import skew_join
from gustline.operators.messages import decode
from gustline.operators.polls import POLL_ORDER, stamped_readings
from gustline.operators.rows import deduplicate_rows
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.history import HISTORY_KEY
from gustline.sources.lookups import prefilter_by_keys
from gustline.sources.tables import read_table
from gustline.sources.topics import open_output_topic, read_messages


def republish_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each distinct stored reading to a topic, to seed a consumer or rebuild a store.

    Returns each message's key and payload as read back from the topic.
    """
    topic = open_output_topic(spark, resolve_work_folder(spark, work_dir), settings)
    reading_columns = ["local_time", "station_id", "wind_mph"]
    readings = (
        read_table(spark, data_dir, "wind_history").select(*reading_columns).distinct()
    )
    topic.publish(
        readings.withColumn("sent_at", F.current_timestamp()),
        reading_columns,
        uuid.uuid4().hex,
    )
    return topic.read().select("station_id", F.col("payload").cast("string"))


def republish_lost_polls(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    grace_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Republish successful polls whose (station, time) key is missing from the topic.

    Skips polls that predate the oldest retained message, which cannot be verified, and polls within
    the grace period of the newest, which may still be in flight. Returns the republished polls.
    """
    work_path = resolve_work_folder(spark, work_dir)
    messages = read_messages(spark, data_dir, settings)
    broker_micros = F.unix_micros("broker_ts")
    start, cutoff = messages.agg(
        F.min(broker_micros), F.max(broker_micros) - grace_seconds * MICROS_PER_SECOND
    ).first()
    responses = read_table(spark, data_dir, "poll_responses")
    eligible_responses = responses.filter(
        F.unix_micros("polled_at").between(start, cutoff)
    )

    polls = materialize(
        deduplicate_rows(stamped_readings(eligible_responses, settings.zone))
    )
    topic = open_output_topic(spark, work_path, settings)
    # If the input and output topics differ, also read the output to see what earlier runs sent.
    sent_messages = messages if settings.topic else messages.unionByName(topic.read())
    sent_keys = (
        prefilter_by_keys(decode(sent_messages), polls, HISTORY_KEY)
        .select(*HISTORY_KEY)
        .distinct()
    )
    lost_polls = publish(
        skew_join(polls, sent_keys, HISTORY_KEY, "left_anti"), f"{work_path}/lost_polls"
    )
    polls_to_resend = lost_polls.withColumn("sent_at", F.current_timestamp())
    topic.publish(polls_to_resend, POLL_ORDER, uuid.uuid4().hex)
    return lost_polls
