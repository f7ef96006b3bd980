"""Forward the topic's messages, dropping duplicates caused by producer retries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_SECOND, MINUTE, time_bucket_index
from gustline.operators.messages import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from gustline.operators.rows import union_all
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.topics import FolderTopic
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

# For null payloads, ``alone`` holds the partition and offset so that these messages stay distinct.
_DEDUP_KEY = ("station_id", "payload", "alone")
_GROUP_SCHEMA = """station_id bigint, payload binary,
    alone struct<msg_partition: int, msg_offset: bigint>, period bigint,
    first struct<broker_ts: timestamp, msg_partition: int, msg_offset: bigint>, last_at bigint"""


def group_duplicates(messages: DataFrame, within_seconds: int) -> DataFrame:
    """Return the ``first`` message and last arrival time per deduplication key and time bucket.

    Buckets are ``within_seconds`` long, so every message after the first in a group is a resend.
    Partial aggregation removes these before the shuffle.
    """
    time_bucket = time_bucket_index(F.col("broker_ts"), within_seconds).alias("period")
    return (
        messages.withColumn(
            "alone", F.when(F.col("payload").isNull(), F.struct(*MESSAGE_ID_COLUMNS))
        )
        .groupBy(*_DEDUP_KEY, time_bucket)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.max(F.unix_micros("broker_ts")).alias("last_at"),
        )
    )


def find_original_messages(
    groups: DataFrame, stored_groups: DataFrame, within_seconds: int
) -> DataFrame:
    """Return each group's first message, unless a duplicate precedes it within the time limit.

    Both ``groups`` and ``stored_groups`` are checked for earlier duplicates.
    """
    by_arrival = Window.partitionBy(*_DEDUP_KEY).orderBy("first", "is_new")
    previous_at = F.max("last_at").over(
        by_arrival.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("first.broker_ts") - F.col("previous")
    return (
        union_all([stored_groups, groups.withColumn("is_new", F.lit(True))])
        .withColumn("previous", previous_at)
        .filter(
            F.col("is_new")
            & (gap.isNull() | (gap > within_seconds * MICROS_PER_SECOND))
        )
        .select(*_DEDUP_KEY, "period", "first.*")
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    within_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Forward each message to a clean topic, unless a duplicate arrived shortly before it.

    Messages are processed in arrival order, so the job only needs to retain state for the last
    ``within_seconds``.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    clean_topic = FolderTopic(spark, f"{source.folder}/clean_topic")
    state = source.state("recent", _GROUP_SCHEMA)

    def deduplicate_batch(batch: MicroBatch) -> None:
        stored_groups = state.read(before=batch.number)
        with cached(group_duplicates(batch.rows, within_seconds)) as groups:
            clean_topic.append(
                find_original_messages(groups, stored_groups, within_seconds),
                batch.token,
            )
            all_groups = union_all([groups, stored_groups])
            cutoff = (
                all_groups.agg(F.max("last_at")).first()[0]
                - within_seconds * MICROS_PER_SECOND
            )
            state.publish(all_groups.filter(F.col("last_at") >= cutoff), batch.number)

    source.job(
        source.messages().drop("topic", "ts_type"), deduplicate_batch, skip_handled=True
    ).run()
    return clean_topic.read().select(*MESSAGE_ID_COLUMNS, "station_id", "broker_ts")
