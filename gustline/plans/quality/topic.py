"""Topic health checks: offset gaps, consumer lag and per-station completeness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import DAY, to_utc_date
from gustline.functions.numbers import bitmap_bit_mask, bitmap_word_index, floor_div
from gustline.operators.joins import HotKeys, skew_join
from gustline.operators.messages import ARRIVAL_ORDER, get_wind_readings
from gustline.operators.sequences import BlockedOrder
from gustline.session import materialize
from gustline.settings import DEFAULTS, Settings
from gustline.sources.commits import COMMIT_ORDER
from gustline.sources.tables import read_table
from gustline.sources.topics import read_messages

_WORDS_PER_BLOCK = 2**16


def topic_offset_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check every partition for offset gaps and duplicate deliveries.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is then a run of zeros
    inside a word, or the range between one word's last offset and the next word's first.
    """
    offset = F.col("msg_offset")
    # The bit string runs from the word's highest offset down to its base offset.
    bit_string = F.bin("bits")
    base_offset = F.col("word") * 64
    inner_gaps = F.regexp_extract_all(bit_string, F.lit("(0+)1"))
    words = (
        read_messages(spark, data_dir, settings)
        .groupBy("msg_partition", bitmap_word_index(offset).alias("word"))
        .agg(
            F.bit_or(bitmap_bit_mask(offset)).alias("bits"), F.count("*").alias("rows")
        )
        .withColumns(
            {
                "first": base_offset + (F.instr(F.reverse(bit_string), "1") - 1),
                "last": base_offset + (F.length(bit_string) - 1),
                "holes": F.transform(
                    inner_gaps, lambda zeros: F.length(zeros).cast("bigint")
                ),
            }
        )
    )
    word_order = BlockedOrder(
        ["msg_partition"], ["word"], floor_div(F.col("word"), _WORDS_PER_BLOCK)
    )
    leading_gap = F.col("first") - F.col("previous") - 1
    gaps = F.when(leading_gap > 0, F.array_append("holes", leading_gap)).otherwise(
        F.col("holes")
    )
    message_count = F.sum(F.bit_count("bits"))
    return (
        word_order.with_previous(words, F.col("last"), "previous")
        .groupBy("msg_partition")
        .agg(
            message_count.alias("messages"),
            (F.sum("rows") - message_count).alias("repeated_rows"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(F.size(gaps)).alias("holes"),
            (F.max("last") - F.min("first") - message_count + 1).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max(gaps)), F.lit(0)).alias("longest_hole"),
        )
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the lag and number of offset rewinds for each consumer and partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    messages = read_messages(spark, data_dir, settings)
    key_cols = ["consumer", "msg_partition"]
    committed_offset = F.col("last_offset")

    commit_order = BlockedOrder.by_instant(
        key_cols, COMMIT_ORDER, HotKeys.of(commits, key_cols)
    )
    latest_commits = (
        commit_order.with_previous(commits, committed_offset, "previous")
        .groupBy(*key_cols)
        .agg(
            F.max_by(committed_offset, F.struct(*COMMIT_ORDER)).alias("last_offset"),
            F.count_if(committed_offset < F.col("previous")).alias("rewinds"),
        )
    )
    partitions = messages.agg(F.collect_set("msg_partition")).scalar()
    consumers = (
        commits.select("consumer").distinct().withColumn("partitions", partitions)
    )
    consumer_offsets = materialize(
        consumers.select(
            "consumer", F.explode("partitions").alias("msg_partition")
        ).join(latest_commits, key_cols, "left")
    )
    backlog = (
        consumer_offsets.join(
            _count_unread_ranges(messages, consumer_offsets), "msg_partition"
        )
        .filter(committed_offset.isNull() | (F.col("above") >= committed_offset))
        .groupBy(*key_cols)
        .agg(
            F.sum("messages").alias("lag_messages"),
            F.min("oldest").alias("oldest_waiting"),
        )
    )
    return consumer_offsets.join(backlog, key_cols, "left").fillna(
        0, ["rewinds", "lag_messages"]
    )


def _count_unread_ranges(messages: DataFrame, consumer_offsets: DataFrame) -> DataFrame:
    """Count messages unread by at least one consumer, by the nearest lower committed offset."""
    offset = F.col("msg_offset")
    partition_commits = consumer_offsets.groupBy("msg_partition").agg(
        F.collect_set("last_offset").alias("marks"),
        F.bool_or(F.col("last_offset").isNull()).alias("never_read"),
    )
    return (
        skew_join(messages.select(*ARRIVAL_ORDER), partition_commits, ["msg_partition"])
        .withColumn(
            "above",
            F.array_max(F.filter("marks", lambda committed: committed < offset)),
        )
        .filter(F.col("never_read") | (offset > F.array_min("marks")))
        .groupBy("msg_partition", "above", bitmap_word_index(offset))
        .agg(
            F.bit_count(F.bit_or(bitmap_bit_mask(offset))).alias("messages"),
            F.min("broker_ts").alias("oldest"),
        )
        .groupBy("msg_partition", "above")
        .agg(F.sum("messages").alias("messages"), F.min("oldest").alias("oldest"))
    )


def station_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of expected polls that produced a reading, per listed station and day.

    Polls are expected only between the topic's first and last message of the day.
    """
    messages = read_messages(spark, data_dir, settings)
    period = F.col("poll_seconds")
    arrival_ts = F.col("broker_ts")
    stations = read_table(spark, data_dir, "stations").select(
        "station_id",
        F.when(period >= 1, period).otherwise(settings.poll_seconds).alias("period"),
    )
    day = to_utc_date(arrival_ts).alias("arrival_day")
    second_of_day = F.pmod(F.unix_seconds(arrival_ts), F.lit(DAY))

    def to_poll_slot(second: Column) -> Column:
        return floor_div(second, F.col("period"))

    arrivals = get_wind_readings(messages).select("station_id", arrival_ts)
    filled_slots = (
        skew_join(arrivals, stations, ["station_id"], keys_like=messages)
        .groupBy("station_id", day)
        .agg(F.count_distinct(to_poll_slot(second_of_day)).alias("filled_slots"))
    )
    daily_bounds = messages.groupBy(day).agg(
        F.min(second_of_day).alias("opens"), F.max(second_of_day).alias("closes")
    )
    calendar = daily_bounds.agg(
        F.collect_list(F.struct(*daily_bounds.columns))
    ).scalar()
    expected_slots = to_poll_slot(F.col("closes")) - to_poll_slot(F.col("opens")) + 1
    return (
        stations.withColumn("calendar", calendar)
        .select("station_id", "period", F.inline("calendar"))
        .select("station_id", "arrival_day", expected_slots.alias("expected_slots"))
        .join(filled_slots, ["station_id", "arrival_day"], "left")
        .fillna(0, ["filled_slots"])
        .withColumn("completeness", F.col("filled_slots") / F.col("expected_slots"))
    )
