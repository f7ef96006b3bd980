"""Tests for folder-backed topics and the Kafka connector's row format and options."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gustline.operators.messages import ARRIVAL_ORDER, decode
from gustline.sources.topics import from_kafka_rows, open_topic, to_kafka_rows
from tests.support.compare import collect_sorted_rows


def make_readings_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        "id",
        F.nullif(F.col("id") % 3, F.lit(0)).alias("station_id"),
        F.col("id").cast("double").alias("wind_mph"),
        F.lit("t").alias("local_time"),
        F.timestamp_seconds(F.floor(F.col("id") / 40)).alias("sent_at"),
    )


def test_folder_topic_preserves_publish_order_with_contiguous_offsets(spark, work):
    for start, token in [(0, "a"), (50, "b"), (50, "b"), (100, "c")]:
        open_topic(spark, work).publish(
            make_readings_df(spark, start, start + 50), ["id"], token
        )
    messages = decode(open_topic(spark, work).read()).toArrow()
    assert [
        wind_mph
        for *_, wind_mph in collect_sorted_rows(messages, *ARRIVAL_ORDER, "wind_mph")
    ] == list(range(150))
    for _, rows in groupby(
        collect_sorted_rows(messages, "msg_partition", "msg_offset"), lambda row: row[0]
    ):
        assert all(offset == index for index, (_, offset) in enumerate(rows))


def test_readings_round_trip_through_kafka_rows(spark):
    readings_df = make_readings_df(spark, 0, 6)
    kafka_df = to_kafka_rows(readings_df).selectExpr(
        "*",
        "'w' topic",
        "0 partition",
        "0L offset",
        "now() timestamp",
        "1 timestampType",
    )
    columns = ("station_id", "wind_mph", "local_time")
    assert collect_sorted_rows(
        decode(from_kafka_rows(kafka_df)), *columns
    ) == collect_sorted_rows(readings_df, *columns)


def test_kafka_topic_reads_from_earliest_offset(spark):
    # The hosts and password are dummy test values.
    topic = open_topic(
        spark, "kafka://a:9092,b:9092/wind", {"kafka.ssl.key.password": "sesame"}
    )
    assert topic.read_options().items() >= {
        ("kafka.bootstrap.servers", "a:9092,b:9092"),
        ("kafka.ssl.key.password", "sesame"),
        ("subscribe", "wind"),
        ("startingOffsets", "earliest"),
    }
    assert "sesame" not in repr(topic)
    with pytest.raises(ValueError, match="kafka://SERVERS/TOPIC"):
        open_topic(spark, "kafka://a:9092")
