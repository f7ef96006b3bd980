"""Tests that task parallelism scales with backlog size."""

from pyspark.sql import functions as F

from gustline import streaming
from gustline.operators.rows import repartition_large_scan
from gustline.settings import DEFAULTS
from gustline.streaming.subscription import subscribe
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import (
    at,
    format_london_time,
    make_message,
    payload,
    make_reading,
)


def add_backlog(data_folder, files: int) -> None:
    """Write files of 100 messages, each duplicating the last 50 of the previous file."""
    for start_offset in range(0, 50 * files, 50):
        offsets = range(start_offset, start_offset + 100)
        rows = [
            make_message(n, at(n), payload(9.0, format_london_time(at(n // 8))), n % 2)
            for n in offsets
        ]
        data_folder.add("wind_messages", rows)


def test_backlog_uses_more_tasks_than_session_shuffle_partitions(
    spark, data, work, configured, monkeypatch
):
    monkeypatch.setattr("gustline.streaming.jobs.ROWS_PER_TASK", 25)
    configured({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    configured({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    add_backlog(data, files=8)
    partition_sizes = []

    def record_partition_sizes(batch):
        for df in (batch.rows, batch.rows.groupBy("broker_ts").count()):
            partition_sizes.append(df.rdd.glom().map(len).collect())

    source = subscribe(spark, data.path, work, DEFAULTS)
    source.job(
        source.messages(), record_partition_sizes, condense=source.without_repeats
    ).run()
    assert [sum(sizes) for sizes in partition_sizes] == [450, 450]
    assert max(map(max, partition_sizes)) <= 50


def test_repartition_spreads_skewed_key_across_partitions(spark, configured):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "50"}
    )
    skewed_df = spark.range(0, 1000, numPartitions=10).select(F.lit(7).alias("key"))
    partition_sizes_df = (
        repartition_large_scan(skewed_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 1000 and max_partition_rows <= 300


def test_resuming_from_backlog_stores_each_new_key_once(spark, data, no_broadcast):
    add_backlog(data, files=8)
    data.add(
        "wind_history",
        [make_reading(1, 3.0, format_london_time(at(n))) for n in range(0, 60, 3)] * 2,
    )
    position = {"consumer": "history", "msg_partition": 0, "last_offset": 70}
    data.add("offset_commits", [{"commit_id": 1, "committed_at": at(70), **position}])
    appended_df = streaming.resume_history_consumer(spark, data.path)
    assert_matches_reference_sql(appended_df, "resume_history_consumer", data.path)
