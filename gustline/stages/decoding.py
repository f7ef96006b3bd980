"""Stages shared by both consumers that decode topic messages into flagged readings."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import time_bucket_index
from gustline.functions.payloads import decode_payload
from gustline.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    decode,
    decode_and_flag_messages,
)
from gustline.operators.rows import deduplicate_rows, union_all, with_computed_column
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.tables import read_table
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe


def _read_recorded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wind_messages")


def flagged_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each message's decoded reading with its alert flag and batch ID."""
    return deduplicate_rows(
        decode_and_flag_messages(_read_recorded_messages(spark, data_dir), settings)
    )


def subscribed_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all rows a subscription delivers, including duplicates, with hex-encoded payloads."""
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    messages_df = source.messages()
    output_path = f"{source.folder}/delivered"
    writer = messages_df.writeStream.option(
        "checkpointLocation", f"{source.folder}/checkpoint"
    )
    writer.trigger(availableNow=True).start(output_path, "parquet").awaitTermination()
    return (
        spark.read.schema(messages_df.schema)
        .parquet(output_path)
        .withColumn("payload", F.hex("payload"))
    )


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload as a string, or null if it is not valid UTF-8."""
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    return deduplicate_rows(
        _read_recorded_messages(spark, data_dir).select(
            *MESSAGE_ID_COLUMNS, text.alias("payload")
        )
    )


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload with the message schema and flag whether it is a single JSON object."""
    reading = decode_payload(F.col("payload"))
    parsed_df = with_computed_column(
        _read_recorded_messages(spark, data_dir), "reading", reading
    )
    is_parseable = F.col("reading").isNotNull().alias("readable")
    return deduplicate_rows(
        parsed_df.select(*MESSAGE_ID_COLUMNS, is_parseable, "reading.*")
    )


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's station ID with its payload fields as columns."""
    decoded_df = decode(_read_recorded_messages(spark, data_dir))
    readings_df = decoded_df.select(
        *MESSAGE_ID_COLUMNS, "station_id", "wind_mph", "local_time"
    )
    return deduplicate_rows(readings_df).drop(*MESSAGE_ID_COLUMNS)


def occupied_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the messages in each batch passed to a consumer's handler. Empty batches are skipped.

    The stream runs to completion twice, and the second run finds no new data. If that empty batch
    reached the handler, it would appear as a row with 0 messages.
    """
    source = subscribe(
        spark,
        data_dir,
        resolve_work_folder(spark, work_dir),
        replace(settings, live=False),
    )
    batch_id = time_bucket_index(F.col("broker_ts"), settings.trigger_seconds).alias(
        "batch_id"
    )

    def write_batch_sizes(batch: MicroBatch) -> None:
        sizes_df = batch.rows.groupBy(batch_id).agg(F.count("*").alias("messages"))
        zero_count_df = batch.rows.agg(F.count("*").alias("messages")).filter(
            "messages = 0"
        )
        files.write_once(
            union_all([sizes_df, zero_count_df]),
            f"{source.folder}/sizes/token={batch.token}",
        )

    for _ in range(2):
        source.job(
            source.messages().select(*ARRIVAL_ORDER),
            write_batch_sizes,
            condense=source.without_repeats,
        ).run()
    return files.read_folder(
        spark, f"{source.folder}/sizes", "batch_id bigint, messages bigint"
    )


def triggered_readings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the flagged readings that a consumer's triggers deliver in append mode."""
    work_path = resolve_work_folder(spark, work_dir)
    columns = "wind_mph double, local_time string, is_alert int, batch_id bigint"
    sink = MessageFolder(spark, f"{work_path}/received", columns)
    source = subscribe(spark, data_dir, work_path, settings)

    def write_batch(batch: MicroBatch) -> None:
        sink.insert_missing(batch.rows)

    flagged_df = decode_and_flag_messages(source.messages(), settings)
    source.job(flagged_df, write_batch, condense=source.without_repeats).run()
    return sink.read().drop("arrival_day")


def restart_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count messages per partition for a first start, a restart and a replay with no checkpoint."""
    work_path = f"{resolve_work_folder(spark, work_dir)}/{uuid.uuid4().hex}"
    group_by_run = {"first_start": "kept", "restart": "kept", "replay": "fresh"}

    def write_partition_counts(run: str, batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy("msg_partition").agg(F.count("*").alias(run))
        files.write_once(counts_df, f"{work_path}/counts/token={batch.token}")

    for run, group in group_by_run.items():
        source = subscribe(
            spark, data_dir, work_path, replace(settings, group=group, live=False)
        )
        offsets_df = source.messages().select(*ARRIVAL_ORDER)
        source.job(
            offsets_df,
            partial(write_partition_counts, run),
            condense=source.without_repeats,
        ).run()
    schema = ", ".join(
        ["msg_partition int", *(f"{run} bigint" for run in group_by_run)]
    )
    grouped_counts = files.read_folder(spark, f"{work_path}/counts", schema).groupBy(
        "msg_partition"
    )
    return grouped_counts.agg(
        *(F.zeroifnull(F.sum(run)).alias(run) for run in group_by_run)
    )
