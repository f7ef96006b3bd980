"""Publish wind messages to the topic from a stream of weather service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.polls import stamped_readings
from gustline.operators.rows import deduplicate_rows
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import stream_table
from gustline.sources.topics import Topic, open_output_topic
from gustline.streaming.jobs import MicroBatch, StreamJob, preview, get_progress_folder
from gustline.streaming.ledger import ProcessedRowBitmap
from gustline.streaming.sequencer import Sequencer


def create_producer(
    responses: DataFrame, topic: Topic, work_dir: str, settings: Settings
) -> StreamJob:
    """Create a job that publishes one message per answered poll in a ``poll_responses`` stream."""

    def publish_batch(batch: MicroBatch) -> None:
        readings = batch.rows.withColumnRenamed("polled_at", "sent_at")
        preview(readings.select("station_id", "wind_mph", "local_time"), settings)
        topic.publish(readings, ["poll_id"], batch.token)

    folder = get_progress_folder(work_dir, settings)
    stream = stamped_readings(responses, settings.zone)
    return StreamJob(
        stream,
        publish_batch,
        folder,
        settings,
        interval_seconds=settings.poll_seconds,
        sequencer=Sequencer(stream, folder, settings, "polled_at", partition=None),
        condense=deduplicate_rows,
        ledger=ProcessedRowBitmap(
            topic.spark, f"{folder}/handled", "poll_id", "polled_at"
        ),
    )


def produce_wind_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a timestamped wind message to the topic for every answered weather poll.

    An error response still produces a message, with no wind speed, so consumers can distinguish a
    failing service from a stopped producer. Returns each message's key and payload as read back
    from the topic.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    topic = open_output_topic(spark, work_folder, settings)
    responses = stream_table(spark, data_dir, "poll_responses")
    create_producer(responses, topic, work_folder, settings).run()
    return topic.read().select("station_id", F.col("payload").cast("string"))
