"""Producer stages, from building station requests to publishing messages to the topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time, datetime_to_seconds
from gustline.functions.documents import parse_document
from gustline.functions.payloads import encode_payload
from gustline.operators.polls import stamped_readings
from gustline.operators.rows import deduplicate_rows, with_struct_fields
from gustline.plans.ingest.documents import document_columns
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table
from gustline.sources.topics import open_topic
from gustline.sources.weather_service import RecordedService, build_station_requests
from gustline.streaming.producers.polling import SIMULATION_START


def _load_readings(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    responses = read_table(spark, data_dir, "poll_responses")
    return deduplicate_rows(stamped_readings(responses, settings.zone))


def cycle_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the requests for one polling cycle, excluding stations without a city."""
    return build_station_requests(
        read_table(spark, data_dir, "stations"), settings.endpoint
    )


def fetched_answers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    poll_time: datetime = SIMULATION_START,
) -> DataFrame:
    """Return the recorded responses for one polling cycle, regardless of HTTP status."""
    service = RecordedService(read_table(spark, data_dir, "poll_responses"))
    poll_ts = F.timestamp_seconds(F.lit(datetime_to_seconds(poll_time)))
    responses = service.answer(
        cycle_requests(spark, data_dir, settings), settings.headers, poll_ts
    )
    return responses.select("station_id", "http_status", "body")


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response body into columns using the fixed document schema."""
    bodies = (
        read_table(spark, data_dir, "poll_responses").select("poll_id", "body").dropna()
    )
    documents = with_struct_fields(bodies.distinct(), parse_document(F.col("body")))
    return documents.select("poll_id", *document_columns())


def extracted_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the wind speed from each response, or null if it is missing."""
    return _load_readings(spark, data_dir, DEFAULTS).select("poll_id", "wind_mph")


def poll_stamps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the producer's local timestamp for each successful poll."""
    return _load_readings(spark, data_dir, settings).select(
        "poll_id", "polled_at", "local_time"
    )


def cycle_stamps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    poll_time: datetime = SIMULATION_START,
) -> DataFrame:
    """Assign the same local timestamp to every station polled in a cycle."""
    local_time = format_local_time(
        F.timestamp_seconds(F.lit(datetime_to_seconds(poll_time))), settings.zone
    )
    return cycle_requests(spark, data_dir, settings).select(
        "station_id", local_time.alias("local_time")
    )


def outgoing_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the station ID, wind speed and local time to publish for each successful poll."""
    return _load_readings(spark, data_dir, settings).select(
        "station_id", "wind_mph", "local_time"
    )


def encoded_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Serialize the reading from each successful poll as a JSON string."""
    payload = encode_payload(F.col("wind_mph"), F.col("local_time")).cast("string")
    return _load_readings(spark, data_dir, settings).select(
        "poll_id", payload.alias("payload")
    )


def published_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all successful polls in one batch and read the messages back from the topic."""
    topic = open_topic(spark, f"{resolve_work_folder(spark, work_dir)}/topic")
    readings = _load_readings(spark, data_dir, settings).withColumnRenamed(
        "polled_at", "sent_at"
    )
    topic.publish(readings, ["poll_id"], "all-polls")
    return topic.read().select(
        "station_id", "broker_ts", F.col("payload").cast("string")
    )
