"""Poll the weather service for every station, once or at a fixed interval."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time, datetime_to_seconds
from gustline.functions.documents import extract_wind_mph
from gustline.schemas import TABLE_SCHEMAS
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.tables import read_table, table_path
from gustline.sources.topics import Topic, open_topic, open_output_topic
from gustline.sources.weather_service import (
    LiveService,
    RecordedService,
    WeatherService,
    build_station_requests,
)
from gustline.streaming.jobs import MicroBatch, StreamJob, run_continuously, preview

SIMULATION_START = datetime(2024, 10, 27, 1, 30, tzinfo=UTC)

_RESPONSE_SCHEMA = f"{TABLE_SCHEMAS['poll_responses']}, error_text string"


@dataclass(frozen=True)
class Poller:
    """Polls the weather service for every listed station and publishes the wind readings.

    Repeated requests can return different results, so each cycle's responses are first saved to the
    ``poll_responses`` table in ``folder``. A retried cycle publishes from the saved responses.
    """

    data_dir: str
    service: WeatherService
    topic: Topic
    folder: str
    settings: Settings = DEFAULTS

    def cycle(self, polled_at: Column, token: str) -> None:
        """Poll all stations with the same timestamp. Failed requests publish no message."""
        spark = self.topic.spark
        stations = read_table(spark, self.data_dir, "stations")
        requests = build_station_requests(stations, self.settings.endpoint)
        responses = self.service.answer(
            requests, self.settings.headers, polled_at
        ).withColumns(
            {"polled_at": polled_at, "poll_id": F.xxhash64("station_id", polled_at)}
        )
        files.write_once(responses, self._saved(token))
        readings = (
            self.polls(token)
            .filter("answered")
            .withColumnRenamed("polled_at", "sent_at")
        )
        preview(readings.select("station_id", "wind_mph", "local_time"), self.settings)
        self.topic.publish(readings, ["station_id"], token)

    def job(self) -> StreamJob:
        """Create a streaming job that runs one polling cycle per trigger."""
        spark = self.topic.spark
        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )

        def poll(batch: MicroBatch) -> None:
            self.cycle(
                F.timestamp_micros(F.lit(batch.rows.first().micros)), batch.token
            )

        poll_times = ticks.select(F.unix_micros(F.current_timestamp()).alias("micros"))
        return StreamJob(
            poll_times, poll, self.folder, self.settings, self.settings.poll_seconds
        )

    def responses(self, token: str | None = None) -> DataFrame:
        """Read the saved ``poll_responses`` of one cycle, or of all cycles if no token is given."""
        return files.read_folder(self.topic.spark, self._saved(token), _RESPONSE_SCHEMA)

    def polls(self, token: str | None = None) -> DataFrame:
        """Return the poll results of one cycle, or of all cycles if no token is given."""
        is_answered = F.col("body").isNotNull()
        local_time = format_local_time(F.col("polled_at"), self.settings.zone)
        return self.responses(token).select(
            "station_id",
            "polled_at",
            is_answered.alias("answered"),
            "http_status",
            extract_wind_mph(F.col("body")).alias("wind_mph"),
            F.when(is_answered, local_time).alias("local_time"),
        )

    def _saved(self, token: str | None) -> str:
        path = table_path(self.folder, "poll_responses")
        return f"{path}/cycle={token}" if token else path


def poll_live_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    service: WeatherService | None = None,
) -> DataFrame:
    """Poll the live weather service for every station at a fixed interval, until stopped.

    The station list is reloaded for each cycle. Returns the results of all polls.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    topic = open_output_topic(spark, work_folder, settings)
    poller = Poller(data_dir, service or LiveService(), topic, work_folder, settings)
    run_continuously(poller.job())
    return poller.polls()


def poll_stations_once(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    at: datetime = SIMULATION_START,
    service: WeatherService | None = None,
) -> DataFrame:
    """Run one polling cycle over all stations, by default against the recorded responses.

    Each answered poll is published to a topic in the work folder, regardless of HTTP status.
    Returns the poll result for each station.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    service = service or RecordedService(read_table(spark, data_dir, "poll_responses"))
    topic = open_topic(spark, table_path(work_folder, "wind_messages"))
    poller = Poller(data_dir, service, topic, work_folder, settings)
    token = f"at-{datetime_to_seconds(at)}"
    poller.cycle(F.timestamp_seconds(F.lit(datetime_to_seconds(at))), token)
    return poller.polls(token).drop("polled_at")
