"""Weather service clients that send per-station requests from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.functions.documents import build_request_url
from gustline.operators.polls import POLL_ORDER
from gustline.operators.rows import last_per_key
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a request row and the headers. Returns the HTTP status and response body, or raises.
Transport = Callable[[Mapping[str, Any], Mapping[str, str]], tuple[int | None, str]]

_TIMEOUT_SECONDS = 20
_RESPONSE_SCHEMA = (
    "station_id bigint, http_status int, latency_ms int, body string, error_text string"
)


def build_station_requests(stations_df: DataFrame, endpoint: str) -> DataFrame:
    """Return ``station_id`` and ``url`` for every station with a non-blank city."""
    valid_df = stations_df.where(F.trim("city") != "")
    return valid_df.select(
        "station_id", build_request_url(F.col("city"), endpoint).alias("url")
    )


def http_get(request: Mapping[str, Any], headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request and return the status and body. HTTP error statuses do not raise."""
    http_request = urllib.request.Request(request["url"], headers=dict(headers))
    try:
        response = urllib.request.urlopen(http_request, timeout=_TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch(
    requests_df: DataFrame,
    transport: Transport,
    headers: Mapping[str, str],
    calls_per_task: int = 1,
) -> DataFrame:
    """Send every request and return the responses, recording exceptions in ``error_text``."""
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: Mapping[str, Any]) -> dict[str, Any]:
        result = {"station_id": request["station_id"]}
        start_time = time.monotonic()
        try:
            status, body = transport(request, headers)
        except Exception as error:
            return result | {"error_text": f"{type(error).__name__}: {error}"}
        latency_ms = int((time.monotonic() - start_time) * 1000)
        return result | {"http_status": status, "latency_ms": latency_ms, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(send_request, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    return requests_df.mapInArrow(fetch_partition, schema)


class WeatherService(Protocol):
    """Interface for fetching responses for a DataFrame of requests."""

    def answer(
        self, requests_df: DataFrame, headers: Mapping[str, str], as_of: Column
    ) -> DataFrame:
        """Return the ``fetch`` result for requests made at timestamp ``as_of``."""


@dataclass(frozen=True)
class LiveService:
    """Calls the live service with at most ``tasks * calls_per_task`` concurrent requests."""

    transport: Transport = http_get
    tasks: int | None = None
    calls_per_task: int = 8

    def answer(
        self, requests_df: DataFrame, headers: Mapping[str, str], as_of: Column
    ) -> DataFrame:
        num_partitions = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = requests_df.repartition(num_partitions, "station_id")
        return fetch(partitioned_df, self.transport, headers, self.calls_per_task)


@dataclass(frozen=True)
class RecordedService:
    """Replays each station's latest response in ``poll_responses`` as of the request time."""

    responses: DataFrame

    def answer(
        self, requests_df: DataFrame, headers: Mapping[str, str], as_of: Column
    ) -> DataFrame:
        as_of_df = self.responses.where(F.col("polled_at") <= as_of)
        latest_df = last_per_key(as_of_df, ["station_id"], POLL_ORDER)
        recorded_df = latest_df.select("station_id", "http_status", "body")
        return fetch(
            requests_df.join(recorded_df, "station_id", "left"),
            _replay_response,
            headers,
        )


def _replay_response(
    request: Mapping[str, Any], headers: Mapping[str, str]
) -> tuple[int | None, str]:
    if request["body"] is None:
        raise ConnectionError("No answer was recorded")
    return request["http_status"], request["body"]
