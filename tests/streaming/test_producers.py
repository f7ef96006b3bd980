"""Tests for polling, publishing and running continuously in live mode."""

import json
from pathlib import Path

from gustline import streaming
from gustline.session import register_pickle_by_value
from gustline.settings import Settings
from gustline.sources.topics import open_topic
from gustline.sources.weather_service import LiveService
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stop_streams_when
from tests.support.tables import at, payload, response

register_pickle_by_value(__name__)

STATIONS = [
    {"station_id": station_id, "city": city}
    for station_id, city in enumerate(["Kelby Sands", "Busy", "Down", " ", None])
]
# The API key and endpoint are dummy test values.
SETTINGS = Settings(
    endpoint="https://wind.example/now", headers={"X-Key": "k"}, poll_seconds=1
)


def service(request, headers) -> tuple[int, str]:
    assert headers == {"X-Key": "k"}
    return {
        "https://wind.example/now?q=Kelby+Sands": (
            200,
            json.dumps({"current": {"wind_mph": 9}}),
        ),
        "https://wind.example/now?q=Busy": (429, "Slow down"),
    }[request["url"]]


def test_poll_cycle_publishes_each_response_once_and_continues_after_failure(
    spark, data, work
):
    data_dir = data.add_all({"stations": STATIONS, "poll_responses": []})
    for _ in range(2):
        polls_df = streaming.poll_stations_once(
            spark, data_dir, work, SETTINGS, at(0), LiveService(service)
        )
    local_time = "2024-01-01 10:00:00"
    assert collect_sorted_rows(polls_df) == [
        (0, True, 200, 9.0, local_time),
        (1, True, 429, None, local_time),
        (2, False, None, None, None),
    ]
    published_df = open_topic(spark, f"{work}/wind_messages.parquet").read()
    assert collect_sorted_rows(published_df, "station_id", "payload") == [
        (0, payload(9.0, local_time)),
        (1, payload(None, local_time)),
    ]


def test_live_poller_repeats_cycle_until_stopped(spark, data, work):
    stop_streams_when(spark, Path(work, "checkpoint", "commits", "1").exists)
    data_dir = data.add("stations", STATIONS)
    polls_df = streaming.poll_live_service(
        spark, data_dir, work, SETTINGS, LiveService(service)
    )
    assert polls_df.filter("wind_mph = 9").select("polled_at").distinct().count() >= 2
    assert open_topic(spark, f"{work}/wind_messages.parquet").read().count() >= 4


def test_end_to_end_pipeline_runs_in_live_mode(spark, data, work):
    data_dir = data.add("poll_responses", [response(1, 4, at(0), 9.0)])
    stop_streams_when(
        spark, lambda: len(list(Path(work).glob("*/groups/*/handled/_SUCCESS"))) == 3
    )
    settings = Settings(live=True, poll_seconds=1, trigger_seconds=1)
    summary_df = streaming.monitor_end_to_end(spark, data_dir, work, settings)
    assert collect_sorted_rows(summary_df) == [(4, 1, 1, 1, 1, 1, 9.0)]
