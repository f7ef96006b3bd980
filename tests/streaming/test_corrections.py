"""Tests for intermediate streaming results and how later messages correct them."""

from functools import partial

from gustline import streaming
from gustline.settings import DEFAULTS
from gustline.streaming.hygiene.matching import open_unmatched_polls
from tests.support.compare import collect_sorted_rows, query_reference_rows
from tests.support.tables import at, format_london_time, make_message, payload

SECONDS_PER_HOUR = 3600


def make_wind_message(
    offset: int,
    arrival_seconds: float,
    wind_mph: float,
    taken: float | None = None,
    station=1,
) -> dict:
    local_time = format_london_time(at(arrival_seconds if taken is None else taken))
    return make_message(
        offset, at(arrival_seconds), payload(wind_mph, local_time), station
    )


def make_naive_timestamp(seconds: float):
    return at(seconds).replace(tzinfo=None)


def test_late_reading_merges_two_sessions(spark, data, work):
    run = partial(streaming.stream_high_wind_sessions, spark, data.path, work)
    data.add(
        "wind_messages",
        [make_wind_message(0, 0, 9.0), make_wind_message(1, SECONDS_PER_HOUR, 11.0)],
    )
    assert run().count() == 2
    data.add(
        "wind_messages", [make_wind_message(2, 48 * SECONDS_PER_HOUR, 10.0, taken=1800)]
    )
    assert collect_sorted_rows(run()) == [
        (1, make_naive_timestamp(0), make_naive_timestamp(SECONDS_PER_HOUR), 3, 11.0)
    ]


def test_inactivity_period_stays_open_until_station_reports_again(spark, data, work):
    run = partial(streaming.stream_silent_stations, spark, data.path, work)
    data.add(
        "wind_messages",
        [
            make_wind_message(0, 0, 1.0),
            make_wind_message(1, SECONDS_PER_HOUR + 1, 1.0, station=None),
        ],
    )
    assert collect_sorted_rows(run()) == [(1, make_naive_timestamp(0), None)]
    data.add("wind_messages", [make_wind_message(2, 2 * SECONDS_PER_HOUR, 1.0)])
    assert collect_sorted_rows(run()) == [
        (1, make_naive_timestamp(0), make_naive_timestamp(2 * SECONDS_PER_HOUR))
    ]


def test_readings_from_lagging_partition_retract_warning(spark, data, work):
    run = partial(streaming.stream_region_warnings, spark, data.path, work)
    region = {"country": "Aland", "region_name": "Coast"}
    data.add("stations", [region | {"station_id": n} for n in range(6)])
    data.add(
        "wind_messages", [make_wind_message(n, 60, 9.0, station=n) for n in range(3)]
    )
    assert collect_sorted_rows(run()) == [
        ("Aland", "Coast", make_naive_timestamp(0), 3, 3, 9.0)
    ]
    data.add(
        "wind_messages", [make_wind_message(n, 30, 2.0, station=n) for n in range(3, 6)]
    )
    assert run().isEmpty()


def test_poll_stays_unmatched_until_its_message_arrives(spark, data, work):
    run = partial(streaming.stream_match_polls, spark, data.path, work)
    data.add(
        "poll_responses",
        [{"poll_id": 5, "station_id": 1, "polled_at": at(0), "body": ""}],
    )
    data.add("wind_messages", [])
    assert collect_sorted_rows(run()) == [(5, 1, 0, None)]
    unmatched_polls = open_unmatched_polls(spark, work, DEFAULTS)
    assert collect_sorted_rows(unmatched_polls.read(), "poll_id", "overdue_at") == [
        (5, make_naive_timestamp(600))
    ]
    data.add("wind_messages", [make_wind_message(0, 1.5, 3.0, taken=0)])
    assert collect_sorted_rows(run()) == [(5, 1, 1, 1500)]
    assert unmatched_polls.read().isEmpty()


def test_deduplication_state_is_bounded(spark, data, work):
    data_dir = data.add(
        "wind_messages", [make_wind_message(n, 600 * n, 1.0) for n in range(100)]
    )
    assert streaming.stream_drop_resends(spark, data_dir, work).count() == 100
    assert spark.read.parquet(f"{work}/groups/main/recent/version-*").count() == 2


def test_each_message_is_routed_to_exactly_one_sink(spark, awkward, work):
    streaming.stream_late_readings(spark, awkward, work)
    sink_paths = [f"{work}/{name}" for name in ("timely", "diverted", "undated")]
    routed_df = spark.read.parquet(*sink_paths, recursiveFileLookup=True)
    columns = ("msg_partition", "msg_offset", "payload")
    assert collect_sorted_rows(routed_df, *columns) == query_reference_rows(
        awkward, "decoded_messages", *columns
    )
