"""Check that approximate results stay within their error bounds."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from gustline import plans, streaming
from tests.support.compare import query, collect_sorted_rows, query_reference_rows
from tests.support.tables import at, make_message, payload


@pytest.fixture(params=["awkward", "recorded"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list, count: int, estimates: dict[float, float], rank_error: float
) -> None:
    values = np.array(values)
    assert count == len(values)
    for quantile, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert np.mean(values < estimate) <= quantile + rank_error
        assert np.mean(values <= estimate) >= quantile - rank_error


def test_wind_percentiles(spark, tables):
    countries = dict(
        collect_sorted_rows(query(tables, "SELECT station_id, country FROM stations"))
    )
    winds = defaultdict(list)
    readings = query_reference_rows(
        tables, "timed_history", "station_id", "reading_time", "wind_mph"
    )
    for station, time, wind in readings:
        if time and wind is not None and 0 <= wind <= 200:
            for day in (time.date(), None):
                winds[countries.get(station), day].append(wind)
    for country, day, count, *estimates in collect_sorted_rows(
        plans.approx_wind_percentiles(spark, tables)
    ):
        estimates_by_quantile = dict(zip((0.5, 0.9, 0.99), estimates))
        assert_quantiles(winds.pop((country, day)), count, estimates_by_quantile, 0.01)
    assert not winds


def test_delay_percentiles(spark, tables):
    delays = defaultdict(list)
    for broker_ts, delay in query_reference_rows(
        tables, "message_delays", "broker_ts", "delay_seconds"
    ):
        if delay is not None:
            delays[broker_ts.replace(minute=0, second=0, microsecond=0)].append(delay)
    for hour, count, *estimates in collect_sorted_rows(
        plans.approx_delay_percentiles(spark, tables)
    ):
        assert_quantiles(
            delays.pop(hour), count, dict(zip((0.5, 0.95, 0.99), estimates)), 0.005
        )
    assert not delays


def test_distinct_keys(spark, tables):
    stations = defaultdict(set)
    keys = defaultdict(set)
    messages = query_reference_rows(
        tables, "decoded_messages", "broker_ts", "station_id", "local_time"
    )
    for broker_ts, station, time in messages:
        for day in (broker_ts.date(), None):
            stations[day].update({station} - {None})
            keys[day].update([] if time is None else [(station, time)])
    estimates = collect_sorted_rows(streaming.approx_distinct_keys(spark, tables))
    assert {day for day, *_ in estimates} == keys.keys()
    for day, *counts in estimates:
        assert counts == pytest.approx(
            [len(stations[day]), len(keys[day])], rel=0.05, abs=2
        )


def test_sketches_persist_across_restart_with_more_stations_than_counters(
    spark, data, tmp_path
):
    station_ids = [*range(1000, 40_000), *[1] * 20_000, *[2] * 300, *[3] * 237, None]
    np.random.default_rng(0).shuffle(station_ids)
    rows = [
        make_message(n, at(n / 2), payload(1.0, "t"), station)
        for n, station in enumerate(station_ids)
    ]
    for batch in (rows[:30_000], rows[30_000:]):
        data_dir = data.add("wind_messages", batch)
        heavy_hitters_df = streaming.approx_heavy_stations(
            spark, data_dir, str(tmp_path / "heavy")
        )
        distinct_df = streaming.approx_distinct_keys(
            spark, data_dir, str(tmp_path / "distinct")
        )
    exact_counts = Counter(station_ids)
    total = len(station_ids) - 1
    assert collect_sorted_rows(heavy_hitters_df) == [
        (n, pytest.approx(exact_counts[n], abs=total / 1000), total) for n in (1, 2)
    ]
    assert (
        collect_sorted_rows(distinct_df, "key_estimate")
        == [(pytest.approx(len(exact_counts), rel=0.05),)] * 2
    )


def test_stored_key_filter_has_no_false_negatives(spark, tables, work):
    stored_keys = set(
        collect_sorted_rows(
            query(tables, "SELECT station_id, local_time FROM wind_history")
        )
    )
    incoming_keys = query_reference_rows(
        tables, "decoded_messages", "station_id", "local_time"
    )
    result_rows = collect_sorted_rows(
        plans.approx_stored_key_filter(spark, tables, work)
    )
    membership = {
        (station, time): maybe_stored for station, time, maybe_stored in result_rows
    }
    assert len(membership) == len(result_rows)
    assert membership.keys() == {key for key in incoming_keys if key[1] is not None}
    assert all(membership[key] for key in membership.keys() & stored_keys)
    new_keys = membership.keys() - stored_keys
    assert sum(membership[key] for key in new_keys) <= 0.01 * len(new_keys) + 10
    filter_size_bytes = sum(
        file.stat().st_size for file in Path(work).rglob("*.parquet")
    )
    assert filter_size_bytes < 4 * len(stored_keys) + 4096
