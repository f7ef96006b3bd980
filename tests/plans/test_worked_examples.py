"""Check reports against hand-computed results on small inputs."""

from datetime import date, datetime

from gustline import plans
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at, format_london_time, make_reading


def history(*winds: tuple[int, float]) -> list[dict]:
    """Build one station's readings from (minutes after 10:00, wind speed) pairs."""
    return [
        make_reading(1, wind, format_london_time(at(60 * minute)))
        for minute, wind in winds
    ]


def make_observations(*weather: tuple[int, dict]) -> list[dict]:
    return [
        {
            "poll_id": minute,
            "station_id": 1,
            "polled_at": at(60 * minute),
            "obs_current": current,
        }
        for minute, current in weather
    ]


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, minute)


def test_wind_rose(spark, data):
    winds = [(0.9, 90), (1.0, 11), (8.0, 349), (20.0, 12), (20.1, 348), (5.0, 361)]
    rows = make_observations(
        *enumerate({"wind_mph": mph, "wind_degree": degrees} for mph, degrees in winds)
    )
    assert collect_sorted_rows(
        plans.wind_rose(spark, data.add("observations", rows + rows[:1]))
    ) == [
        (1, "N", "light", 2, 0.4),
        (1, "NNE", "high", 1, 0.2),
        (1, "NNW", "severe", 1, 0.2),
        (1, "none", "calm", 1, 0.2),
    ]


def test_resampling_fills_only_short_gaps(spark, data):
    data_dir = data.add(
        "wind_history", history((5, 2.0), (25, 10.0), (25, 1.0), (90, 7.0))
    )
    expected = [
        (1, make_timestamp(10, 10), 4.0, True),
        (1, make_timestamp(10, 20), 8.0, True),
    ]
    expected += [(1, make_timestamp(11, 30), 7.0, False)]
    assert_same_rows(
        collect_sorted_rows(plans.resample_wind(spark, data_dir)), expected
    )


def test_reading_duration_is_capped_at_one_hour_and_split_at_midnight(spark, data):
    midnight = 14 * 60
    readings = history(
        (midnight - 40, 8.0), (midnight - 10, 12.0), (midnight + 180, 30.0)
    )
    assert_same_rows(
        collect_sorted_rows(
            plans.time_above_threshold(spark, data.add("wind_history", readings))
        ),
        [
            (1, date(2024, 1, 1), 2400, 600, 9.0),
            (1, date(2024, 1, 2), 3000, 3000, 12.0),
        ],
    )


def test_rolling_window_excludes_reading_exactly_one_hour_old(spark, data):
    data_dir = data.add("wind_history", history((0, 12.0), (30, 4.0), (60, 2.0)))
    assert collect_sorted_rows(plans.rolling_wind(spark, data_dir)) == [
        (1, make_timestamp(10), 12.0, 1, 12.0, 12.0, 1),
        (1, make_timestamp(10, 30), 4.0, 2, 8.0, 12.0, 1),
        (1, make_timestamp(11), 2.0, 2, 3.0, 4.0, 0),
    ]


def test_episode_end_reason_is_calm_gap_or_open(spark, data):
    readings = history(
        (0, 9.0), (60, 12.0), (70, 12.0), (80, 8.0), (90, 10.0), (151, 20.0)
    )
    assert collect_sorted_rows(
        plans.high_wind_episodes(spark, data.add("wind_history", readings))
    ) == [
        (
            1,
            make_timestamp(10),
            make_timestamp(11, 10),
            3,
            11.0,
            12.0,
            make_timestamp(11),
            "calm",
        ),
        (
            1,
            make_timestamp(11, 30),
            make_timestamp(11, 30),
            1,
            10.0,
            10.0,
            make_timestamp(11, 30),
            "gap",
        ),
        (
            1,
            make_timestamp(12, 31),
            make_timestamp(12, 31),
            1,
            20.0,
            20.0,
            make_timestamp(12, 31),
            "open",
        ),
    ]


def test_alert_skill_scores_hits_misses_and_false_alarms(spark, data):
    readings = history(
        (0, 9.0), (10, 9.0), (20, 1.0), (30, 9.0), (45, 9.0), (50, 1.0), (60, 30.0)
    )
    alerts = [
        {
            "station_id": 1,
            "local_time": format_london_time(at(60 * minute)),
            "raised_at": at(60 * minute),
        }
        for minute in (0, 10, 10, 60)
    ]
    data_dir = data.add_all({"wind_history": readings, "alert_outbox": alerts})
    assert collect_sorted_rows(plans.alert_skill(spark, data_dir)) == [
        (1, 2, 1, 4, 1, 0.5, 0.25)
    ]


def test_pressure_fall_is_measured_over_three_hours(spark, data):
    samples = [(0, 1010, 2), (1, 1009, 3), (3, 1006.4, 5), (4, 1005.5, 14), (7, 0, 40)]
    weather = (
        (60 * hour, {"pressure_mb": mb, "wind_mph": mph}) for hour, mb, mph in samples
    )
    data_dir = data.add("observations", make_observations(*weather))
    assert collect_sorted_rows(plans.pressure_falls(spark, data_dir)) == [
        (1, make_timestamp(13), 1006.4, 3.6, 5.0, 14.0)
    ]
