"""Check the feed-to-mast comparison against hand-computed results."""

import math

from gustline.plans import compare_feeds_with_masts
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at, format_london_time, make_reading


def make_wind_series(station: int, *winds: float | None) -> list[dict]:
    return [
        make_reading(station, wind, format_london_time(at(second)))
        for second, wind in enumerate(winds)
    ]


def test_compares_only_timestamps_with_valid_feed_and_mast_readings(spark, data):
    feeds = [
        *make_wind_series(1, 10.0, 8.0, 2.0, 5.0, 999.9),
        *make_wind_series(2, 0.0),
        *make_wind_series(3, 9.0),
    ]
    masts = [
        *make_wind_series(1, 7.0, 9.0, 1.0, math.nan, 4.0),
        *make_wind_series(1, 6.0),
        *make_wind_series(2, 1.0),
    ]
    data_dir = data.add_all({"wind_history": feeds * 2, "mast_readings": masts})
    expected = [(1, 3, 1.0, 5 / 3, 0.85, 1, 1), (2, 1, -1.0, 1.0, None, 0, 0)]
    assert_same_rows(
        collect_sorted_rows(compare_feeds_with_masts(spark, data_dir)), expected
    )
