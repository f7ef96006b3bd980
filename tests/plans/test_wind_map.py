"""Check the wind map against hand-computed grid points. At the equator, 0.25 degrees is 27.8 km."""

import pytest

from gustline.plans import hourly_wind_map
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import make_reading


@pytest.fixture
def mapped(spark, data):
    def build_wind_map(*stations: tuple[float, float, list[float]]) -> list[tuple]:
        for station_id, (lat, lon, winds) in enumerate(stations):
            data.add("stations", [{"station_id": station_id, "lat": lat, "lon": lon}])
            times = (f"2024-01-01 10:0{minute}:00" for minute in range(len(winds)))
            data.add(
                "wind_history",
                [make_reading(station_id, *pair) for pair in zip(winds, times)],
            )
        return collect_sorted_rows(hourly_wind_map(spark, data.path).drop("hour_start"))

    return build_wind_map


def test_hourly_means_are_weighted_by_inverse_squared_distance(mapped):
    # The station distances to each grid point have a 2:3 ratio, so the weights are 9:4.
    points = mapped((0.0, 0.1, [10.0, 16.0]), (0.0, 0.15, [26.0]))
    assert_same_rows(points, [(0, 0, 2, 17.0, 26.0), (0, 1, 2, 22.0, 26.0)])


def test_stations_within_one_km_have_equal_weight_across_antimeridian(mapped):
    points = mapped((0.0, 180.0, [2.0]), (0.0, 179.995, [4.0]), (0.0, -179.999, [9.0]))
    assert_same_rows(points, [(0, -720, 3, 5.0, 9.0)])


def test_station_at_pole_contributes_once_to_each_point_in_polar_row(mapped):
    points = mapped((-90.0, 33.3, [5.0]), (91.0, 0.0, [7.0]))
    assert_same_rows(
        points, [(-360, column, 1, 5.0, 5.0) for column in range(-720, 720)]
    )
