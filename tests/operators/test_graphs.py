"""Check neighbour searches and connected components against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustline.operators.components import connected_components
from gustline.operators.correlation import (
    compute_lagged_correlations,
    replicate_to_tiles,
)
from gustline.operators.nearest import find_nearest_neighbours
from gustline.operators.proximity import find_neighbourhoods, get_located_stations
from tests.support.compare import assert_same_rows, collect_sorted_rows

RADIUS_M = 5000.0


@pytest.fixture(scope="module")
def positions() -> np.ndarray:
    """Coordinates covering nested clusters, duplicate points, a pole and the antimeridian."""
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.normal((50, 0), 0.001, (60, 2)),
            rng.normal((50, 0), 0.04, (60, 2)),
            np.full((30, 2), (50.03, 0.01)),
            rng.uniform((89.93, -180), (90, 180), (20, 2)),
            rng.uniform((0, 179.96), (0.05, 180), (20, 2))
            * rng.choice([(1, 1), (1, -1)], 20),
        ]
    )


@pytest.fixture(scope="module")
def placed(spark, positions):
    rows = [
        (station_id, *position)
        for station_id, position in enumerate(positions.tolist())
    ]
    return get_located_stations(
        spark.createDataFrame(rows, "station_id bigint, lat double, lon double")
    )


@pytest.fixture(scope="module")
def metres(positions) -> np.ndarray:
    lat, lon = np.radians(positions).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances = (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def test_neighbourhoods_cover_each_pair_once_without_expanding_dense_clusters(
    placed, metres
):
    neighbourhoods = find_neighbourhoods(placed, RADIUS_M, crowd=8)
    expected = list(map(tuple, np.argwhere(metres <= RADIUS_M)))
    values_df = placed.withColumns({"other": F.col("station_id"), "times": F.lit(1)})
    pairs_df = neighbourhoods.gather(values_df, ["other"], ["times"]).filter(
        "station_id != other"
    )
    assert collect_sorted_rows(pairs_df) == [(*pair, 1) for pair in expected]
    assert (
        neighbourhoods.singles.count() + neighbourhoods.crowds.count()
        < len(expected) / 2
    )


def test_nearest_neighbours_in_dense_cluster(placed, metres):
    expected = [
        (station, rank, neighbour, round(distances[neighbour]))
        for station, distances in enumerate(metres)
        for rank, neighbour in enumerate(
            np.argsort(distances.round(), kind="stable")[:3], 1
        )
        if distances[neighbour] <= RADIUS_M
    ]
    assert (
        collect_sorted_rows(find_nearest_neighbours(placed, 3, RADIUS_M, crowd=30))
        == expected
    )


def test_correlations_are_complete_across_tiles(spark, placed, metres):
    rng = np.random.default_rng(1)
    values = (np.sin(np.arange(30) / 3) + rng.normal(0, 0.4, (len(metres), 30))).round(
        1
    )
    values[:5], values[:5, 0] = 0.1, 150.0
    values[rng.random(values.shape) < 0.15] = np.nan
    expected = []
    for station, leader in np.argwhere(metres <= RADIUS_M):
        paired = np.stack([values[station, 1:], values[leader, :-1]])
        paired = paired[:, ~np.isnan(paired).any(axis=0)]
        if (
            paired.shape[1] >= 20
            and np.ptp(paired, axis=1).all()
            and np.corrcoef(paired)[0, 1] > 0.7
        ):
            expected.append(
                (station, leader, paired.shape[1], np.corrcoef(paired)[0, 1])
            )

    rows = [
        (*index, values.item(*index))
        for index in np.argwhere(~np.isnan(values)).tolist()
    ]
    hourly_df = spark.createDataFrame(
        rows, "station_id bigint, hour bigint, value double"
    )
    result_df = compute_lagged_correlations(
        hourly_df,
        placed,
        radius_m=RADIUS_M,
        lag=1,
        least_hours=20,
        above=0.7,
        part_size=16,
    )
    assert len(expected) > 1000
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_tiling_limits_candidate_pairs_for_uniformly_distributed_stations(spark):
    lat, lon = np.random.default_rng(2).uniform((45, 0), (54, 14), (8000, 2)).T
    stations_df = spark.createDataFrame(
        pa.table({"station_id": range(8000), "lat": lat, "lon": lon})
    )
    series_df = get_located_stations(stations_df).selectExpr(
        "station_id", "point", "0 AS hour", "0 AS value"
    )
    tiles = replicate_to_tiles(series_df, RADIUS_M, 256).groupBy(
        "cube", "row", "column"
    )
    pair_counts_df = tiles.agg(
        (F.count_if("leads") * F.count_if(~F.col("leads"))).alias("pairs")
    )
    points = np.array(collect_sorted_rows(series_df.select("point.*")))
    in_range_count = sum(
        (np.linalg.norm(points - point, axis=1) <= RADIUS_M).sum() - 1
        for point in points
    )
    candidate_count = pair_counts_df.agg(F.sum("pairs")).first()[0] - len(points)
    assert in_range_count < candidate_count < 6 * in_range_count


def test_connected_components_of_long_chain_star_and_pair(spark):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 1302)
    chain = nodes[:1000]
    star = nodes[1000:1300]
    pair = nodes[1300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        (1, 1),
    ]
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint").repartition(4)
    components = connected_components(edges_df).groupBy("component")
    result_df = components.agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    assert collect_sorted_rows(result_df, "nodes") == sorted(
        zip(map(sorted, (chain, star, pair)))
    )
