"""Correlate the hourly series of nearby stations without materializing a row per pair.

Stations are grouped into grid cells twice as wide as the radius, which for a uniform distribution
yields about six times as many candidate pairs as are in range. Any two neighbours can be
correlated, so the work is quadratic in a cell's station count. It is done with matrix products: a
dense cell's stations are split into parts, each task processes one follower part and one leader
part, and only the qualifying pairs are emitted.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import geo
from gustline.operators.joins import skew_join
from gustline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

STATIONS_PER_PART = 256

# A variance below this fraction of the sum of squares is rounding error from a constant series.
_VARIANCE_TOLERANCE = 1e-12
_PAIR_SCHEMA = "station_id bigint, leader_id bigint, hours bigint, correlation double"


def compute_lagged_correlations(
    hourly_df: DataFrame,
    stations_df: DataFrame,
    *,
    radius_m: float,
    lag: int,
    least_hours: int,
    above: float,
    part_size: int = STATIONS_PER_PART,
) -> DataFrame:
    """Find neighbours whose ``value`` at ``hour`` correlates with a station's at ``hour + lag``.

    Returns ``station_id``, ``leader_id``, the number of matched ``hours`` and the Pearson
    ``correlation`` for pairs with at least ``least_hours`` and a correlation exceeding ``above``.
    Each station is shuffled as one value per hour (8,760 per year), however often it reports.
    """
    max_chord_m = geo.arc_to_chord(radius_m)
    series_df = materialize(
        hourly_df.groupBy("station_id")
        .agg(F.collect_list(F.struct("hour", "value")).alias("series"))
        .where(F.size("series") >= least_hours)
        .join(stations_df, "station_id")
        .select("station_id", "point", "series.hour", "series.value")
    )

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        followers = tile[~tile["leads"]]
        leaders = tile[tile["leads"]]
        leaders = leaders.assign(hour=leaders["hour"] + lag)
        hours, correlation = _pairwise_pearson(followers, leaders)
        ids = followers["station_id"].to_numpy(), leaders["station_id"].to_numpy()
        in_range = np.not_equal.outer(*ids) & (
            _pairwise_chord_lengths(followers, leaders) <= max_chord_m
        )
        i, j = np.nonzero(in_range & (hours >= least_hours) & (correlation > above))
        result_columns = (
            ids[0][i],
            ids[1][j],
            hours[i, j].astype(int),
            correlation[i, j],
        )
        return pd.DataFrame(dict(enumerate(result_columns)))

    tiles = replicate_to_tiles(series_df, max_chord_m, part_size).groupBy(
        "cube", "row", "column"
    )
    return tiles.applyInPandas(correlate_tile, _PAIR_SCHEMA)


def replicate_to_tiles(
    series_df: DataFrame, max_chord_m: float, part_size: int
) -> DataFrame:
    """Replicate each station to its own cell as a follower and to each cell in range as a leader.

    Within a cell, a follower is replicated across one row of tiles and a leader across one column.
    """
    point = F.col("point")
    is_leader = F.col("leads")
    cell_size = 2 * max(max_chord_m, 1.0)
    roles_df = series_df.withColumns(
        {"cube": geo.grid_cell(point, cell_size), "leads": F.lit(False)}
    ).union(
        series_df.select(
            "*",
            F.explode(geo.grid_cells_within(point, cell_size, max_chord_m)),
            F.lit(True),
        )
    )
    follower_count = F.count_if(~is_leader)
    leader_count = F.count_if(is_leader)
    cells_df = roles_df.groupBy("cube").agg(
        F.ceil(follower_count / part_size).alias("rows"),
        F.ceil(leader_count / part_size).alias("columns"),
        ((follower_count > 0) & (leader_count > 1)).alias("has_pairs"),
    )

    def explode_tile_indices(count_col: str, replicate: Column) -> Column:
        own_index = F.array(F.pmod(F.xxhash64("station_id"), count_col))
        return F.explode(
            F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
                own_index
            )
        )

    return (
        skew_join(roles_df, cells_df.where("has_pairs"), ["cube"])
        .withColumn("row", explode_tile_indices("rows", is_leader))
        .withColumn("column", explode_tile_indices("columns", ~is_leader))
        .select(
            "cube", "row", "column", "leads", "station_id", "point.*", "hour", "value"
        )
    )


def _pairwise_chord_lengths(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    left_xyz, right_xyz = (
        stations[["x", "y", "z"]].to_numpy() for stations in (left, right)
    )
    return np.linalg.norm(left_xyz[:, None] - right_xyz, axis=2)


def _pairwise_pearson(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's shared hour count and correlation (NaN if either series is constant)."""
    hours = np.intersect1d(
        *(np.concatenate([[], *side["hour"]]) for side in (left, right))
    )
    (x, has_x), (y, has_y) = _build_station_hour_matrix(
        left, hours
    ), _build_station_hour_matrix(right, hours)
    count = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / count
        sq_dev_y = sum_sq_y - sum_y**2 / count
        correlation = (x @ y.T - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y)
    has_variance = (sq_dev_x > _VARIANCE_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _VARIANCE_TOLERANCE * sum_sq_y
    )
    return count, np.where(has_variance, correlation.clip(-1, 1), np.nan)


def _build_station_hour_matrix(
    stations: pd.DataFrame, hours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a station-by-hour matrix of median-centred values and its 0/1 presence mask."""
    values, mask = np.zeros((2, len(stations), len(hours)))
    for row, (station_hours, station_values) in enumerate(
        zip(stations["hour"], stations["value"])
    ):
        _, columns, value_indices = np.intersect1d(
            hours, station_hours, True, return_indices=True
        )
        values[row, columns] = station_values[value_indices] - np.median(station_values)
        mask[row, columns] = 1
    return values, mask
