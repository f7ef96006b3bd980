"""Exact k-nearest-neighbour search that avoids quadratic cost in dense areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import geo
from gustline.operators.joins import skew_join
from gustline.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    grid_cell_size,
    explode_probe_cells,
)
from gustline.operators.rows import top_n_per_key, union_all
from gustline.session import materialize

_RADIUS_GROWTH_FACTOR = 4
_DISTANCE_ORDER = ("distance_m", "neighbour_id")


def find_nearest_neighbours(
    stations_df: DataFrame, k: int, radius_m: float, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within the radius, by whole metres, then id.

    The search runs once per distinct position, and only the lowest ids at a position can be nearest
    neighbours. If a cell has more than ``crowd`` positions, the search starts with a small radius
    and expands only for positions with too few matches, which must be sparse at that radius.
    """
    required_count = k + 1  # A station also matches itself.
    candidates_df = materialize(
        top_n_per_key(stations_df, ["point"], ["station_id"], required_count, "place")
    )
    pending_df = candidates_df.filter(F.col("place") == 1).select("point")
    result_dfs = []
    for search_radius_m in _choose_search_radii(pending_df, radius_m, crowd):
        # A station just outside the radius could tie, in whole metres, with one just inside.
        matches_df = _select_nearest(
            pending_df, candidates_df, search_radius_m, required_count
        )
        resolved_df = materialize(
            matches_df.filter(F.col("distance_m") + 0.5 <= search_radius_m)
            .withColumn("found", F.count("*").over(Window.partitionBy("point")))
            .filter(F.col("found") == required_count)
            .drop("found")
        )
        result_dfs.append(resolved_df)
        pending_df = materialize(pending_df.join(resolved_df, "point", "left_anti"))
    result_dfs.append(
        _select_nearest(pending_df, candidates_df, radius_m, required_count)
    )

    neighbours_df = skew_join(stations_df, union_all(result_dfs), ["point"]).filter(
        F.col("station_id") != F.col("neighbour_id")
    )
    nearest_df = top_n_per_key(
        neighbours_df, ["station_id"], _DISTANCE_ORDER, k, "place"
    )
    return nearest_df.select("station_id", "place", "neighbour_id", "distance_m")


def _choose_search_radii(
    positions_df: DataFrame, radius_m: float, crowd: int
) -> list[float]:
    """Return the increasing radii to try before the full radius; empty if no cell is dense."""
    radii = []
    while radius_m > _RADIUS_GROWTH_FACTOR:
        counts_df = positions_df.groupBy(
            geo.grid_cell(F.col("point"), grid_cell_size(radius_m))
        ).count()
        if counts_df.filter(F.col("count") > crowd).isEmpty():
            break
        radius_m /= _RADIUS_GROWTH_FACTOR
        radii.append(radius_m)
    return radii[::-1]


def _select_nearest(
    positions_df: DataFrame, candidates_df: DataFrame, radius_m: float, k: int
) -> DataFrame:
    probes_df = positions_df.withColumn("cube", explode_probe_cells(radius_m))
    targets_df = candidates_df.select(
        F.col("station_id").alias("neighbour_id"),
        F.col("point").alias("other"),
        geo.grid_cell(F.col("point"), grid_cell_size(radius_m)).alias("cube"),
    )
    distance_m = geo.great_circle_distance(F.col("point"), F.col("other"))
    in_range_df = (
        skew_join(probes_df, targets_df, ["cube"])
        .filter(distance_m <= radius_m)
        .select("point", "neighbour_id", F.floor(distance_m + 0.5).alias("distance_m"))
    )
    return top_n_per_key(in_range_df, ["point"], _DISTANCE_ORDER, k, "place").drop(
        "place"
    )
