"""Find stations within a radius of each other using a spatial grid instead of a cross join."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import geo
from gustline.operators.joins import skew_join
from gustline.operators.rows import create_empty_df, union_all
from gustline.session import materialize

# Stations this close usually have the same weather.
NEIGHBOUR_RADIUS_M = 25_000.0
# A cell with more stations than this is treated as one cluster or subdivided, not enumerated.
DENSE_CELL_THRESHOLD = 64

_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_M = 0.001
# The crowd column identifies a cluster by its grid level and minimum station id.
_STATION_CROWD_SCHEMA = "station_id bigint, crowd struct<level: int, lowest: bigint>"


def get_located_stations(
    stations_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return stations with valid coordinates, converted to a Cartesian ``point``."""
    lat, lon = F.col("lat"), F.col("lon")
    located_df = stations_df.filter(geo.is_valid_position(lat, lon))
    return located_df.select(
        "station_id", geo.to_cartesian(lat, lon).alias("point"), *extra_cols
    )


def grid_cell_size(radius_m: float) -> float:
    """Return the cell size at which eight cubic cells cover the radius around any point."""
    return 2.001 * geo.arc_to_chord(radius_m)


def explode_probe_cells(radius_m: float) -> Column:
    """Generate a row for each grid cell that the radius around ``point`` may overlap."""
    cell_size = grid_cell_size(radius_m)
    # Slightly more than the radius to allow for rounding, and slightly less than half a cell.
    return F.explode(
        geo.grid_cells_within(F.col("point"), cell_size, 0.4999 * cell_size)
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """Every station's neighbours, including the station itself, each represented exactly once.

    Neighbours in sparse cells are listed individually. A cluster (a dense cell) entirely within the
    radius is one entry regardless of size, so jobs aggregate it once instead of once per pair.

    Attributes:
        singles: ``station_id`` and each individually listed neighbour, ``other_id``.
        crowds: ``station_id`` and each cluster (``crowd``) within its radius.
        members: Each cluster (``crowd``) and the ``station_id`` of its members.
    """

    singles: DataFrame
    crowds: DataFrame
    members: DataFrame

    def gather(
        self, df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        """Join each ``station_id`` to its neighbours' rows, pre-summing those of each cluster."""
        neighbours_df = df.select(
            F.col("station_id").alias("other_id"), *group_cols, *sum_cols
        )
        cluster_sums_df = (
            df.join(self.members, "station_id")
            .groupBy("crowd", *group_cols)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        direct_df = skew_join(self.singles, neighbours_df, ["other_id"]).drop(
            "other_id"
        )
        return direct_df.unionByName(
            skew_join(self.crowds, cluster_sums_df, ["crowd"]).drop("crowd")
        )

    def shared(self) -> tuple[DataFrame, "Neighbourhoods"]:
        """Deduplicate identical neighbourhoods, such as those of stations in the same cluster.

        Returns each ``station_id`` with its representative station (``stand_in``), and the
        neighbourhoods of those representatives.
        """
        entries = F.sort_array(F.collect_list(F.struct("other_id", "crowd")))
        digests_df = materialize(
            union_all([self.singles, self.crowds])
            .groupBy("station_id")
            .agg(F.sha2(F.to_json(entries), 256).alias("digest"))
        )
        representatives_df = digests_df.groupBy("digest").agg(
            F.min("station_id").alias("stand_in")
        )
        representative_ids_df = representatives_df.select(
            F.col("stand_in").alias("station_id")
        )
        pairs_df, clusters_df = (
            df.join(representative_ids_df, "station_id", "left_semi")
            for df in (self.singles, self.crowds)
        )
        mapping_df = skew_join(digests_df, representatives_df, ["digest"]).drop(
            "digest"
        )
        return mapping_df, Neighbourhoods(pairs_df, clusters_df, self.members)

    def links(self, nodes_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Build edges ``one`` - ``other`` with the same connectivity as all neighbour pairs.

        ``nodes_df`` has a ``node`` id per station and value of ``group_cols``. Only nodes in the
        same group are linked. A cluster's members, and all nodes that have it in range, are linked
        to one member acting as a hub. Each edge keeps the remaining columns of its node ``one``.
        """
        neighbours_df = nodes_df.select("station_id", "node", *group_cols).toDF(
            "other_id", "other", *group_cols
        )
        unique_pairs_df = self.singles.filter(F.col("station_id") > F.col("other_id"))
        direct_edges_df = nodes_df.join(unique_pairs_df, "station_id").join(
            neighbours_df, ["other_id", *group_cols]
        )

        hub_keys = [*group_cols, "crowd"]
        members_df = nodes_df.join(self.members, "station_id")
        hubs_df = members_df.groupBy(*hub_keys).agg(F.min("node").alias("other"))
        hub_edges_df = skew_join(
            nodes_df.join(self.crowds, "station_id"), hubs_df, hub_keys
        )
        member_edges_df = skew_join(
            members_df, hub_edges_df.select(*hub_keys, "other").distinct(), hub_keys
        )
        edges_df = union_all([direct_edges_df, hub_edges_df, member_edges_df])
        return edges_df.drop("other_id", "crowd").withColumnRenamed("node", "one")


def find_neighbourhoods(
    stations_df: DataFrame,
    radius_m: float,
    group_cols: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> Neighbourhoods:
    """Find each station's neighbours within ``radius_m`` that match it on ``group_cols``.

    Each station probes the surrounding grid cells. Stations in sparse cells are tested
    individually. A dense cell (more than ``crowd`` stations) is included or pruned as a whole if
    its bounding box is entirely inside or outside the radius; otherwise it is subdivided and its
    subcells are probed in the same way.
    """
    cell_keys = [*group_cols, "cube"]
    point = F.col("point")
    cell_size = grid_cell_size(radius_m)
    stations_df = stations_df.select("station_id", "point", *group_cols)
    targets_df = stations_df.withColumn("cube", geo.grid_cell(point, cell_size))
    probes_df = stations_df.withColumn("cube", explode_probe_cells(radius_m))
    empty_df = create_empty_df(stations_df.sparkSession, _STATION_CROWD_SCHEMA)
    pair_dfs = []
    cluster_dfs = [empty_df]
    member_dfs = [empty_df]

    for level in count(1):
        dense_cells_df = _find_dense_cells(targets_df, cell_keys, level, crowd)
        if cell_size < _MIN_CELL_SIZE_M or dense_cells_df.isEmpty():
            pair_dfs.append(
                _join_within_radius(probes_df, targets_df, cell_keys, radius_m)
            )
            break
        dense_cells_df = materialize(dense_cells_df)
        sparse_targets_df = skew_join(
            targets_df, dense_cells_df, cell_keys, "left_anti"
        )
        pair_dfs.append(
            _join_within_radius(probes_df, sparse_targets_df, cell_keys, radius_m)
        )

        box_args = (point, F.col("low"), F.col("high"))
        overlaps_df = materialize(
            skew_join(probes_df, dense_cells_df, cell_keys)
            .filter(geo.min_distance_to_box(*box_args) <= radius_m)
            .withColumn("whole", geo.max_distance_to_box(*box_args) <= radius_m)
            .drop("low", "high")
        )
        cluster_dfs.append(overlaps_df.filter("whole").select("station_id", "crowd"))
        member_dfs.append(
            skew_join(targets_df, dense_cells_df, cell_keys).select(
                "station_id", "crowd"
            )
        )

        cell_size /= _SPLIT_FACTOR
        partial_overlaps_df = overlaps_df.filter(~F.col("whole")).drop("whole", "crowd")
        probes_df, targets_df = _subdivide_cells(
            partial_overlaps_df, targets_df, cell_keys, cell_size
        )

    return Neighbourhoods(
        materialize(union_all(pair_dfs)), union_all(cluster_dfs), union_all(member_dfs)
    )


def _find_dense_cells(
    targets_df: DataFrame, cell_keys: Sequence[str], level: int, crowd: int
) -> DataFrame:
    cluster_id = F.struct(
        F.lit(level).alias("level"), F.min("station_id").alias("lowest")
    )
    corners = [
        F.struct(
            *(agg_func(F.col("point")[axis]).alias(axis) for axis in geo.AXES)
        ).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    return (
        targets_df.groupBy(*cell_keys)
        .agg(F.count("*").alias("size"), cluster_id.alias("crowd"), *corners)
        .filter(F.col("size") > crowd)
        .drop("size")
    )


def _join_within_radius(
    probes_df: DataFrame,
    targets_df: DataFrame,
    cell_keys: Sequence[str],
    radius_m: float,
) -> DataFrame:
    candidates_df = targets_df.withColumnsRenamed(
        {"station_id": "other_id", "point": "other"}
    )
    return (
        skew_join(probes_df, candidates_df, cell_keys)
        .filter(geo.great_circle_distance(F.col("point"), F.col("other")) <= radius_m)
        .select("station_id", "other_id")
    )


def _subdivide_cells(
    probes_df: DataFrame,
    targets_df: DataFrame,
    cell_keys: Sequence[str],
    cell_size: float,
) -> tuple[DataFrame, DataFrame]:
    """Replace the probed cells with their non-empty subcells, for both probes and targets."""
    sub_targets_df = skew_join(
        targets_df, probes_df.select(*cell_keys).distinct(), cell_keys, "left_semi"
    )
    sub_targets_df = materialize(
        sub_targets_df.withColumn("part", geo.grid_cell(F.col("point"), cell_size))
    )
    sub_probes_df = skew_join(
        probes_df, sub_targets_df.select(*cell_keys, "part").distinct(), cell_keys
    )
    return tuple(
        df.drop("cube").withColumnRenamed("part", "cube")
        for df in (sub_probes_df, sub_targets_df)
    )
