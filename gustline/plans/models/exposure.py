"""Estimate each station's wind exposure, controlling for regional weather.

The model is ``y = level[region, hour] + bias[station]``, with a ridge penalty on the biases. For
fixed levels, a station's optimal bias is the sum of ``y - level`` over its n hours, divided by
n + 1. Substituting this leaves one linear system per region, with one unknown per hour:
``residual_sums(level) = residual_sums(y)``, where ``residual_sums`` subtracts each station's
optimal bias for the given values and sums the residuals across stations for each hour.

All regions are solved in parallel by the preconditioned conjugate gradient method. A region's
vectors have one entry per hour regardless of its station count, so they fit in one row and each
iteration needs one small shuffle. Station-level data is not reshuffled.

Most regions are too small to justify the overhead of their own row and Python call, so they are
batched into bundles. A bundle's vectors have one ``slot`` per (region, hour), and each region has
its own step size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR
from gustline.functions.numbers import floor_div
from gustline.operators.joins import HotKeys, skew_join
from gustline.operators.readings import get_hourly_means
from gustline.operators.rows import union_all
from gustline.operators.shuffles import repartition_if_large
from gustline.session import (
    materialize,
    materialize_with_cleanup,
    register_pickle_by_value,
)
from gustline.sources.tables import read_table

register_pickle_by_value(__name__)

STATIONS_PER_TILE = 256

_TOLERANCE = 1e-9
# Large enough for every hour in the years 1 to 9999, as a signed offset from the Unix epoch.
_SLOTS_PER_REGION = 2**28
_STATE_VECTORS = ("stiffness", "reporting", "level", "residual", "direction")
_STATE_SCHEMA = ", ".join(
    [
        "bundle bigint, slots array<bigint>, solved boolean",
        *(f"{name} array<double>" for name in _STATE_VECTORS),
    ]
)


def station_exposure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ratio of each station's wind to its region's over the same hours."""
    history, stations = (
        read_table(spark, data_dir, name) for name in ("wind_history", "stations")
    )
    biases = materialize_with_cleanup(
        lambda: _solve(materialize(_build_tiles(history, stations)))
    )
    return biases.select("station_id", "hours", F.exp("bias").alias("exposure"))


def _build_tiles(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per tile, with ``station_id``, ``slot`` and ``y`` arrays.

    A tile is a subset of the stations in one ``bundle``.
    """
    hour_index = floor_div(F.col("hour"), HOUR) + _SLOTS_PER_REGION // 2
    slot = F.col("region").cast("bigint") * _SLOTS_PER_REGION + hour_index
    cell = F.struct("station_id", slot.alias("slot"), F.log1p("mean_mph").alias("y"))
    cells = repartition_if_large(get_hourly_means(history), "station_id").join(
        _assign_tiles(stations), "station_id"
    )
    return (
        repartition_if_large(cells, "bundle", "tile")
        .groupBy("bundle", "tile")
        .agg(F.collect_list(cell).alias("cells"))
        .select("bundle", "cells.station_id", "cells.slot", "cells.y")
    )


def _assign_tiles(stations: DataFrame) -> DataFrame:
    """Assign each station a ``bundle``, plus ``region`` and ``tile`` indices within that bundle."""
    region_key = ["country", "region_name"]
    station_regions = stations.select("station_id", *region_key).dropna()
    num_bundles = station_regions.count() // STATIONS_PER_TILE + 1
    sizes = (
        station_regions.groupBy(*region_key)
        .count()
        .withColumn("bundle", F.pmod(F.xxhash64(*region_key), num_bundles))
    )
    bundle_window = Window.partitionBy("bundle")
    regions = sizes.withColumns(
        {
            "region": F.row_number().over(bundle_window.orderBy(*region_key)),
            "tiles": F.ceil(F.sum("count").over(bundle_window) / STATIONS_PER_TILE),
        }
    )
    return skew_join(station_regions, regions, region_key).select(
        "station_id",
        "bundle",
        "region",
        F.pmod(F.hash("station_id"), "tiles").alias("tile"),
    )


def _solve(tiles: DataFrame) -> DataFrame:
    hot_keys = HotKeys.of(tiles, ["bundle"])
    partial_sums = tiles.mapInPandas(_compute_initial_sums, _STATE_SCHEMA)
    state, num_unsolved = _counted(
        partial_sums.groupBy("bundle").applyInPandas(_start, _STATE_SCHEMA)
    )
    while num_unsolved:
        unsolved_bundles = state.where("NOT solved").select(
            "bundle", "slots", "direction"
        )
        partial_products = skew_join(
            tiles.drop("y"), unsolved_bundles, ["bundle"], keys_like=hot_keys
        ).mapInPandas(_apply_operator, "bundle bigint, pushed array<double>")
        by_bundle = union_all([state, partial_products]).groupBy("bundle")
        state, num_unsolved = _counted(
            by_bundle.applyInPandas(_conjugate_gradient_step, _STATE_SCHEMA)
        )
    levels = skew_join(
        tiles, state.select("bundle", "slots", "level"), ["bundle"], keys_like=hot_keys
    )
    return levels.mapInPandas(
        _compute_biases, "station_id bigint, hours bigint, bias double"
    )


def _counted(state: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the state and count its unsolved bundles in a single Spark action."""
    metrics = Observation()
    state = materialize(
        state.observe(metrics, F.count_if(~F.col("solved")).alias("unsolved"))
    )
    return state, metrics.get.get("unsolved", 0)


def _station_indices(tile: tuple) -> np.ndarray:
    """Return each cell's zero-based station index. A station in two regions gets two indices."""
    codes, unique_ids = pd.factorize(tile.station_id)
    return pd.factorize(tile.slot // _SLOTS_PER_REGION * len(unique_ids) + codes)[0]


def _tile_residual_sums(
    tile: tuple, values: np.ndarray, slot_idx: np.ndarray, size: int = 0
) -> np.ndarray:
    """Compute a tile's partial ``residual_sums`` from each cell's value and slot index."""
    station_idx = _station_indices(tile)
    bias = np.bincount(station_idx, values) / (np.bincount(station_idx) + 1)
    return np.bincount(slot_idx, values - bias[station_idx], size)


def _compute_initial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each tile's contribution to its bundle's initial state, over that tile's slots only."""

    def build_partial_state(tile: tuple) -> dict:
        slots, slot_idx, station_counts = np.unique(
            tile.slot, return_inverse=True, return_counts=True
        )
        return {
            "bundle": tile.bundle,
            "slots": slots,
            "solved": False,
            "stiffness": _tile_residual_sums(tile, np.ones(len(tile.y)), slot_idx),
            "reporting": station_counts.astype(float),
            "level": None,
            "residual": _tile_residual_sums(tile, tile.y, slot_idx),
            "direction": None,
        }

    for tiles in batches:
        yield pd.DataFrame(map(build_partial_state, tiles.itertuples()))


def _start(parts: pd.DataFrame) -> pd.DataFrame:
    slots, slot_idx = np.unique(np.concatenate(parts["slots"]), return_inverse=True)
    state = {name: np.zeros(len(slots)) for name in _STATE_VECTORS}
    for name in ("stiffness", "reporting", "residual"):
        state[name] += np.bincount(slot_idx, np.concatenate(parts[name]))
    state |= {"bundle": parts["bundle"][0], "slots": slots}
    state["stiffness"] = _region_sums(state, state["stiffness"])
    return _update_direction(state, energy_before=np.zeros(len(slots)))


def _apply_operator(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the partial matrix-vector products ``residual_sums(direction)``, summed per bundle."""
    for tiles in batches:
        sums = dict.fromkeys(tiles["bundle"], 0)
        for tile in tiles.itertuples():
            slot_idx = tile.slots.searchsorted(tile.slot)
            sums[tile.bundle] += _tile_residual_sums(
                tile, tile.direction[slot_idx], slot_idx, len(tile.slots)
            )
        yield pd.DataFrame(sums.items(), columns=["bundle", "pushed"])


def _conjugate_gradient_step(rows: pd.DataFrame) -> pd.DataFrame:
    """Run one conjugate gradient step from a bundle's state and partial products (``pushed``)."""
    (state,) = rows[rows["pushed"].isna()].drop(columns="pushed").to_dict("records")
    matvec = sum(rows["pushed"].dropna())
    energy = _region_sums(state, state["residual"] * _precondition_residual(state))
    step_size = _safe_divide(energy, _region_sums(state, state["direction"] * matvec))
    state["level"] = state["level"] + step_size * state["direction"]
    state["residual"] = state["residual"] - step_size * matvec
    return _update_direction(state, energy)


def _region_sums(state: dict, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` by region and return the region total for each slot."""
    region_idx = state["slots"] // _SLOTS_PER_REGION
    return np.bincount(region_idx, values)[region_idx]


def _safe_divide(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.divide(above, below, out=np.zeros(len(above)), where=below != 0)


def _precondition_residual(state: dict) -> np.ndarray:
    """Return the preconditioned residual.

    A uniform shift of all levels is constrained only by the ridge penalty, so that component is
    scaled separately by its curvature, ``stiffness``.
    """
    residual = state["residual"]
    return (
        residual / state["reporting"]
        + _region_sums(state, residual) / state["stiffness"]
    )


def _update_direction(state: dict, energy_before: np.ndarray) -> pd.DataFrame:
    """Update the search direction, zeroing it for regions whose biases are within tolerance."""
    residual = state["residual"]
    preconditioned = _precondition_residual(state)
    energy = _region_sums(state, residual * preconditioned)
    hour_counts = _region_sums(state, np.ones(len(residual)))
    converged = (
        np.sqrt(_region_sums(state, residual**2) * (hour_counts + 1)) <= _TOLERANCE
    )
    direction = np.where(
        converged,
        0,
        preconditioned + _safe_divide(energy, energy_before) * state["direction"],
    )
    return pd.DataFrame([state | {"direction": direction, "solved": converged.all()}])


def _compute_biases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tiles in batches:
        parts = []
        for tile in tiles.itertuples():
            _, first_idx, station_idx, hour_counts = np.unique_all(
                _station_indices(tile)
            )
            deviation_sums = np.bincount(
                station_idx, tile.y - tile.level[tile.slots.searchsorted(tile.slot)]
            )
            parts.append(
                (
                    tile.station_id[first_idx],
                    hour_counts,
                    deviation_sums / (hour_counts + 1),
                )
            )
        columns = map(np.concatenate, zip(*parts))
        yield pd.DataFrame(dict(zip(("station_id", "hours", "bias"), columns)))
