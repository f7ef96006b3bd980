"""Geospatial functions on Earth-centred Cartesian coordinates, in metres.

Chord length increases with great-circle distance, so a uniform 3D grid supports neighbour search
anywhere, with no special handling for the poles or the antimeridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to a struct of ``x``, ``y`` and ``z``."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(F.radians(lon))).alias("x"),
        (xy_radius * F.sin(F.radians(lon))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def _arc_length(offsets: Sequence[Column]) -> Column:
    x, y, z = offsets
    half_chord = F.sqrt(x * x + y * y + z * z) / (2 * EARTH_RADIUS_M)
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def great_circle_distance(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, in metres."""
    return _arc_length([point_a[axis] - point_b[axis] for axis in AXES])


def min_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on the distance from ``point`` to any point in a bounding box."""
    return _arc_length(
        [
            F.greatest(box_min[a] - point[a], point[a] - box_max[a], F.lit(0.0))
            for a in AXES
        ]
    )


def max_distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return an upper bound on the distance from ``point`` to any point in a bounding box."""
    return _arc_length(
        [F.greatest(point[a] - box_min[a], box_max[a] - point[a]) for a in AXES]
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the grid cell containing a point."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def grid_cells_within(point: Column, cell_size: float, radius: float) -> Column:
    """Return up to eight cells covering ``radius`` (at most ``cell_size / 2``) around a point."""
    xs, ys, zs = (
        [
            F.floor((point[axis] + offset) / cell_size).alias(axis)
            for offset in (-radius, radius)
        ]
        for axis in AXES
    )
    return F.array_distinct(
        F.array(*(F.struct(x, y, z) for x in xs for y in ys for z in zs))
    )
