"""Interpolate station wind speeds onto a latitude/longitude grid."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions import geo
from gustline.functions.clock import seconds_to_timestamp_ntz
from gustline.operators.proximity import get_located_stations
from gustline.operators.readings import clean_readings, reading_hour
from gustline.sources.tables import read_table

# Clamp distances so that a station exactly on a grid point does not get an infinite weight.
_MIN_DISTANCE_KM = 1.0


def hourly_wind_map(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 25.0,
    steps_per_degree: int = 4,
) -> DataFrame:
    """Interpolate hourly wind speeds onto a regular grid to show high wind between stations.

    A point's latitude and longitude are ``grid_row`` and ``grid_col`` divided by
    ``steps_per_degree``. Its sources are the stations within the radius that have readings in the
    hour. ``wind_mph`` averages their hourly means, weighted by inverse squared distance, and
    ``peak_mph`` is their maximum reading. Points with no sources are omitted.
    """
    if radius_km <= 0 or steps_per_degree < 1:
        raise ValueError("The radius and the steps per degree must be positive")
    hourly = (
        clean_readings(read_table(spark, data_dir, "wind_history"))
        .groupBy("station_id", reading_hour())
        .agg(F.avg("wind_mph").alias("mean_mph"), F.max("wind_mph").alias("peak_mph"))
    )
    grid_points = find_nearby_grid_points(
        read_table(spark, data_dir, "stations"), radius_km, steps_per_degree
    )
    weighted = grid_points.withColumn(
        "weight", F.greatest("km", F.lit(_MIN_DISTANCE_KM)) ** -2
    )
    return (
        hourly.join(weighted, "station_id")
        .groupBy(
            seconds_to_timestamp_ntz(F.col("hour")).alias("hour_start"),
            "grid_row",
            "grid_col",
        )
        .agg(
            F.count("*").alias("sources"),
            (F.sum(F.col("weight") * F.col("mean_mph")) / F.sum("weight")).alias(
                "wind_mph"
            ),
            F.max("peak_mph").alias("peak_mph"),
        )
    )


def find_nearby_grid_points(
    stations: DataFrame, radius_km: float, steps_per_degree: int
) -> DataFrame:
    """Pair each located station with every grid point within the radius and its distance ``km``.

    Points are generated from each station's coordinates, so the full grid is never built or joined.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    steps = steps_per_degree
    angular_radius = min(radius_km * 1000 / geo.EARTH_RADIUS_M, math.pi)
    south = F.greatest(
        F.floor((lat - math.degrees(angular_radius)) * steps), F.lit(-90 * steps)
    )
    north = F.least(
        F.ceil((lat + math.degrees(angular_radius)) * steps), F.lit(90 * steps)
    )

    row_lat = F.col("grid_row") / steps
    lon_offset = _max_longitude_offset(lat, row_lat, angular_radius)
    west = F.floor((lon - lon_offset) * steps)
    east = F.least(F.ceil((lon + lon_offset) * steps), west + 360 * steps - 1)
    wrapped_col = F.pmod(F.col("step") + 180 * steps, F.lit(360 * steps)) - 180 * steps

    distance_m = geo.great_circle_distance(
        F.col("point"), geo.to_cartesian(row_lat, F.col("grid_col") / steps)
    )
    return (
        get_located_stations(stations, lat, lon)
        .withColumn(
            "grid_row", F.explode(F.sequence(south.cast("int"), north.cast("int")))
        )
        .withColumn("step", F.explode(F.sequence(west, east)))
        .withColumn("grid_col", wrapped_col.cast("int"))
        .select("station_id", "grid_row", "grid_col", (distance_m / 1000).alias("km"))
        .filter(F.col("km") <= radius_km)
    )


def _max_longitude_offset(
    lat: Column, other_lat: Column, angular_radius: float
) -> Column:
    """Return the maximum longitude offset at ``other_lat`` within the radius of a point at ``lat``.

    The result is in degrees, and is 180 where the radius covers the whole parallel around a pole.
    """
    lon_term = (
        math.sin(angular_radius / 2) ** 2 - F.sin(F.radians(lat - other_lat) / 2) ** 2
    )
    haversine = lon_term / (F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)))
    return F.degrees(
        2 * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    )
