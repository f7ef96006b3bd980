"""Nearest-neighbour search and duplicate detection for the stations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.components import connected_components
from gustline.operators.joins import skew_join
from gustline.operators.nearest import find_nearest_neighbours
from gustline.operators.proximity import find_neighbourhoods, get_located_stations
from gustline.sources.tables import read_table


def nearest_stations(
    spark: SparkSession, data_dir: str, count: int = 3, radius_m: float = 50_000.0
) -> DataFrame:
    """Find each station's nearest neighbours, for use as fallbacks when it stops reporting."""
    located_stations = get_located_stations(read_table(spark, data_dir, "stations"))
    return find_nearest_neighbours(located_stations, count, radius_m)


def merge_duplicate_stations(
    spark: SparkSession, data_dir: str, radius_m: float = 2_000.0
) -> DataFrame:
    """Group duplicate stations so that each location is polled and alerted only once.

    Stations with the same normalized city name are linked if they are within the radius. Each
    connected component forms a group, and the station with the lowest id is its main station.
    """
    stations = read_table(spark, data_dir, "stations")
    city_name = F.lower(F.trim("city"))
    named_stations = get_located_stations(
        stations.filter(city_name != ""), city_name.alias("name")
    )
    nodes = named_stations.select("station_id", F.col("station_id").alias("node"))
    components = connected_components(
        find_neighbourhoods(named_stations, radius_m, ["name"]).links(nodes)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("main_station_id"), F.count("*").alias("group_size")
    )
    members = skew_join(components, groups, ["component"]).withColumnRenamed(
        "node", "station_id"
    )
    return stations.join(members, "station_id", "left").select(
        "station_id",
        F.coalesce("main_station_id", "station_id").alias("main_station_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
