"""Cluster high-wind readings across stations and hours into storms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions import geo
from gustline.functions.clock import HOUR, seconds_to_timestamp_ntz
from gustline.operators.components import connected_components
from gustline.operators.joins import skew_join
from gustline.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    find_neighbourhoods,
    get_located_stations,
)
from gustline.operators.readings import STATION_HOUR_KEY, get_hourly_peaks
from gustline.session import cached, materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

# Grid cell width in radii. Most storms fit in one cell and are resolved within a single task.
_RADII_PER_AREA = 40


def storm_systems(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    radius_m: float = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Cluster high-wind readings into storms, so that related alerts form one incident.

    A point is a station-hour with a reading above the threshold. Edges connect it to neighbouring
    points in the same hour and to the same station's point in the next hour. Each connected
    component is a storm. Writes every point with its storm and returns one row per storm.
    """
    located_stations = get_located_stations(read_table(spark, data_dir, "stations"))
    area = geo.grid_cell(F.col("point"), _RADII_PER_AREA * radius_m).alias("area")
    history = read_table(spark, data_dir, "wind_history")
    points = materialize(
        get_hourly_peaks(history.filter(F.col("wind_mph") > settings.threshold_mph))
        .join(located_stations.select("station_id", area), "station_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    next_hour_points = points.select(
        "station_id", (F.col("hour") - HOUR).alias("hour"), F.col("node").alias("other")
    )
    temporal_edges = points.withColumnRenamed("node", "one").join(
        next_hour_points, list(STATION_HOUR_KEY)
    )
    spatial_edges = find_neighbourhoods(located_stations, radius_m).links(
        points, ["hour"]
    )
    components = connected_components(
        spatial_edges.unionByName(temporal_edges), ["area", "hour"]
    )

    labelled = points.join(components, "node", "left").select(
        *STATION_HOUR_KEY, "peak_mph", F.coalesce("component", "node").alias("storm")
    )
    with cached(labelled):
        storms = materialize(
            labelled.groupBy("storm").agg(
                seconds_to_timestamp_ntz(F.min("hour")).alias("first_hour"),
                F.min_by("station_id", F.struct("hour", "station_id")).alias(
                    "first_station_id"
                ),
                seconds_to_timestamp_ntz(F.max("hour")).alias("last_hour"),
                F.count("*").alias("points"),
                F.count_distinct("station_id").alias("station_count"),
                F.max("peak_mph").alias("peak_mph"),
            )
        )
        storm_keys = storms.select("storm", "first_hour", "first_station_id")
        members = skew_join(labelled, storm_keys, ["storm"]).withColumn(
            "hour", seconds_to_timestamp_ntz(F.col("hour"))
        )
        publish(
            members.drop("storm"),
            f"{resolve_work_folder(spark, work_dir)}/storm_points",
        )
    return storms.drop("storm")
