"""Impute missing hourly wind speeds from neighbouring stations."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_timestamp_ntz
from gustline.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    find_neighbourhoods,
    get_located_stations,
)
from gustline.operators.readings import STATION_HOUR_KEY, get_hourly_means
from gustline.operators.rows import union_all
from gustline.session import materialize
from gustline.sources.tables import read_table


def fill_silent_stations(
    spark: SparkSession, data_dir: str, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Impute missing station-hours with their neighbours' mean wind, using breadth-first search.

    A station is imputed in the first round that reaches it, so all neighbours that have a value by
    then belong to the same frontier. Each round therefore expands only the latest frontier, and
    checks only the latest two for visited stations.
    """
    neighbourhoods = find_neighbourhoods(
        get_located_stations(read_table(spark, data_dir, "stations")), radius_m
    )
    hourly_means = get_hourly_means(read_table(spark, data_dir, "wind_history"))
    frontiers = [materialize(hourly_means.withColumnRenamed("mean_mph", "wind_mph"))]
    for round_no in count(1):
        contributions = frontiers[-1].withColumn("sources", F.lit(1))
        visited = union_all(
            frontier.select(*STATION_HOUR_KEY) for frontier in frontiers[-2:]
        )
        next_frontier = (
            neighbourhoods.gather(contributions, ["hour"], ["wind_mph", "sources"])
            .join(visited, list(STATION_HOUR_KEY), "left_anti")
            .groupBy(*STATION_HOUR_KEY)
            .agg(
                (F.sum("wind_mph") / F.sum("sources")).alias("wind_mph"),
                F.lit(round_no).alias("round_no"),
                F.sum("sources").alias("sources"),
            )
        )
        frontiers.append(materialize(next_frontier))
        if frontiers[-1].isEmpty():
            break
    imputed = union_all(frontiers[1:]).withColumn(
        "hour", seconds_to_timestamp_ntz(F.col("hour"))
    )
    return imputed.withColumnRenamed("hour", "hour_start")
