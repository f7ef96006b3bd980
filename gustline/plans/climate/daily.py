"""Daily wind statistics across the network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_date
from gustline.operators.readings import (
    clean_readings,
    mean_from_stats,
    merge_stats_aggregates,
    wind_stats_aggregates,
)
from gustline.operators.rows import top_n_per_key
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import VersionedFolder
from gustline.sources.tables import read_table

MIN_READINGS_TO_RANK = 6

_ROLLUP_SCHEMA = """reading_day date, grain string, country string, region_name string, station_id bigint,
    readings bigint, high_readings bigint, station_count bigint, mean_mph double, max_mph double"""


def wind_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll up daily wind statistics at station, region, country and network level.

    The report is partitioned by day. A rerun overwrites the partitions it has readings for and
    keeps the others. Returns the full report.
    """
    dimensions = ("country", "region_name", "station_id")
    grain = (
        F.when(F.grouping("station_id") == 0, "station")
        .when(F.grouping("region_name") == 0, "region")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    grouping_sets = [
        ("reading_day", *dimensions[:depth]) for depth in range(len(dimensions) + 1)
    ]
    rollup = (
        clean_readings(read_table(spark, data_dir, "wind_history"))
        .groupBy("station_id", seconds_to_date(F.col("second")).alias("reading_day"))
        .agg(*wind_stats_aggregates(settings.threshold_mph))
        .join(
            read_table(spark, data_dir, "stations").select(*dimensions),
            "station_id",
            "left",
        )
        .groupingSets(grouping_sets, "reading_day", *dimensions)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("station_count"),
            *merge_stats_aggregates(),
        )
        .select("*", mean_from_stats())
        .drop("total_mph")
    )
    report = VersionedFolder(
        spark, f"{resolve_work_folder(spark, work_dir)}/report", _ROLLUP_SCHEMA
    )
    with cached(rollup):
        updated_days = rollup.select("reading_day").distinct()
        unchanged = report.read().join(updated_days, "reading_day", "left_anti")
        return report.publish(
            rollup.unionByName(unchanged), partition_by=["reading_day"]
        )


def windiest_stations(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Rank the top stations per country and day by median wind speed, which is robust to spikes.

    A station has at most 86,400 readings a day, so its exact median is cheap to compute.
    """
    stations = read_table(spark, data_dir, "stations").filter(
        F.col("country").isNotNull()
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wind_mph)")
    daily_stats = (
        clean_readings(read_table(spark, data_dir, "wind_history"))
        .groupBy("station_id", seconds_to_date(F.col("second")).alias("reading_day"))
        .agg(
            F.count("*").alias("readings"),
            median.alias("median_mph"),
            F.max("wind_mph").alias("max_mph"),
        )
        .filter(F.col("readings") >= MIN_READINGS_TO_RANK)
        .join(stations, "station_id")
    )
    order_by = [F.desc("median_mph"), F.desc("max_mph"), "station_id"]
    return top_n_per_key(
        daily_stats, ["country", "reading_day"], order_by, top_n, "place"
    ).select(
        "country",
        "reading_day",
        "place",
        "station_id",
        "city",
        "readings",
        "median_mph",
        "max_mph",
    )
