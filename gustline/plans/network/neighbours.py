"""Compare each station's hourly wind speed with that of its neighbours."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, seconds_to_timestamp_ntz
from gustline.functions.numbers import round_to_tenths
from gustline.operators.correlation import compute_lagged_correlations
from gustline.operators.joins import skew_join
from gustline.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    Neighbourhoods,
    find_neighbourhoods,
    get_located_stations,
)
from gustline.operators.readings import STATION_HOUR_KEY, get_hourly_peaks
from gustline.session import materialize
from gustline.sources.tables import read_table

MIN_NEIGHBOURS = 3
SUSPECT_GAP_MPH = 10.0
MIN_MATCHED_HOURS = 24
MIN_CORRELATION = 0.7


def with_neighbours_median(
    hourly: DataFrame, value_col: str, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Add the count (``neighbours``) and lower median (``median_mph``) of neighbours' hourly values.

    Dense clusters are aggregated into histograms instead of one row per station. Identical
    neighbourhoods are ranked only once, with all their stations included; excluding a station's
    own value shifts the median by at most one rank.
    """
    representatives, distinct_neighbourhoods = neighbourhoods.shared()
    contributions = hourly.withColumns({"other": F.col(value_col), "count": F.lit(1)})
    station_hour_window = Window.partitionBy(*STATION_HOUR_KEY)

    def median_candidate(rank_offset: int) -> Column:
        reaches_midpoint = 2 * (F.col("rank") - rank_offset) >= F.col("neighbours")
        return F.min(F.when(reaches_midpoint, F.col("other")))

    candidates = (
        distinct_neighbourhoods.gather(contributions, ["hour", "other"], ["count"])
        .withColumn("neighbours", F.sum("count").over(station_hour_window) - 1)
        .withColumn("rank", F.sum("count").over(station_hour_window.orderBy("other")))
        .filter(F.col("neighbours") > 0)
        .groupBy(*STATION_HOUR_KEY, "neighbours")
        .agg(median_candidate(0).alias("lower"), median_candidate(1).alias("upper"))
        .withColumnRenamed("station_id", "stand_in")
    )
    median = F.when(F.col(value_col) > F.col("lower"), F.col("lower")).otherwise(
        F.col("upper")
    )
    joined = skew_join(
        hourly.join(representatives, "station_id"), candidates, ["stand_in", "hour"]
    )
    return joined.select(*hourly.columns, "neighbours", median.alias("median_mph"))


def neighbour_check(
    spark: SparkSession, data_dir: str, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Flag hours in which a station's peak wind is an outlier against its neighbours' median."""
    neighbourhoods = find_neighbourhoods(
        get_located_stations(read_table(spark, data_dir, "stations")), radius_m
    )
    peaks = materialize(get_hourly_peaks(read_table(spark, data_dir, "wind_history")))
    return (
        with_neighbours_median(peaks, "peak_mph", neighbourhoods)
        .filter(F.col("neighbours") >= MIN_NEIGHBOURS)
        .select(
            "station_id",
            seconds_to_timestamp_ntz(F.col("hour")).alias("hour_start"),
            "peak_mph",
            "neighbours",
            "median_mph",
            round_to_tenths(F.col("peak_mph") - F.col("median_mph")).alias("gap_mph"),
        )
        .withColumn("suspect", F.abs("gap_mph") > SUSPECT_GAP_MPH)
    )


def upwind_stations(
    spark: SparkSession, data_dir: str, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Find the neighbours whose hourly peak correlates with a station's peak one hour later."""
    peaks = get_hourly_peaks(read_table(spark, data_dir, "wind_history"))
    return compute_lagged_correlations(
        peaks.withColumnRenamed("peak_mph", "value"),
        get_located_stations(read_table(spark, data_dir, "stations")),
        radius_m=radius_m,
        lag=HOUR,
        least_hours=MIN_MATCHED_HOURS,
        above=MIN_CORRELATION,
    )
