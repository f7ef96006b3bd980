"""Detect rapid pressure falls, an early indicator of high wind."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, time_bucket_index
from gustline.functions.numbers import round_to_tenths
from gustline.operators.polls import null_if_out_of_range
from gustline.sources.tables import read_table

# Marine forecasts describe a three-hour pressure fall of at least this size as "falling quickly".
RAPID_FALL_MB = 3.6
TENDENCY_HOURS = 3


def pressure_falls(
    spark: SparkSession, data_dir: str, min_fall_mb: float = RAPID_FALL_MB
) -> DataFrame:
    """List the hours in which a station's pressure fell quickly, with the wind that followed.

    The fall is the minimum pressure of the UTC hour three hours earlier minus this hour's minimum.
    ``peak_mph`` is the hour's maximum wind speed; ``next_peak_mph`` covers the next three hours.
    """
    current = F.col("obs_current")
    pressure = F.col("pressure_mb")
    window = Window.partitionBy("station_id").orderBy("hour")
    lagged_pressure = F.min(pressure).over(
        window.rangeBetween(-TENDENCY_HOURS, -TENDENCY_HOURS)
    )
    return (
        read_table(spark, data_dir, "observations")
        .groupBy(
            "station_id", time_bucket_index(F.col("polled_at"), HOUR).alias("hour")
        )
        .agg(
            F.min(null_if_out_of_range(current, "pressure_mb")).alias("pressure_mb"),
            F.max(null_if_out_of_range(current, "wind_mph")).alias("peak_mph"),
        )
        .select(
            "station_id",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            pressure,
            round_to_tenths(lagged_pressure - pressure).alias("fall_mb"),
            "peak_mph",
            F.max("peak_mph")
            .over(window.rangeBetween(1, TENDENCY_HOURS))
            .alias("next_peak_mph"),
        )
        .filter(F.col("fall_mb") >= min_fall_mb)
    )
