"""Detect sensor faults: stuck values and spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, seconds_to_timestamp_ntz
from gustline.functions.numbers import round_to_tenths
from gustline.operators.readings import clean_readings, with_adjacent_readings
from gustline.operators.runs import find_wind_runs
from gustline.sources.tables import read_table

STUCK_READINGS = 5
STUCK_SECONDS = 2 * HOUR
SPIKE_MPH = 20.0


def find_stuck_runs(readings: DataFrame) -> DataFrame:
    """Find runs of constant wind speed that last long enough to indicate a stuck sensor."""
    is_long = F.col("end") - F.col("start") >= STUCK_SECONDS
    return find_wind_runs(
        readings, F.col("wind_mph"), (F.col("readings") >= STUCK_READINGS) & is_long
    )


def with_spikes(readings: DataFrame) -> DataFrame:
    """Add each reading's ``excess_mph`` over the higher adjacent reading, and flag ``is_spike``."""
    prev_mph = F.col("before.wind_mph")
    next_mph = F.col("after.wind_mph")
    has_prev_and_next = prev_mph.isNotNull() & next_mph.isNotNull()
    excess = F.col("wind_mph") - F.greatest(prev_mph, next_mph)
    return with_adjacent_readings(readings).withColumns(
        {
            "before_mph": prev_mph,
            "after_mph": next_mph,
            "excess_mph": round_to_tenths(excess),
            # Rounding is slow; the unrounded comparison short-circuits it for nearly all readings.
            "is_spike": has_prev_and_next
            & (excess > SPIKE_MPH)
            & (round_to_tenths(excess) > SPIKE_MPH),
        }
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two hours or more in which a station reports exactly the same wind speed."""
    return find_stuck_runs(
        clean_readings(read_table(spark, data_dir, "wind_history"))
    ).select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("start")).alias("start_time"),
        seconds_to_timestamp_ntz(F.col("end")).alias("end_time"),
        F.col("state").alias("wind_mph"),
        "readings",
    )


def wind_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings far above both adjacent readings, the usual cause of false alerts."""
    readings = with_spikes(clean_readings(read_table(spark, data_dir, "wind_history")))
    return readings.filter("is_spike").select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("second")).alias("reading_time"),
        "wind_mph",
        "before_mph",
        "after_mph",
        "excess_mph",
    )
