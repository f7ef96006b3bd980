"""Flatten weather service responses and archived observations into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time
from gustline.functions.documents import extract_wind_mph
from gustline.functions.wind import MAX_WIND_MPH
from gustline.operators.rows import deduplicate_rows
from gustline.settings import PRODUCER_ZONE

POLL_COLUMNS = ("poll_id", "station_id", "polled_at")
POLL_ORDER = ("polled_at", "poll_id")

# Inclusive range of physically possible values for each observation field.
VALID_RANGES = {
    "wind_mph": (0, MAX_WIND_MPH),
    "wind_degree": (0, 360),
    "temp_c": (-90, 60),
    "humidity": (0, 100),
    "cloud": (0, 100),
    "pressure_mb": (850, 1100),
    "precip_mm": (0, 500),
    "uv": (0, 20),
    "is_day": (0, 1),
}


def stamped_readings(responses_df: DataFrame, zone: str = PRODUCER_ZONE) -> DataFrame:
    """Return one reading per response with a body, regardless of status, in producer local time."""
    return responses_df.filter(F.col("body").isNotNull()).select(
        *POLL_COLUMNS,
        extract_wind_mph(F.col("body")).alias("wind_mph"),
        format_local_time(F.col("polled_at"), zone).alias("local_time"),
    )


def null_if_out_of_range(current_weather: Column, field: str) -> Column:
    """Return a field of an observation's current weather, or null if it is out of range."""
    return F.when(
        current_weather[field].between(*VALID_RANGES[field]), current_weather[field]
    )


def get_valid_observations(observations_df: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated observations in which all of the given fields are in range."""
    values = (
        null_if_out_of_range(F.col("obs_current"), field).alias(field)
        for field in fields
    )
    return deduplicate_rows(observations_df.select(*POLL_COLUMNS, *values).dropna())
