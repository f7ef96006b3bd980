"""Wind roses and daily weather summaries built from the full observations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date
from gustline.functions.numbers import nan_to_null
from gustline.functions.wind import compass_point, is_plausible_wind, is_plausible_gust
from gustline.operators.polls import POLL_COLUMNS, POLL_ORDER, get_valid_observations
from gustline.operators.rows import last_per_key
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table

CALM_BELOW_MPH = 1.0
SEVERE_ABOVE_MPH = 20.0

# The mean direction is undefined when the resultant wind vector's magnitude is below this.
_MIN_RESULTANT_MPH = 0.01


def wind_rose(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each station's wind frequency distribution by compass sector and speed band."""
    wind = F.col("wind_mph")
    degree = F.col("wind_degree")
    sector = F.when(wind < CALM_BELOW_MPH, "none").otherwise(compass_point(degree))
    band = (
        F.when(wind < CALM_BELOW_MPH, "calm")
        .when(wind <= settings.threshold_mph, "light")
        .when(wind <= SEVERE_ABOVE_MPH, "high")
        .otherwise("severe")
    )
    return (
        get_valid_observations(
            read_table(spark, data_dir, "observations"), "wind_mph", "wind_degree"
        )
        .groupBy("station_id", sector.alias("sector"), band.alias("band"))
        .agg(F.count("*").alias("polls"))
        .withColumn(
            "share",
            F.col("polls") / F.sum("polls").over(Window.partitionBy("station_id")),
        )
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature range, gust factor, wind direction and modal sky per station and day.

    The service refreshes less often than it is polled, so observations are deduplicated by refresh.
    """
    fields = ("temp_c", "wind_mph", "gust_mph", "wind_degree", "condition.text")
    flattened = read_table(spark, data_dir, "observations").select(
        *POLL_COLUMNS,
        "obs_current.last_updated_epoch",
        *(f"obs_current.{name}" for name in fields),
    )
    refresh_key = ["station_id", "last_updated_epoch"]
    refreshes = last_per_key(
        flattened.dropna(subset="last_updated_epoch"), refresh_key, POLL_ORDER
    )

    wind = F.col("wind_mph")
    gust = F.col("gust_mph")
    degree = F.col("wind_degree")
    has_valid_gust = (
        is_plausible_wind(wind)
        & (wind >= CALM_BELOW_MPH)
        & is_plausible_gust(gust, wind)
    )
    has_valid_direction = is_plausible_wind(wind) & degree.between(0, 360)
    sum_inputs = {
        "refreshes": F.lit(1),
        "gusts": F.when(has_valid_gust, gust),
        "winds": F.when(has_valid_gust, wind),
        "east": F.when(has_valid_direction, wind * F.sin(F.radians(degree))),
        "north": F.when(has_valid_direction, wind * F.cos(F.radians(degree))),
    }
    day = to_utc_date(F.col("polled_at"))
    sky = F.col("sky")
    per_condition = refreshes.groupBy(
        "station_id", day.alias("poll_day"), F.lower(F.trim("text")).alias("sky")
    ).agg(
        F.min(nan_to_null(F.col("temp_c"))).alias("coldest"),
        F.max(nan_to_null(F.col("temp_c"))).alias("warmest"),
        *(F.sum(value).alias(name) for name, value in sum_inputs.items()),
    )
    frequency_order = F.when(sky.isNotNull(), F.struct(-F.col("refreshes"), sky))
    return per_condition.groupBy("station_id", "poll_day").agg(
        F.sum("refreshes").alias("refreshes"),
        F.min("coldest").alias("min_temp_c"),
        F.max("warmest").alias("max_temp_c"),
        (F.sum("gusts") / F.sum("winds")).alias("gust_factor"),
        _bearing(F.sum("east"), F.sum("north")).alias("mean_degree"),
        F.min_by(sky, frequency_order).alias("usual_sky"),
    )


def _bearing(east: Column, north: Column) -> Column:
    """Return the bearing of a vector in whole degrees from 0 to 359."""
    degrees = F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))
    rounded = F.round(F.round(degrees, 6)).cast("int") % 360
    return F.when(F.hypot(east, north) >= _MIN_RESULTANT_MPH, rounded)
