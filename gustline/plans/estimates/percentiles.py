"""Approximate wind speed and latency percentiles using quantile sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_date, truncate_to_utc_hour
from gustline.operators.instants import with_age
from gustline.operators.messages import ARRIVAL_ORDER, decode
from gustline.operators.readings import get_valid_wind_history
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.tables import read_table
from gustline.sources.topics import read_messages

# A KLL sketch of this size has a normalised rank error of at most about 0.15%.
_KLL_SIZE = 2048
# The rank error of ``percentile_approx`` is at most the row count divided by this value.
_ACCURACY = 2_000


def approx_wind_percentiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wind speed per country, by day and overall.

    One sketch is stored per country and day. These are merged to produce the overall rows, which
    have a null ``reading_day``.
    """
    countries = read_table(spark, data_dir, "stations").select("station_id", "country")
    merge_agg = F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    sketches = (
        get_valid_wind_history(read_table(spark, data_dir, "wind_history"))
        .groupBy("station_id", seconds_to_date(F.col("second")).alias("reading_day"))
        .agg(F.kll_sketch_agg_double("wind_mph", _KLL_SIZE).alias("sketch"))
        .join(countries, "station_id", "left")
        .groupBy("country", "reading_day")
        .agg(merge_agg)
    )
    daily = publish(sketches, f"{resolve_work_folder(spark, work_dir)}/sketches")
    combined = daily.unionByName(
        daily.groupBy("country").agg(merge_agg), allowMissingColumns=True
    )
    estimates = {
        f"p{percent}_mph": F.kll_sketch_get_quantile_double(
            "sketch", F.lit(percent / 100)
        )
        for percent in (50, 90, 99)
    }
    with_counts = combined.withColumn("readings", F.kll_sketch_get_n_double("sketch"))
    return with_counts.withColumns(estimates).drop("sketch")


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate hourly percentiles of producer-to-broker latency."""
    percentiles = (50, 95, 99)
    messages = decode(read_messages(spark, data_dir, settings))
    deduplicated = messages.select(*ARRIVAL_ORDER, "local_time").distinct()
    estimates = F.percentile_approx(
        F.col("delay").cast("double"),
        [percent / 100 for percent in percentiles],
        _ACCURACY,
    )
    return (
        with_age(deduplicated, "broker_ts", settings.zone, "delay")
        .filter(F.col("delay").isNotNull())
        .groupBy(truncate_to_utc_hour(F.col("broker_ts")).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            *(
                estimates[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percentiles)
            ),
        )
    )
