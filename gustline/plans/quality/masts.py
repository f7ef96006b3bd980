"""Validate the weather service's wind speeds against a calibrated mast at the same site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.readings import clean_readings
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table


def compare_feeds_with_masts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each station's feed error against its mast, and the effect on alerts.

    Both sources are deduplicated to the highest plausible reading per second, and ``compared``
    counts the matching seconds. ``bias_mph`` is positive when the feed reads high, and
    ``correction`` is the factor that scales its mean to the mast's. ``false_highs`` counts high
    wind in the feed only (false positives), and ``missed_highs`` at the mast only (false
    negatives). Stations with no matching seconds are omitted.
    """
    feeds = clean_readings(read_table(spark, data_dir, "wind_history"))
    masts = clean_readings(read_table(spark, data_dir, "mast_readings"))
    feed_mph = F.col("wind_mph")
    mast_mph = F.col("mast_mph")
    feed_high = feed_mph > settings.threshold_mph
    mast_high = mast_mph > settings.threshold_mph
    return (
        feeds.join(
            masts.withColumnRenamed("wind_mph", "mast_mph"), ["station_id", "second"]
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("compared"),
            F.avg(feed_mph - mast_mph).alias("bias_mph"),
            F.avg(F.abs(feed_mph - mast_mph)).alias("mean_error_mph"),
            F.try_divide(F.sum(mast_mph), F.sum(feed_mph)).alias("correction"),
            F.count_if(feed_high & ~mast_high).alias("false_highs"),
            F.count_if(mast_high & ~feed_high).alias("missed_highs"),
        )
    )
