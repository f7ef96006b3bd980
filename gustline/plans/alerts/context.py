"""Enrich alerts with the weather as of the time they were raised."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, time_bucket_index
from gustline.operators.joins import HotKeys, skew_join
from gustline.operators.polls import POLL_ORDER
from gustline.operators.rows import union_all
from gustline.sources.tables import read_table

CONTEXT_SECONDS = 2 * HOUR

_BLOCK_SECONDS = MINUTE
_FIELDS = {
    "gust_mph": "obs_current.gust_mph",
    "wind_dir": "obs_current.wind_dir",
    "pressure_mb": "obs_current.pressure_mb",
    "condition_text": "obs_current.condition.text",
}


def alert_weather_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its station's city and latest observation in the prior two hours.

    The as-of join is implemented as a union of alerts and observations, forward-filling the latest
    observation per station. To limit skew, hot stations are partitioned into time blocks, and each
    block's last observation is replicated to the later blocks whose lookback window includes it.
    """
    alerts = read_table(spark, data_dir, "alert_outbox").select(
        "alert_id", "station_id", F.col("raised_at").alias("at")
    )
    weather = F.struct(
        *POLL_ORDER, *(F.col(path).alias(name) for name, path in _FIELDS.items())
    )
    non_null = read_table(spark, data_dir, "observations").filter(
        F.col("obs_current").isNotNull()
    )
    observations = non_null.select(
        "station_id", F.col("polled_at").alias("at"), weather.alias("weather")
    )
    hot_keys = HotKeys.of(union_all([alerts, observations]), ["station_id"])
    block = F.when(
        hot_keys.is_hot(), time_bucket_index(F.col("at"), _BLOCK_SECONDS)
    ).alias("block")
    next_blocks = F.sequence(
        F.col("block") + 1, F.col("block") + CONTEXT_SECONDS // _BLOCK_SECONDS
    )
    replicated = (
        observations.filter(hot_keys.is_hot())
        .groupBy("station_id", block)
        .agg(F.max("at").alias("at"), F.max("weather").alias("weather"))
        .withColumn("block", F.explode(next_blocks))
    )
    events = union_all(
        [alerts.select("*", block), observations.select("*", block), replicated]
    )
    # Observations have a null alert_id, so they sort before alerts with the same timestamp.
    window = Window.partitionBy("station_id", "block").orderBy("at", "alert_id")
    forward_filled = events.withColumn("known", F.max("weather").over(window))
    age = F.unix_micros("at") - F.unix_micros("known.polled_at")
    context = F.when(age <= CONTEXT_SECONDS * MICROS_PER_SECOND, F.col("known"))
    enriched = forward_filled.filter(F.col("alert_id").isNotNull()).select(
        "alert_id",
        "station_id",
        *(context[name].alias(name) for name in ("poll_id", *_FIELDS))
    )
    cities = read_table(spark, data_dir, "stations").select("station_id", "city")
    return skew_join(
        enriched, cities, ["station_id"], "left", keys_like=hot_keys
    ).select("alert_id", "station_id", "city", "poll_id", *_FIELDS)
