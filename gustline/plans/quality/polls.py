"""Polling health metrics and key collisions caused by daylight saving time (DST)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    DAY,
    MINUTE,
    utc_to_local_seconds,
    truncate_to_utc_hour,
)
from gustline.functions.documents import parse_current
from gustline.operators.joins import null_safe_join, skew_join
from gustline.operators.polls import POLL_COLUMNS, POLL_ORDER, stamped_readings
from gustline.operators.quantiles import exact_percentile
from gustline.operators.rows import deduplicate_rows, with_struct_fields
from gustline.session import materialize
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table

STALE_AFTER_SECONDS = 30 * MINUTE

_OUTCOMES = ("unanswered", "http_errors", "windless", "stale", "good")


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests, stale feeds and p95 latency by country and hour."""
    responses = read_table(spark, data_dir, "poll_responses")
    parsed = with_struct_fields(
        responses, parse_current(F.col("body"), "wind_mph", "last_updated_epoch")
    )
    age_seconds = F.try_subtract(F.unix_seconds("polled_at"), "last_updated_epoch")
    outcome = (
        F.when(F.col("body").isNull(), "unanswered")
        .when(~F.col("http_status").eqNullSafe(200), "http_errors")
        .when(F.col("wind_mph").isNull(), "windless")
        .when(age_seconds > STALE_AFTER_SECONDS, "stale")
        .otherwise("good")
    )
    polls = parsed.select(
        *POLL_COLUMNS, "latency_ms", outcome.alias("outcome")
    ).distinct()
    countries = read_table(spark, data_dir, "stations").select("station_id", "country")
    group_cols = ["country", "hour_start"]
    by_latency = materialize(
        skew_join(polls, countries, ["station_id"], "left", keys_like=responses)
        .groupBy(
            "country",
            truncate_to_utc_hour(F.col("polled_at")).alias("hour_start"),
            "latency_ms",
        )
        .agg(
            F.count("*").alias("polls"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
    )
    counts = by_latency.groupBy(*group_cols).agg(
        *(F.sum(n).alias(n) for n in ("polls", *_OUTCOMES))
    )
    p95_latency = exact_percentile(
        by_latency, group_cols, "latency_ms", 95, "p95_latency_ms", weight="polls"
    )
    return null_safe_join(counts, p95_latency, group_cols, "left")


def clock_change_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the local-time keys shared by two different instants at a DST fall-back transition.

    For such a key, the history table would keep ``first_mph`` and the key-value store ``last_mph``.
    """
    epoch_seconds = F.unix_seconds("polled_at")
    # Only polls within a day of a fall-back transition can collide, so filter before parsing.
    local_elapsed = utc_to_local_seconds(
        epoch_seconds + DAY, settings.zone
    ) - utc_to_local_seconds(epoch_seconds - DAY, settings.zone)
    responses = read_table(spark, data_dir, "poll_responses").filter(
        local_elapsed < 2 * DAY
    )
    sort_key = F.struct(*POLL_ORDER)
    return (
        deduplicate_rows(stamped_readings(responses, settings.zone))
        .groupBy("station_id", "local_time")
        .agg(
            F.count("*").alias("polls"),
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
            F.min_by("wind_mph", sort_key).alias("first_mph"),
            F.max_by("wind_mph", sort_key).alias("last_mph"),
        )
        .filter(F.unix_seconds("first_at") != F.unix_seconds("last_at"))
    )
