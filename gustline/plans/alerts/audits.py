"""Alert rule audits: missed alerts, duplicate alerts and threshold backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE, seconds_to_date
from gustline.functions.wind import is_high_wind
from gustline.operators.instants import with_age
from gustline.operators.joins import skew_join
from gustline.operators.messages import (
    RECENCY_ORDER,
    STATION_BATCH_KEY,
    decode_and_flag_messages,
)
from gustline.operators.readings import clean_readings, with_previous_reading
from gustline.operators.rows import deduplicate_rows
from gustline.settings import DEFAULTS, Settings
from gustline.sources.history import HISTORY_KEY
from gustline.sources.tables import read_table
from gustline.sources.topics import read_messages

STALE_AFTER_SECONDS = 10 * MINUTE


def missed_high_wind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find high wind that raises no alert because only a batch's latest reading is checked."""
    messages = decode_and_flag_messages(
        read_messages(spark, data_dir, settings), settings
    )
    high_wind = F.when(
        is_high_wind(F.col("wind_mph"), settings.threshold_mph), F.col("wind_mph")
    )
    reading = F.struct(
        F.col("wind_mph").alias("newest_mph"), F.col("local_time").alias("newest_time")
    )
    return (
        deduplicate_rows(messages)
        .groupBy(*STATION_BATCH_KEY)
        .agg(
            F.count(high_wind).alias("missed"),
            F.max(high_wind).alias("peak_mph"),
            F.max_by(reading, F.struct(*RECENCY_ORDER)).alias("newest"),
        )
        .select(*STATION_BATCH_KEY, "missed", "peak_mph", "newest.*")
        .filter(
            (F.col("missed") > 0)
            & ~is_high_wind(F.col("newest_mph"), settings.threshold_mph)
        )
    )


def audit_past_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each alert duplicates an earlier one, and the age of its reading."""
    alerts = read_table(spark, data_dir, "alert_outbox").select(
        "alert_id", *HISTORY_KEY, "raised_at"
    )
    duplicates = (
        alerts.filter(F.col("local_time").isNotNull())
        .groupBy(*HISTORY_KEY)
        .agg(
            F.min_by("alert_id", F.struct("raised_at", "alert_id")).alias(
                "first_alert_id"
            ),
            F.count("*").alias("alerts"),
        )
        .filter(F.col("alerts") > 1)
    )
    first_id = F.coalesce("first_alert_id", "alert_id")
    age = F.col("age_seconds")
    verdict = (
        F.when(first_id != F.col("alert_id"), "repeat")
        .when(age.isNull(), "undated")
        .when(age < 0, "future")
        .when(age > STALE_AFTER_SECONDS, "stale")
        .otherwise("timely")
    )
    joined = skew_join(alerts, duplicates, HISTORY_KEY, "left")
    return with_age(joined, "raised_at", settings.zone, "age_seconds").select(
        "alert_id",
        "station_id",
        first_id.alias("first_alert_id"),
        age,
        verdict.alias("verdict"),
    )


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds_mph: Sequence[float] = (8.0, 10.0, 12.0, 15.0, 20.0, 25.0, 30.0),
) -> DataFrame:
    """Count the high-wind readings, onsets, station-days and stations for each threshold.

    All thresholds are evaluated in a single pass over the readings.
    """
    thresholds = sorted({float(threshold) for threshold in thresholds_mph})
    wind = F.col("wind_mph")
    prev_wind = F.coalesce("previous.wind_mph", F.lit(float("-inf")))
    daily_aggs = []
    station_aggs = []
    overall_aggs = []
    for index, threshold in enumerate(thresholds):
        high_col, onsets_col, days_col = (
            f"{name}_{index}" for name in ("high", "onsets", "days")
        )
        daily_aggs += [
            F.count_if(wind > threshold).alias(high_col),
            F.count_if((wind > threshold) & (prev_wind <= threshold)).alias(onsets_col),
        ]
        station_aggs += [
            F.sum(high_col).alias(high_col),
            F.sum(onsets_col).alias(onsets_col),
            F.count_if(F.col(high_col) > 0).alias(days_col),
        ]
        overall_aggs.append(
            F.struct(
                F.lit(threshold).alias("threshold_mph"),
                F.zeroifnull(F.sum(high_col)).alias("high_readings"),
                F.zeroifnull(F.sum(onsets_col)).alias("onsets"),
                F.zeroifnull(F.sum(days_col)).alias("station_days"),
                F.count_if(F.col(high_col) > 0).alias("station_count"),
                (F.sum(high_col) / F.sum("readings")).alias("high_share"),
            )
        )
    return (
        with_previous_reading(
            clean_readings(read_table(spark, data_dir, "wind_history"))
        )
        .groupBy("station_id", seconds_to_date(F.col("second")))
        .agg(F.count("*").alias("readings"), *daily_aggs)
        .groupBy("station_id")
        .agg(F.sum("readings").alias("readings"), *station_aggs)
        .agg(F.array(*overall_aggs).alias("rows"))
        .select(F.inline("rows"))
    )
