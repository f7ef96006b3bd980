"""Evaluate raised alerts against observed episodes of sustained high wind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE, utc_to_local_seconds
from gustline.operators.instants import with_local_seconds
from gustline.operators.readings import clean_readings, reading_block
from gustline.operators.rows import union_all
from gustline.operators.runs import find_wind_runs
from gustline.operators.sequences import BlockedOrder
from gustline.session import materialize
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table


def alert_skill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Score each station's alerts against its episodes of sustained high wind.

    An episode counts if it lasted at least ``min_seconds`` and overlaps the outbox's time range.
    It is detected if any of its readings raised an alert. An alert outside all episodes, such as
    for an isolated gust or a spike, is a false alarm. Alerts without a station or a valid timestamp
    are excluded.
    """
    outbox = read_table(spark, data_dir, "alert_outbox")
    raised_seconds = utc_to_local_seconds(F.unix_seconds("raised_at"), settings.zone)
    min_ts, max_ts = outbox.agg(F.min(raised_seconds), F.max(raised_seconds)).first()

    start, end = F.col("start"), F.col("end")
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    episodes = (
        find_wind_runs(readings, F.col("wind_mph") > settings.threshold_mph)
        .filter(
            F.col("state")
            & (end - start >= min_seconds)
            & (end >= min_ts)
            & (start <= max_ts)
        )
        .select("station_id", start.alias("second"), end)
    )
    alert_counts = (
        with_local_seconds(outbox)
        .dropna(subset=["station_id", "second"])
        .groupBy("station_id", "second")
        .agg(F.count("*").alias("alerts"))
    )

    # Avoid a range join by forward-filling each episode's end time to the alerts after its start.
    # Episodes have a null alert count, so they sort before alerts in the same second.
    ordering = BlockedOrder(["station_id"], ["second", "alerts"], reading_block())
    filled = ordering.with_running_max(
        materialize(union_all([episodes, alert_counts])), end, "until"
    )
    episode = F.col("episode")
    alerts = F.col("alerts")
    return (
        filled.withColumn(
            "episode", F.when(F.col("second") <= F.col("until"), F.col("until"))
        )
        .groupBy("station_id", episode)
        .agg(F.zeroifnull(F.sum(alerts)).alias("alerts"))
        .groupBy("station_id")
        .agg(
            F.count(episode).alias("episodes"),
            F.count_if(episode.isNotNull() & (alerts > 0)).alias("detected"),
            F.sum(alerts).alias("alerts"),
            F.sum(F.when(episode.isNull(), alerts).otherwise(0)).alias("false_alerts"),
        )
        .withColumn("detection_rate", F.try_divide("detected", "episodes"))
        .withColumn("false_alarm_ratio", F.try_divide("false_alerts", "alerts"))
    )
