"""Consumer stages that turn flagged readings into alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.wind import is_high_wind
from gustline.operators.messages import STATION_BATCH_KEY, get_latest_per_station_batch
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.outbox import Outbox, alerts_for
from gustline.stages.decoding import flagged_readings


def newest_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest reading per station and batch. Only these can trigger an alert."""
    latest_df = get_latest_per_station_batch(
        flagged_readings(spark, data_dir, settings)
    )
    return latest_df.select(*STATION_BATCH_KEY, "wind_mph", "local_time")


def alerting_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the latest readings by the high-wind threshold."""
    latest_df = newest_readings(spark, data_dir, settings)
    return latest_df.filter(is_high_wind(F.col("wind_mph"), settings.threshold_mph))


def posted_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Post alerts to the outbox and return them with the notifier's reply codes."""
    outbox = Outbox(spark, resolve_work_folder(spark, work_dir))
    outbox.post(alerts_for(newest_readings(spark, data_dir, settings), settings))
    replies_df = outbox.attempts.read().select("alert_id", "reply_code")
    sent_df = outbox.alerts.read().join(replies_df, "alert_id")
    return sent_df.select(
        *STATION_BATCH_KEY, "recipient", "subject", "body", "reply_code"
    )
