"""Trace each poll through the pipeline to find where alerts are lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time
from gustline.functions.wind import is_high_wind
from gustline.operators.cells import COLUMN_FAMILY
from gustline.operators.joins import skew_join
from gustline.operators.messages import decode
from gustline.operators.polls import stamped_readings
from gustline.operators.rows import deduplicate_rows, union_all
from gustline.settings import DEFAULTS, Settings
from gustline.sources.history import HISTORY_KEY
from gustline.sources.notifiers import ACCEPTED
from gustline.sources.tables import read_table

_FLAGS = ("on_topic", "in_history", "in_cells", "alerted", "mailed")


def trace_polls_to_mail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace every successful poll to the mail log and report where high-wind alerts were lost.

    Five flags indicate whether the poll's key (station and local time string) is present on the
    topic, in the history, in a wind cell, in an alert, and in an alert accepted by a mail server.
    Wind speeds are not compared. For high wind that was never mailed, ``lost_at`` is the stage
    that should have handled it next: ``producer``, ``consumer`` or ``mail``.
    """
    responses = read_table(spark, data_dir, "poll_responses")
    local_time = format_local_time(F.col("polled_at"), settings.zone).alias(
        "local_time"
    )
    poll_keys = responses.select("station_id", local_time)
    min_time, max_time = poll_keys.agg(F.min("local_time"), F.max("local_time")).first()

    polls = deduplicate_rows(
        stamped_readings(responses, settings.zone).drop("polled_at")
    )
    flags = _get_presence_flags(spark, data_dir, min_time or "", max_time or "")
    traced = skew_join(polls, flags, HISTORY_KEY, "left", keys_like=poll_keys).fillna(
        False, _FLAGS
    )
    is_lost = is_high_wind(F.col("wind_mph"), settings.threshold_mph) & ~F.col("mailed")
    stage = (
        F.when(traced.alerted, "mail")
        .when(traced.on_topic, "consumer")
        .otherwise("producer")
    )
    return traced.select(
        "poll_id",
        *HISTORY_KEY,
        "wind_mph",
        *_FLAGS,
        F.when(is_lost, stage).alias("lost_at")
    )


def _get_presence_flags(
    spark: SparkSession, data_dir: str, min_time: str, max_time: str
) -> DataFrame:
    """Return presence flags (true or null) per station and local time string in the given range.

    The stores hold much older data than the polls, so the range filter is applied in their scans.
    """

    def flag_present(df: DataFrame, flag: str, *extra_cols: str) -> DataFrame:
        in_range = df.filter(F.col("local_time").between(min_time, max_time))
        return in_range.select(*HISTORY_KEY, *extra_cols, F.lit(True).alias(flag))

    wind_puts = (
        read_table(spark, data_dir, "wind_cells")
        .filter(
            (F.col("cell_family") == COLUMN_FAMILY) & (F.col("qualifier") == "wind_mph")
        )
        .filter(F.col("row_key").between(min_time.encode(), max_time.encode()))
        .withColumn("local_time", F.col("row_key").cast("string"))
    )
    accepted = (
        read_table(spark, data_dir, "mail_attempts")
        .filter(F.col("reply_code") == ACCEPTED)
        .select("alert_id", F.lit(True).alias("mailed"))
        .distinct()
    )
    alerts = flag_present(
        read_table(spark, data_dir, "alert_outbox"), "alerted", "alert_id"
    )
    sources = [
        flag_present(decode(read_table(spark, data_dir, "wind_messages")), "on_topic"),
        flag_present(read_table(spark, data_dir, "wind_history"), "in_history"),
        flag_present(wind_puts, "in_cells"),
        alerts.join(accepted, "alert_id", "left").drop("alert_id"),
    ]
    flag_aggs = (F.bool_or(flag).alias(flag) for flag in _FLAGS)
    return union_all(sources).groupBy(*HISTORY_KEY).agg(*flag_aggs)
