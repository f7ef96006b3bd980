"""Deliver alerts to their recipients and report delivery metrics."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_SECOND, truncate_to_utc_hour
from gustline.operators.quantiles import exact_percentile
from gustline.operators.rows import union_all
from gustline.schemas import TABLE_SCHEMAS
from gustline.session import materialize, resolve_work_folder
from gustline.sources import files
from gustline.sources.notifiers import (
    ACCEPTED,
    DryRunNotifier,
    Notifier,
    attempt_delivery,
)
from gustline.sources.tables import read_table

_MAIL_ATTEMPTS_SCHEMA = TABLE_SCHEMAS["mail_attempts"]


def with_attempts(alerts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``attempts``, ``acceptances``, ``refusals`` and ``accepted_at`` columns to the alerts."""
    reply_code = F.col("reply_code")
    per_alert = (
        attempts.select("attempt_id", "alert_id", "attempted_at", reply_code)
        .distinct()
        .groupBy("alert_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(reply_code == ACCEPTED).alias("acceptances"),
            F.count_if(reply_code.between(500, 599)).alias("refusals"),
            F.min(F.when(reply_code == ACCEPTED, F.col("attempted_at"))).alias(
                "accepted_at"
            ),
        )
    )
    joined = alerts.join(per_alert, "alert_id", "left")
    return joined.fillna(0, ["attempts", "acceptances", "refusals"])


def deliver_pending_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    notifier: Notifier | None = None,
) -> DataFrame:
    """Send every alert that no mail server has accepted or refused yet, continuing on failure.

    Attempts are logged in ``work_dir`` and taken into account by later runs. Returns the outcome of
    each undelivered alert: ``sent`` or ``failed`` in this run, or ``refused`` previously.
    """
    log_dir = f"{resolve_work_folder(spark, work_dir)}/delivery_log"
    attempts = union_all(
        [
            read_table(spark, data_dir, "mail_attempts"),
            files.read_folder(spark, log_dir, _MAIL_ATTEMPTS_SCHEMA),
        ]
    )
    alerts = with_attempts(read_table(spark, data_dir, "alert_outbox"), attempts)
    undelivered = materialize(
        alerts.filter(F.col("acceptances") == 0).withColumn(
            "recipient", F.trim("recipient")
        )
    )

    pending = (
        undelivered.filter(F.col("refusals") == 0)
        .select("alert_id", "recipient", "subject", "body")
        .repartition(spark.sparkContext.defaultParallelism, "alert_id")
    )
    run_dir = f"{log_dir}/run={uuid.uuid4()}"
    files.write_once(attempt_delivery(pending, notifier or DryRunNotifier()), run_dir)

    outcome = (
        F.when(F.col("refusals") > 0, "refused")
        .when(F.col("reply_code") == ACCEPTED, "sent")
        .otherwise("failed")
    )
    return undelivered.join(
        files.read_folder(spark, run_dir, _MAIL_ATTEMPTS_SCHEMA), "alert_id", "left"
    ).select(
        "alert_id",
        "recipient",
        F.col("attempts").alias("earlier_attempts"),
        outcome.alias("outcome"),
    )


def alert_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly alert counts by delivery status, with median and maximum delivery latency."""
    alerts = with_attempts(
        read_table(spark, data_dir, "alert_outbox"),
        read_table(spark, data_dir, "mail_attempts"),
    )
    attempts = F.col("attempts")
    acceptances = F.col("acceptances")
    delay = F.unix_micros("accepted_at") - F.unix_micros("raised_at")
    hour = truncate_to_utc_hour(F.col("raised_at")).alias("hour_start")
    deliveries = materialize(
        alerts.select(hour, attempts, acceptances, delay.alias("delay"))
    )
    counts = deliveries.groupBy("hour_start").agg(
        F.count("*").alias("alerts"),
        F.count_if(acceptances > 0).alias("delivered"),
        F.count_if((acceptances == 0) & (attempts > 0)).alias("failed"),
        F.count_if(attempts == 0).alias("untried"),
        F.count_if(acceptances > 1).alias("delivered_twice"),
        F.sum(attempts).alias("attempts"),
        F.max("delay").alias("longest"),
    )
    medians = exact_percentile(deliveries, ["hour_start"], "delay", 50, "median")
    return (
        counts.join(medians, "hour_start", "left")
        .withColumn("median_delay_seconds", F.col("median") / MICROS_PER_SECOND)
        .withColumn("max_delay_seconds", F.col("longest") / MICROS_PER_SECOND)
        .drop("median", "longest")
    )
