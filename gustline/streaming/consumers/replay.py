"""Replay the topic by restarting the history consumer without a checkpoint."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.wind import is_high_wind
from gustline.operators.joins import null_safe_join
from gustline.operators.messages import RECENCY_ORDER, decode_and_flag_messages
from gustline.schemas import TABLE_SCHEMAS
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.folders import DatePartitionedFolder
from gustline.sources.history import HISTORY_KEY, open_history, with_key_day
from gustline.sources.outbox import alerts_for
from gustline.sources.tables import read_table
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_OUTBOX_SCHEMA = f"{TABLE_SCHEMAS['alert_outbox']}, key_day date"
_REPORT_SCHEMA = """station_id bigint, messages bigint, appended bigint,
    local_time string, wind_mph double, alert string"""


def replay_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the whole topic as one batch, appending new readings without duplicating alerts.

    Every call starts from a fresh checkpoint, using copies of the history table and outbox in
    ``work_dir``. Returns, per station, the message count, appended row count, latest reading and
    its alert status: ``new``, ``known`` (already in the outbox) or ``none`` (no alert required).
    """
    work_path = resolve_work_folder(spark, work_dir)
    replay_settings = replace(
        settings, group=f"replay-{uuid.uuid4().hex}", live=False, batch_limit=None
    )
    source = subscribe(spark, data_dir, work_path, replay_settings)
    report_path = f"{source.folder}/report"
    history = open_history(spark, data_dir, work_path, settings)
    outbox = DatePartitionedFolder(
        spark,
        f"{work_path}/outbox",
        _OUTBOX_SCHEMA,
        HISTORY_KEY,
        "key_day",
        "local_time",
    )
    outbox.seed(with_key_day(read_table(spark, data_dir, "alert_outbox")))

    def replay_batch(batch: MicroBatch) -> None:
        history.append_new(batch.rows.withColumn("batch_id", F.lit(0)), batch.run_id)
        appended = history.read().filter(F.col("run_id") == batch.run_id)
        with cached(with_key_day(_get_latest_per_station(batch.rows))) as latest:
            existing_alerts = outbox.matching(latest, HISTORY_KEY)
            files.write_once(
                _build_report(latest, appended, existing_alerts, settings), report_path
            )
            outbox.insert_missing(with_key_day(alerts_for(latest, settings)))

    readings = decode_and_flag_messages(source.messages(), settings)
    source.job(readings, replay_batch, condense=source.without_repeats).run()
    return files.read_folder(spark, report_path, _REPORT_SCHEMA)


def _get_latest_per_station(readings: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("local_time", "wind_mph", "batch_id"), F.struct(*RECENCY_ORDER)
    )
    return (
        readings.groupBy("station_id")
        .agg(F.count("*").alias("messages"), latest.alias("newest"))
        .select("station_id", "messages", "newest.*")
    )


def _build_report(
    latest: DataFrame,
    appended: DataFrame,
    existing_alerts: DataFrame,
    settings: Settings,
) -> DataFrame:
    appended_counts = appended.groupBy("station_id").agg(F.count("*").alias("appended"))
    existing_keys = existing_alerts.select(
        *HISTORY_KEY, F.lit(True).alias("known")
    ).distinct()
    alert_status = (
        F.when(~is_high_wind(F.col("wind_mph"), settings.threshold_mph), "none")
        .when(F.col("known"), "known")
        .otherwise("new")
    )
    with_counts = null_safe_join(
        latest, appended_counts, ["station_id"], "left"
    ).fillna({"appended": 0})
    return null_safe_join(with_counts, existing_keys, HISTORY_KEY, "left").select(
        "station_id",
        "messages",
        "appended",
        "local_time",
        "wind_mph",
        alert_status.alias("alert"),
    )
