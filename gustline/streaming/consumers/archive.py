"""Archive the topic to date-partitioned folders before broker retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.wind import alert_flag
from gustline.operators.messages import decode
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_VALUE_SCHEMA = "wind_mph double, local_time string, is_alert int, payload binary"


def archive_decoded_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode, flag and archive every message with its raw payload, partitioned by arrival date.

    Returns the decoded rows as read back from the archive.
    """
    work_path = resolve_work_folder(spark, work_dir)
    archive = MessageFolder(spark, f"{work_path}/archive", _VALUE_SCHEMA)
    source = subscribe(spark, data_dir, work_path, settings)

    def write_batch(batch: MicroBatch) -> None:
        is_alert = alert_flag(F.col("wind_mph"), settings.threshold_mph)
        archive.insert_missing(decode(batch.rows).withColumn("is_alert", is_alert))

    messages = source.messages().drop("topic", "ts_type")
    source.job(
        messages, write_batch, in_order=False, condense=source.without_repeats
    ).run()
    return archive.read().drop("broker_ts", "payload")
