"""Route late and future-dated readings away from live alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE
from gustline.operators.instants import with_age
from gustline.operators.messages import decode
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_VALUE_SCHEMA = "local_time string, delay_seconds bigint, reason string, payload binary"


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    max_late_seconds: int = 10 * MINUTE,
    max_early_seconds: int = MINUTE,
) -> DataFrame:
    """Route each message to the ``timely``, ``diverted`` or ``undated`` folder.

    Returns the diverted messages with their reason: ``late``, ``future``, or ``skipped`` for a
    nonexistent local time, such as one in a daylight saving gap.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    source = subscribe(spark, data_dir, work_folder, settings)
    sinks = {
        name: MessageFolder(spark, f"{work_folder}/{name}", _VALUE_SCHEMA)
        for name in ("timely", "diverted", "undated")
    }
    delay = F.col("delay_seconds")
    is_undated = F.col("second").isNull()
    reason = (
        F.when(is_undated, None)
        .when(delay.isNull(), "skipped")
        .when(delay > max_late_seconds, "late")
        .when(delay < -max_early_seconds, "future")
    )
    route = (
        F.when(is_undated, "undated")
        .when(reason.isNull(), "timely")
        .otherwise("diverted")
    )

    def classify_messages(messages: DataFrame) -> DataFrame:
        decoded = decode(source.without_repeats(messages))
        with_delay = with_age(decoded, "broker_ts", settings.zone, "delay_seconds")
        return with_delay.withColumns({"reason": reason, "lane": route}).drop(
            "wind_mph", "second"
        )

    def route_batch(batch: MicroBatch) -> None:
        for name, sink in sinks.items():
            sink.insert_missing(batch.rows.filter(F.col("lane") == name))

    messages = source.messages().drop("topic", "ts_type")
    source.job(messages, route_batch, in_order=False, condense=classify_messages).run()
    return sinks["diverted"].read().drop("broker_ts", "arrival_day", "payload")
