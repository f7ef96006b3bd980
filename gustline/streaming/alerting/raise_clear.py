"""Emit a raise notice when high wind starts and a clear notice when it ends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_to_timestamp_ntz
from gustline.operators.joins import HotKeys, skew_join
from gustline.operators.messages import ARRIVAL_ORDER, get_timed_readings
from gustline.operators.sequences import BlockedOrder
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_NOTICE_SCHEMA = (
    "notice_no bigint, notice string, reading_time timestamp_ntz, wind_mph double"
)


def find_state_transitions(
    readings: DataFrame, sent_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return readings that change their station's state, with the prior notice count in ``sent``.

    A reading beyond either threshold determines the state regardless of the previous state, so no
    state machine is needed: a transition occurs when its state differs from the preceding one.
    """
    with_counts = skew_join(
        readings, sent_counts, ["station_id"], "left", hot_keys
    ).fillna({"sent": 0})
    arrival_order = BlockedOrder.by_instant(["station_id"], ARRIVAL_ORDER, hot_keys)
    lagged = arrival_order.with_previous(with_counts, F.col("windy"), "was_windy")
    return lagged.filter(
        F.coalesce("was_windy", F.col("sent") % 2 == 1) != F.col("windy")
    )


def stream_alert_raise_clear(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clear_below_mph: float = 6.0,
) -> DataFrame:
    """Raise a notice when wind exceeds the threshold, and clear it below ``clear_below_mph``.

    The gap between the two thresholds (hysteresis) prevents flapping. Returns the outbox.
    """
    if clear_below_mph > settings.threshold_mph:
        raise ValueError(
            "The level that clears a notice must not be above the threshold"
        )
    work_path = resolve_work_folder(spark, work_dir)
    outbox = MessageFolder(spark, f"{work_path}/outbox", _NOTICE_SCHEMA)
    source = subscribe(spark, data_dir, work_path, settings)
    count_state = source.state("notices_sent", "station_id bigint, sent bigint")

    def write_notices(batch: MicroBatch) -> None:
        sent_counts = count_state.read(before=batch.number)
        hot_keys = HotKeys.of(batch.rows, ["station_id"])
        arrival_order = BlockedOrder.by_instant(["station_id"], ARRIVAL_ORDER, hot_keys)
        with cached(
            find_state_transitions(batch.rows, sent_counts, hot_keys)
        ) as transitions:
            outbox.insert_missing(
                arrival_order.with_row_number(transitions, "place").withColumns(
                    {
                        "notice_no": F.col("sent") + F.col("place"),
                        "notice": F.when(F.col("windy"), "raise").otherwise("clear"),
                        "reading_time": seconds_to_timestamp_ntz(F.col("second")),
                    }
                )
            )
            combined_counts = transitions.select(
                "station_id", F.lit(1).alias("sent")
            ).unionByName(sent_counts)
            totals = combined_counts.groupBy("station_id").agg(
                F.sum("sent").alias("sent")
            )
            count_state.publish(totals, batch.number)

    wind = F.col("wind_mph")
    readings = get_timed_readings(source.messages()).withColumn(
        "windy", wind > settings.threshold_mph
    )
    outside_deadband = readings.filter(F.col("windy") | (wind < clear_below_mph))
    source.job(
        outside_deadband,
        write_notices,
        condense=source.without_repeats,
        skip_handled=True,
    ).run()
    return outbox.read().select(
        "station_id", "notice_no", "notice", "broker_ts", "reading_time", "wind_mph"
    )
