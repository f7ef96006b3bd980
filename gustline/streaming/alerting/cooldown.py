"""High-wind alerts, limited to one per station per cooldown period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_SECOND, MINUTE
from gustline.functions.numbers import floor_div
from gustline.operators.cooldown import apply_cooldown
from gustline.operators.joins import skew_join
from gustline.operators.messages import ARRIVAL_ORDER, get_wind_readings
from gustline.operators.rows import last_per_key, union_all
from gustline.session import cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_COOLDOWN_SCHEMA = "station_id bigint, ready bigint, muted bigint"
_CELL_MICROS = MICROS_PER_SECOND // 10


def build_cooldown_periods(
    high_readings: DataFrame, state: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Bucket high-wind readings into cooldown-length periods, each with at most one alert.

    For each station, returns one row for its previous state and one per period with high readings.
    ``alert`` is the triggering message, or null, and ``muted_before`` counts the readings
    suppressed before it. ``ready`` is the cooldown's end time, and ``muted`` counts the readings
    that cooldown has suppressed by the end of the period.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    arrival = F.col("at")
    period = floor_div(F.col("at"), cooldown_micros).alias("period")
    timestamped = high_readings.withColumn("at", F.unix_micros("broker_ts"))
    eligible = skew_join(timestamped, state, ["station_id"], "left").filter(
        arrival >= F.coalesce("ready", arrival)
    )
    throttled = apply_cooldown(eligible, cooldown_micros, _CELL_MICROS)
    alert_times = throttled.select("station_id", period, arrival.alias("alert_at"))

    periods = (
        skew_join(
            timestamped.select("*", period),
            alert_times,
            ["station_id", "period"],
            "left",
        )
        .groupBy("station_id", "period")
        .agg(
            F.min(
                F.when(
                    arrival == F.col("alert_at"), F.struct(*ARRIVAL_ORDER, "wind_mph")
                )
            ).alias("alert"),
            F.count_if(arrival < F.col("alert_at")).alias("ahead_of_alert"),
            F.count("*").alias("readings"),
            (F.max("alert_at") + cooldown_micros).alias("ready"),
        )
    )
    running_window = Window.partitionBy("station_id").orderBy("period")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    # Number the readings, starting with those already suppressed. The gap between consecutive
    # alert positions gives the suppressed count.
    alert_position = F.col("seen") - F.col("readings") + F.col("ahead_of_alert") + 1
    numbered = (
        union_all([periods, state.withColumnRenamed("muted", "readings")])
        .withColumn("seen", F.sum("readings").over(running_window))
        .withColumn("place", F.when(F.col("alert").isNotNull(), alert_position))
    )
    return numbered.withColumns(
        {
            "muted_before": F.col("place")
            - F.coalesce(F.max("place").over(preceding_window), F.lit(0))
            - 1,
            "muted": F.col("seen")
            - F.coalesce(F.max("place").over(running_window), F.lit(0)),
            "ready": F.max("ready").over(running_window),
        }
    ).select("station_id", "seen", "alert", "muted_before", "ready", "muted")


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cooldown_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Alert on a station's first high-wind reading, then suppress its alerts during a cooldown.

    Suppressed readings do not extend the cooldown, and low-wind readings do not end it. Returns
    the outbox, where each alert includes the number of readings suppressed before it.
    """
    work_path = resolve_work_folder(spark, work_dir)
    outbox = MessageFolder(
        spark, f"{work_path}/outbox", "wind_mph double, muted_before bigint"
    )
    source = subscribe(spark, data_dir, work_path, settings)
    cooldown_state = source.state("pauses", _COOLDOWN_SCHEMA)

    def write_alerts(batch: MicroBatch) -> None:
        previous_state = cooldown_state.read(before=batch.number)
        with cached(
            build_cooldown_periods(batch.rows, previous_state, cooldown_seconds)
        ) as periods:
            alerts = periods.filter(F.col("alert").isNotNull())
            outbox.insert_missing(
                alerts.select("station_id", "alert.*", "muted_before")
            )
            cooldown_state.publish(
                last_per_key(periods, ["station_id"], ["seen"]), batch.number
            )

    readings = get_wind_readings(source.messages()).drop("local_time")
    high_readings = readings.filter(F.col("wind_mph") > settings.threshold_mph)
    source.job(
        high_readings, write_alerts, condense=source.without_repeats, skip_handled=True
    ).run()
    return outbox.read().drop("arrival_day")
