"""History consumer that quarantines invalid messages and stores each key exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import parse_local_seconds
from gustline.functions.payloads import decode_payload
from gustline.functions.wind import alert_flag, is_plausible_wind
from gustline.operators.joins import skew_join
from gustline.operators.messages import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from gustline.operators.rows import union_all, with_computed_column
from gustline.session import eagerly_cached, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.history import HISTORY_KEY, open_history
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode messages. Invalid ones keep their raw payload and get a rejection ``reason``."""
    reading = F.col("reading")
    reason = (
        F.when(reading.isNull(), "unreadable")
        .when(F.col("station_id").isNull(), "no_station")
        .when(parse_local_seconds(reading["local_time"]).isNull(), "bad_time")
        .when(is_plausible_wind(reading["wind_mph"]), None)
        .otherwise("bad_wind")
    )
    decoded = with_computed_column(
        messages, "reading", decode_payload(F.col("payload"))
    )
    validated = decoded.select(
        "station_id", *ARRIVAL_ORDER, "reading.*", reason.alias("reason"), "payload"
    )
    return validated.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def resolve_key_conflicts(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest record (``holder``) for each incoming key that has a conflict.

    A key conflicts if another valid message or an existing row shares it, which is rare.
    """
    id_columns = [*HISTORY_KEY, *MESSAGE_ID_COLUMNS]
    # Existing rows have a null arrival timestamp, so they sort before all new messages.
    candidates = union_all(
        [valid.select(*id_columns, "broker_ts"), existing.select(*id_columns)]
    )
    has_conflict = (F.count("*") > 1) & (F.count("broker_ts") > 0)
    return (
        candidates.groupBy(*HISTORY_KEY)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("holder"),
            has_conflict.alias("contested"),
        )
        .filter("contested")
        .drop("contested")
    )


def with_outcomes(valid: DataFrame, resolved_conflicts: DataFrame) -> DataFrame:
    """Classify each valid message by comparing it with the earliest record for its key.

    The ``outcome`` is ``stored`` if that record is the message itself, ``duplicate`` if it is
    another message, or ``known`` if it is an existing row without an offset. The outcome does not
    change once the message is written (``in_table``), so replays produce the same results.
    """
    earliest = F.coalesce("holder", F.struct(*ARRIVAL_ORDER))
    outcome = (
        F.when(earliest["msg_offset"].isNull(), "known")
        .when(
            earliest.dropFields("broker_ts") == F.struct(*MESSAGE_ID_COLUMNS), "stored"
        )
        .otherwise("duplicate")
    )
    outcome_columns = {"outcome": outcome, "in_table": earliest["broker_ts"].isNull()}
    return (
        skew_join(valid, resolved_conflicts, HISTORY_KEY, "left")
        .withColumns(outcome_columns)
        .drop("holder")
    )


def consume_validated_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the first valid message for each new key and quarantine invalid ones with a reason.

    Returns the outcome of every message.
    """
    work_path = resolve_work_folder(spark, work_dir)
    history = open_history(spark, data_dir, work_path, settings)
    quarantine = MessageFolder(
        spark, f"{work_path}/quarantine", "payload binary, reason string"
    )
    outcomes = MessageFolder(spark, f"{work_path}/outcomes", "outcome string")

    def write_batch(batch: MicroBatch) -> None:
        invalid = batch.rows.filter(F.col("reason").isNotNull())
        valid = batch.rows.filter(F.col("reason").isNull()).drop("reason", "payload")
        quarantine.insert_missing(invalid)
        with eagerly_cached(
            resolve_key_conflicts(valid, history.near(valid))
        ) as resolved_conflicts:
            classified = with_outcomes(valid, resolved_conflicts)
            outcomes.insert_missing(
                union_all([classified, invalid.withColumnRenamed("reason", "outcome")])
            )
            new_rows = classified.filter(
                (F.col("outcome") == "stored") & ~F.col("in_table")
            )
            is_alert = alert_flag(F.col("wind_mph"), settings.threshold_mph)
            history.append(
                new_rows.withColumns(
                    {"is_alert": is_alert, "run_id": F.lit(batch.run_id)}
                )
            )

    source = subscribe(spark, data_dir, work_path, settings)
    source.job(
        decode_and_validate(source.messages()),
        write_batch,
        condense=source.without_repeats,
    ).run()
    return outcomes.read().drop("broker_ts", "arrival_day")
