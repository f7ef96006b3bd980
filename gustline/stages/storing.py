"""Consumer stages that write flagged readings to the history table and the cell store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.cells import decode_cells, to_puts
from gustline.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    decode_and_flag_messages,
)
from gustline.operators.rows import union_all
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.cell_store import CellStore
from gustline.sources.history import (
    HISTORY_COLUMNS,
    HISTORY_KEY,
    HistoryTable,
    open_history_view,
)
from gustline.sources.outbox import Outbox
from gustline.stages.decoding import flagged_readings
from gustline.streaming.consumers.history import history_consumer
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table by name through SQL, as the history consumer does."""
    return open_history_view(spark, data_dir).read().select(*HISTORY_COLUMNS)


def stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys in the history table."""
    return stored_readings(spark, data_dir).select(*HISTORY_KEY).distinct()


def unstored_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return messages whose key is not in the history table, treating the topic as one batch."""
    messages = materialize(flagged_readings(spark, data_dir, settings))
    return (
        open_history_view(spark, data_dir)
        .missing(messages)
        .select(*MESSAGE_ID_COLUMNS, *HISTORY_COLUMNS)
    )


def appended_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append every message to a new history table without a key lookup, and return the table."""
    history = HistoryTable.open(
        spark, f"{resolve_work_folder(spark, work_dir)}/history"
    )
    history.append(flagged_readings(spark, data_dir, settings))
    return history.read().select(*HISTORY_COLUMNS)


def deduplicated_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the topic into a new history table without alerting, and return the table."""
    work_path = resolve_work_folder(spark, work_dir)
    history = HistoryTable.open(spark, f"{work_path}/history")

    def write_batch(batch: MicroBatch) -> None:
        history.append_new(batch.rows, batch.run_id)

    source = subscribe(spark, data_dir, work_path, settings)
    readings = decode_and_flag_messages(source.messages(), settings)
    source.job(readings, write_batch, condense=source.without_repeats).run()
    return history.read().select(*HISTORY_COLUMNS)


def batch_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the history consumer on empty stores and count alerts and appended rows per batch."""
    work_path = resolve_work_folder(spark, work_dir)
    history = HistoryTable.open(spark, f"{work_path}/history")
    outbox = Outbox(spark, work_path)
    history_consumer(
        subscribe(spark, data_dir, work_path, settings), history, outbox
    ).run()
    written_rows = union_all([outbox.alerts.read(), history.read()])
    return written_rows.groupBy("batch_id").agg(
        F.count("alert_id").alias("alerts"), F.count("run_id").alias("appended")
    )


def wind_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded put for each message that has a wind speed and a local time."""
    return decode_cells(
        to_puts(
            flagged_readings(spark, data_dir), ["wind_mph"], keep=MESSAGE_ID_COLUMNS
        )
    )


def put_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded row key and cell value of each put."""
    puts = to_puts(
        flagged_readings(spark, data_dir), ["wind_mph"], keep=MESSAGE_ID_COLUMNS
    )
    return puts.select(
        *MESSAGE_ID_COLUMNS,
        F.hex("row_key").alias("key_hex"),
        F.hex("cell_value").alias("value_hex"),
    )


def upserted_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert all of the topic's puts into a new cell store and return the visible cells."""
    cell_store = CellStore(spark, f"{resolve_work_folder(spark, work_dir)}/cells")
    cell_store.upsert(
        to_puts(flagged_readings(spark, data_dir), ["wind_mph"], keep=ARRIVAL_ORDER)
    )
    return decode_cells(cell_store.visible())
