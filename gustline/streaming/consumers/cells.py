"""Cell store consumer: alert on each batch, then upsert one wind cell per station and time."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.cells import decode_cells, get_latest_puts, to_puts, decode_utf8
from gustline.operators.messages import ARRIVAL_ORDER
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.cell_store import CellStore, read_puts
from gustline.sources.external_store import (
    WriterFactory,
    create_folder_writer_factory,
    write_cells,
    read_stored_cells,
)
from gustline.sources.notifiers import Notifier
from gustline.sources.outbox import Outbox
from gustline.streaming.alerting.newest import alerting_consumer
from gustline.streaming.jobs import MicroBatch, StreamJob
from gustline.streaming.subscription import Subscription, subscribe


def _wind_puts(batch: MicroBatch) -> AbstractContextManager[DataFrame]:
    return nullcontext(to_puts(batch.rows, ["wind_mph"], keep=ARRIVAL_ORDER))


def create_cells_consumer(
    source: Subscription,
    cell_store: CellStore,
    outbox: Outbox,
    mirror: WriterFactory | None = None,
) -> StreamJob:
    """Create a consumer that upserts into a cell store and an optional external mirror."""

    def write_puts(puts: DataFrame) -> None:
        cell_store.upsert(puts)
        if mirror:
            write_cells(get_latest_puts(puts, ARRIVAL_ORDER), mirror)

    return alerting_consumer(source, outbox, _wind_puts, write_puts)


def consume_to_cells(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notifier: Notifier | None = None,
    mirror: WriterFactory | None = None,
) -> DataFrame:
    """Consume the topic into the cell store, using last-write-wins by arrival order.

    Writes to ``settings.cell_table`` if set, otherwise to a copy of the store in ``data_dir``.
    Returns the visible cells decoded as strings.
    """
    work_path = resolve_work_folder(spark, work_dir)
    cell_store = CellStore(spark, settings.cell_table or f"{work_path}/cells")
    if not settings.cell_table:
        cell_store.seed(read_puts(spark, data_dir))
    source = subscribe(spark, data_dir, work_path, settings)
    create_cells_consumer(
        source, cell_store, Outbox(spark, work_path, notifier), mirror
    ).run()
    return decode_cells(cell_store.visible())


def consume_to_external_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notifier: Notifier | None = None,
    mirror: WriterFactory | None = None,
) -> DataFrame:
    """Alert on each batch, then write its readings only to an external key-value store.

    Writes to ``mirror`` if provided, otherwise to a folder in the work directory. Puts are
    versioned by message arrival, so the latest message wins regardless of write order. A failed
    put stops the stream before progress is checkpointed. Returns the cells read back from the
    store, decoded as strings.
    """
    work_path = resolve_work_folder(spark, work_dir)
    writer_factory = mirror or create_folder_writer_factory(spark, work_path)

    def write_puts(puts: DataFrame) -> None:
        write_cells(get_latest_puts(puts, ARRIVAL_ORDER), writer_factory)

    source = subscribe(spark, data_dir, work_path, settings)
    alerting_consumer(
        source, Outbox(spark, work_path, notifier), _wind_puts, write_puts
    ).run()
    cells = read_stored_cells(spark, writer_factory)
    return cells.withColumns(
        {name: decode_utf8(cells[name]) for name in ("store_key", "cell_value")}
    )
