"""Write cells to an external key-value store through a pluggable writer."""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from typing import Protocol
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import register_pickle_by_value
from gustline.sources import files

register_pickle_by_value(__name__)

_CELL_KEY = ("store_key", "cell_family", "qualifier")
_SIGN_BIT = -(2**63)


class CellWriter(Protocol):
    """A connection to a key-value store. Puts must be idempotent."""

    def put(self, cells: pa.RecordBatch) -> None:
        """Write rows of ``store_key``, ``cell_family``, ``qualifier`` and ``cell_value``.

        ``version`` sorts bytewise in message arrival order, nulls first. A put must not overwrite
        a higher version, or a lagging partition or a replay would restore stale values.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current cells in the four put columns. The result is usable after closing."""

    def close(self) -> None:
        """Release the connection."""


# Opens a connection. It is called within tasks, so it must be picklable.
WriterFactory = Callable[[], CellWriter]


def with_store_key(cells: DataFrame) -> DataFrame:
    """Add the composite ``store_key`` as ``station_id|row_key``, leaving a null station empty."""
    prefix = F.concat_ws("", F.col("station_id").cast("string"), F.lit("|")).cast(
        "binary"
    )
    return cells.withColumn("store_key", F.concat(prefix, "row_key"))


def _encode_version(cells: DataFrame) -> Column:
    """Encode message arrival order as sortable bytes, or null for cells with no source message."""
    if "broker_ts" not in cells.columns:
        return F.lit(None).cast("binary")
    parts = (
        F.unix_micros("broker_ts"),
        F.col("msg_partition").cast("bigint"),
        F.col("msg_offset"),
    )
    hex_parts = (F.lpad(F.hex(part.bitwiseXOR(_SIGN_BIT)), 16, "0") for part in parts)
    return F.unhex(F.concat(*hex_parts))


def write_cells(cells: DataFrame, writer_factory: WriterFactory) -> int:
    """Write all cells and return the count. Each task opens and closes its own connection."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count = 0
        with closing(writer_factory()) as writer:
            for batch in batches:
                writer.put(batch)
                row_count += batch.num_rows
        yield pa.record_batch({"sent": [row_count]})

    puts = with_store_key(cells).select(
        *_CELL_KEY, "cell_value", _encode_version(cells).alias("version")
    )
    return (
        puts.mapInArrow(write_partition, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )


def read_stored_cells(spark: SparkSession, writer_factory: WriterFactory) -> DataFrame:
    """Read a store's current cells through its writer."""
    with closing(writer_factory()) as writer:
        return writer.read(spark)


class FolderWriter:
    """Emulates an external store by writing timestamped puts to Parquet files in a shared folder.

    Args:
        uri: The folder's URI.
        table: The subfolder name, for a store with multiple tables.
    """

    def __init__(self, uri: str, table: str | None = None) -> None:
        self._address = f"{uri.rstrip('/')}/{quote(table)}" if table else uri
        self._system, self._folder = FileSystem.from_uri(self._address)
        self._system.create_dir(self._folder)

    def put(self, cells: pa.RecordBatch) -> None:
        timestamped = cells.append_column(
            "put_at", pa.repeat(time.time_ns(), cells.num_rows)
        )
        filename = f"{uuid.uuid4().hex}.parquet"
        # Readers skip names that start with an underscore, so they never see a partial file.
        temp_path = f"{self._folder}/_{filename}"
        pq.write_table(pa.table(timestamped), temp_path, filesystem=self._system)
        self._system.move(temp_path, f"{self._folder}/{filename}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_folder_store(spark, unquote(self._address))

    def close(self) -> None:
        """Do nothing, as no resources are held between puts."""


def create_folder_writer_factory(spark: SparkSession, work_path: str) -> WriterFactory:
    """Create the default writer factory, which targets ``store`` in the job's work folder."""
    return partial(FolderWriter, files.to_qualified_uri(spark, work_path), "store")


def read_folder_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each cell's latest value from a ``FolderWriter`` store, by version then write time."""
    schema = """store_key binary, cell_family string, qualifier string,
        cell_value binary, version binary, put_at bigint"""
    latest_value = F.max_by("cell_value", F.struct("version", "put_at")).alias(
        "cell_value"
    )
    return (
        spark.read.schema(schema).parquet(folder).groupBy(*_CELL_KEY).agg(latest_value)
    )
