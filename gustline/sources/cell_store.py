"""The Parquet-backed cell store used by the key-value consumer."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import parse_date_prefix
from gustline.operators.cells import get_visible_cells
from gustline.schemas import TABLE_SCHEMAS
from gustline.sources import files
from gustline.sources.tables import table_path

_SCHEMA = f"{TABLE_SCHEMAS['wind_cells']}, broker_ts timestamp, msg_partition int, msg_offset bigint"
_DAY_COLUMN = "key_day"


@dataclass(frozen=True)
class CellStore:
    """A last-write-wins table of cells, with keys and values as UTF-8 bytes.

    Upserts are append-only and partitioned by the date in the row key. Each put is versioned by its
    message's arrival order, so retried writes and replays are idempotent.
    """

    spark: SparkSession
    path: str

    def seed(self, puts: DataFrame) -> None:
        """Initialize the store with earlier puts, ordered by ``put_seq``. No-op if it exists."""
        files.write_once(_with_day(puts), self.path, [_DAY_COLUMN])

    def upsert(self, puts: DataFrame) -> None:
        """Append puts, each with the arrival metadata of its source message."""
        _with_day(puts).write.mode("append").partitionBy(_DAY_COLUMN).parquet(self.path)

    def visible(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the latest value of each cell. If ``days`` is set, read only those partitions."""
        if days is None:
            options = {"recursiveFileLookup": "true"}
            return get_visible_cells(
                files.read_folder(self.spark, self.path, _SCHEMA, **options)
            )
        partition_names = {f"{_DAY_COLUMN}={day}" for day in days}
        # A store adopted from unpartitioned data still has those files next to its partitions.
        paths = [
            f"{self.path}/{name}"
            for name in files.list_folder(self.spark, self.path)
            if name in partition_names
            or not name.startswith((f"{_DAY_COLUMN}=", "_", "."))
        ]
        puts = _with_day(_read(self.spark, *paths))
        return get_visible_cells(puts.filter(F.col(_DAY_COLUMN).isin(list(days))))


def read_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data folder's ``wind_cells``, with arrival metadata for puts added by a consumer."""
    return _read(spark, table_path(data_dir, "wind_cells"))


def _with_day(puts: DataFrame) -> DataFrame:
    """Add the ``key_day`` partition column, parsed from the date in the row key."""
    return puts.withColumn(
        _DAY_COLUMN, parse_date_prefix(F.col("row_key").cast("string"))
    )


def _read(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)
