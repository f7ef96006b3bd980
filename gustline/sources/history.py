"""Wind history: a catalog table of readings, deduplicated by keeping each key's first batch."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import parse_date_prefix
from gustline.operators.joins import fits_broadcast, null_safe_join, skew_join
from gustline.operators.messages import MESSAGE_ID_COLUMNS
from gustline.operators.rows import repartition_large_scan, create_empty_df, union_all
from gustline.schemas import TABLE_SCHEMAS
from gustline.session import eagerly_cached
from gustline.settings import Settings
from gustline.sources import files
from gustline.sources.lookups import Extent, prefilter_by_keys
from gustline.sources.tables import read_table, table_path

HISTORY_KEY = ("station_id", "local_time")
HISTORY_COLUMNS = ("station_id", "wind_mph", "local_time", "is_alert")

_SCHEMA = f"""{TABLE_SCHEMAS["wind_history"]},
    run_id string, batch_id bigint, msg_partition int, msg_offset bigint, key_day date"""
_INITIAL_BATCH_ID = -(2**63)


@dataclass(frozen=True)
class HistoryTable:
    """A single-writer catalog table containing the history columns in any order.

    A table created by ``open`` is partitioned by the date in ``local_time``, so lookups scan only
    the partitions a batch touches. It also records each row's lineage (run, batch and message),
    which makes writes idempotent when retried after a failure.

    An existing table needs only the base columns, and may name the time column ``localtime`` as
    messages do. ``station_id`` is optional for a single time series. Retrying a write to such a
    table duplicates rows with a null time.
    """

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        seed_df: DataFrame | None = None,
    ) -> "HistoryTable":
        """Open the named table, creating it at ``path`` from ``seed_df`` if it does not exist."""
        name = name or _table_name_for_path(path)
        if not spark.catalog.tableExists(name):
            if seed_df is not None:
                files.write_once(_with_missing_columns(seed_df), path, ["key_day"])
            files.make_folder(spark, path)
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({_SCHEMA}) USING parquet"
                f" PARTITIONED BY (key_day) LOCATION '{location}'",
                args={"name": name},
            )
            spark.catalog.recoverPartitions(name)
        return cls(spark, name)

    def read(self) -> DataFrame:
        """Read all current rows, with lineage columns populated where available."""
        # Micro-batches write through a separate session, so this one's file listing may be stale.
        self.spark.catalog.refreshTable(self.name)
        stored_df = self.spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", args={"name": self.name}
        )
        return _with_missing_columns(
            stored_df.withColumnRenamed("localtime", "local_time")
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows whose keys appear in ``df``."""
        extent = Extent.of(with_key_day(df), "key_day", "local_time")
        return prefilter_by_keys(
            self.read().filter(extent.holds("key_day", "local_time")), df, HISTORY_KEY
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, including all rows with a null time."""
        existing_keys_df = (
            self.near(df).select(*HISTORY_KEY).dropna(subset="local_time").distinct()
        )
        return skew_join(df, existing_keys_df, HISTORY_KEY, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows in the table's column order, since ``insertInto`` resolves by position."""
        full_df = _with_missing_columns(df).withColumn("localtime", F.col("local_time"))
        full_df.select(*self.spark.table(self.name).columns).write.insertInto(self.name)

    def append_new(self, flagged_df: DataFrame, run_id: str) -> None:
        """Append the messages selected by ``new_rows``."""
        with self.new_rows(flagged_df, run_id) as new_df:
            self.append(new_df)

    @contextmanager
    def new_rows(
        self, flagged_df: DataFrame, run_id: str, exclude_written: bool = True
    ) -> Iterator[DataFrame]:
        """Yield the rows to insert: messages whose key first appeared in their own batch.

        The input may span multiple batches. If none of these messages can have been written
        already, set ``exclude_written`` to False to scan the table once instead of twice.
        """
        stored_df = self.near(flagged_df)
        with eagerly_cached(
            find_conflicting_keys(flagged_df, stored_df, run_id)
        ) as conflicts_df:
            joined_df = skew_join(flagged_df, conflicts_df, HISTORY_KEY, "left")
            new_df = joined_df.filter(
                F.coalesce("owner", "batch_id") == F.col("batch_id")
            )
            if exclude_written:
                written_ids_df = stored_df.filter(F.col("run_id") == run_id).select(
                    *MESSAGE_ID_COLUMNS
                )
                new_df = null_safe_join(
                    new_df, written_ids_df, MESSAGE_ID_COLUMNS, "left_anti"
                )
            yield new_df.withColumn("run_id", F.lit(run_id))


def open_history(
    spark: SparkSession, data_dir: str, work_dir: str, settings: Settings
) -> HistoryTable:
    """Open the configured history table, defaulting to the job's own copy of ``wind_history``."""
    seed_df = (
        None if settings.history_table else read_table(spark, data_dir, "wind_history")
    )
    return HistoryTable.open(
        spark, f"{work_dir}/history", settings.history_table, seed_df
    )


def open_history_view(spark: SparkSession, data_dir: str) -> HistoryTable:
    """Open the data folder's ``wind_history`` as a temporary view for reading."""
    name = _table_name_for_path(table_path(data_dir, "wind_history"))
    read_table(spark, data_dir, "wind_history").createOrReplaceTempView(name)
    return HistoryTable(spark, name)


def find_conflicting_keys(
    flagged_df: DataFrame, stored_df: DataFrame, run_id: str
) -> DataFrame:
    """Return the keys that occur in multiple batches (usually few), each with its ``owner`` batch.

    The owner is the first batch containing the key, and all of its rows for that key are stored.
    Rows from other runs take precedence over every batch. Rows with a null time never conflict.
    """
    is_current_run = F.col("run_id") == run_id
    stored_batch_id = (
        F.when(is_current_run, F.col("batch_id"))
        .otherwise(_INITIAL_BATCH_ID)
        .alias("stored_in")
    )
    existing_keys_df = stored_df.select(*HISTORY_KEY, stored_batch_id)
    # The stored rows are prefiltered by key only if the batch is small enough to broadcast.
    if not fits_broadcast(flagged_df.select(*HISTORY_KEY)):
        existing_keys_df = repartition_large_scan(existing_keys_df, HISTORY_KEY)
    return (
        union_all([flagged_df.select(*HISTORY_KEY, "batch_id"), existing_keys_df])
        .filter(F.col("local_time").isNotNull())
        .groupBy(*HISTORY_KEY)
        .agg(
            F.coalesce(F.min("stored_in"), F.min("batch_id")).alias("owner"),
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
        )
        .filter((F.col("owner") != F.col("first")) | (F.col("owner") != F.col("last")))
        .select(*HISTORY_KEY, "owner")
    )


def with_key_day(df: DataFrame) -> DataFrame:
    """Add ``key_day``, the date partition column for tables keyed by ``local_time``."""
    if "key_day" in df.columns:
        return df
    return df.withColumn("key_day", parse_date_prefix(F.col("local_time")))


def _table_name_for_path(path: str) -> str:
    return f"wind_history_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def _with_missing_columns(df: DataFrame) -> DataFrame:
    return union_all([create_empty_df(df.sparkSession, _SCHEMA), with_key_day(df)])
