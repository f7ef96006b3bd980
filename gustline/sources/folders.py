"""Three kinds of plain Parquet table that support idempotent writes.

Each folder expects one writer at a time.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.operators.joins import null_safe_join, skew_join
from gustline.operators.rows import create_empty_df
from gustline.operators.shuffles import repartition_if_large
from gustline.sources import files
from gustline.sources.lookups import Extent, prefilter_by_keys

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedFolder:
    """An append-only, date-partitioned table with one row per key.

    Attributes:
        keys: The columns that uniquely identify a row, compared with null-safe equality.
        day: The date partition column.
        time: The column used for range filtering within a partition. Rows with the same key must
            have the same day and time.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    day: str
    time: str

    def read(self) -> DataFrame:
        """Read the full table."""
        return files.read_folder(self.spark, self.path, self.schema)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        files.write_once(conform_to_schema(df, self.schema), self.path, [self.day])

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        conform_to_schema(df, self.schema).write.mode("append").partitionBy(
            self.day
        ).parquet(self.path)

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return not files.exists(self.spark, self.path)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the per-day time ranges of ``df``."""
        return (
            self.read()
            if self.is_new()
            else self.within(Extent.of(df, self.day, self.time))
        )

    def within(self, extent: Extent) -> DataFrame:
        """Read the stored rows within ``extent`` without listing files in other partitions."""
        if extent.ranges is None:
            return self.read()
        target_partitions = {
            f"{self.day}={date or _NULL_PARTITION}" for date in extent.ranges
        }
        partition_names = sorted(
            target_partitions.intersection(files.list_folder(self.spark, self.path))
        )
        empty_df = create_empty_df(self.spark, self.schema)
        if not partition_names:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        pruned_df = reader.parquet(*(f"{self.path}/{name}" for name in partition_names))
        return pruned_df.filter(extent.holds(self.day, self.time)).select(
            *empty_df.columns
        )

    def near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the stored rows matching ``df`` on ``keys``, without a shuffle."""
        if self.is_new():
            return self.read()
        return prefilter_by_keys(self.around(df), df, keys)

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows matching ``df`` on ``keys``. Keys must be unique in ``df``."""
        if self.is_new():
            return self.read()
        return skew_join(self.around(df), df.select(*keys), keys, "left_semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if self.is_new():
            return df
        existing_keys_df = self.near(df, self.keys).select(*self.keys).distinct()
        return null_safe_join(df, existing_keys_df, self.keys, "left_anti")

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table. Keys must be unique in ``df``."""
        self.append(self.missing(df))


class UpsertFolder:
    """A merge-on-read table: changes are appended to a log, and reads take the latest per key.

    The caller supplies the version, usually the micro-batch ID. Retries are idempotent: a retried
    batch reads the snapshot before its own version and appends identical rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: str,
        time: str,
    ) -> None:
        self._log = DatePartitionedFolder(
            spark, path, f"{schema}, version bigint, removed boolean", keys, day, time
        )

    def read(
        self, key_filter: Column | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, below version ``before`` if given.

        ``key_filter`` may reference only key columns.
        """
        changes_df = self._log.read()
        # Each key has one change per version, so map-side aggregation would save little.
        selected_df = (
            repartition_if_large(changes_df, *self._log.keys)
            if key_filter is None
            else changes_df.filter(key_filter)
        )
        return self._newest(selected_df, before)

    def around(self, df: DataFrame, before: int) -> DataFrame:
        """Read the snapshot before a version, limited to the per-day time ranges of ``df``."""
        return self._newest(self._log.around(df), before)

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Read a superset of ``matching``, for callers that group by the key afterwards."""
        return self._newest(self._log.near(df, self._log.keys), before)

    def matching(self, df: DataFrame, before: int) -> DataFrame:
        """Read the snapshot before a version, limited to the keys in ``df``."""
        return self._newest(self._log.matching(df, self._log.keys), before)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        self._log.seed(_as_changes(df, version=-1))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert the rows, replacing those with the same keys."""
        self._log.append(_as_changes(df, version))

    def replace(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace current rows ``old_df`` with ``new_df``, writing only changes and tombstones."""
        upserts_df = _as_changes(
            null_safe_join(new_df, old_df, old_df.columns, "left_anti"), version
        )
        tombstones_df = _as_changes(
            null_safe_join(old_df, new_df, self._log.keys, "left_anti"),
            version,
            removed=True,
        )
        self._log.append(upserts_df.unionByName(tombstones_df))

    def _newest(self, changes_df: DataFrame, before: int | None) -> DataFrame:
        if before is not None:
            changes_df = changes_df.filter(F.col("version") < before)
        # Per-column max_by allows a hash aggregation. Ties are safe because changes with the same
        # key and version are identical.
        value_cols = (name for name in changes_df.columns if name not in self._log.keys)
        agg_exprs = (F.max_by(name, "version").alias(name) for name in value_cols)
        latest_df = (
            changes_df.groupBy(*self._log.keys)
            .agg(*agg_exprs)
            .select(*changes_df.columns)
        )
        return latest_df.filter(~F.col("removed")).drop("version", "removed")


def _as_changes(df: DataFrame, version: int, removed: bool = False) -> DataFrame:
    return df.withColumns({"version": F.lit(version), "removed": F.lit(removed)})


class VersionedFolder:
    """A table written as full snapshots. Readers see the old version until the new one is complete.

    Args:
        start: The schema of an initially empty table, or its initial rows. The initial rows are
            read in place and never modified.
        keep: How many of the versions written by this instance to retain; all if None.
    """

    _PREFIX = "version-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: DataFrame | str,
        keep: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._start = create_empty_df(spark, start) if isinstance(start, str) else start
        self._keep = keep
        self._written: deque[files.WrittenFolder] = deque()

    def newest_version(self, before: int | None = None) -> int | None:
        """Return the highest version number, below ``before`` if given; None if there is none."""
        versions = (
            int(name.removeprefix(self._PREFIX))
            for name in files.list_folder(self._spark, self._path)
            if name.startswith(self._PREFIX)
        )
        return max((v for v in versions if before is None or v < before), default=None)

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        latest_version = self.newest_version()
        return 0 if latest_version is None else latest_version + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given."""
        version = self.newest_version(before)
        return self._start if version is None else self._read(version)

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write a version (the next by default) unless it already exists, then read it back."""
        if version is None:
            version = self.next_version()
        df = conform_to_schema(df, self._start.schema)
        written_folder = files.write_once(
            df, self._folder(version), partition_by, check
        )
        if written_folder and self._keep:
            self._written.append(written_folder)
            self.trim(self._keep)
        return self._read(version)

    def trim(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions tracked by this instance."""
        while len(self._written) > keep:
            self._written.popleft().discard()

    def _folder(self, version: int) -> str:
        return f"{self._path}/{self._PREFIX}{version:08d}"

    def _read(self, version: int) -> DataFrame:
        df = self._spark.read.schema(self._start.schema).parquet(self._folder(version))
        return df.select(*self._start.columns)


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write a job's output as the next version of a table, then read it back."""
    table = VersionedFolder(df.sparkSession, path, df.limit(0))
    return table.publish(df, partition_by=partition_by, check=check)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )
