"""Archive the rows of stations that have been removed from the station list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.joins import skew_join
from gustline.operators.rows import union_all
from gustline.session import resolve_work_folder
from gustline.sources import files
from gustline.sources.folders import VersionedFolder
from gustline.sources.tables import read_table, table_path

# Mail attempts look up their station through the alerts, so they are archived before the alerts.
_TABLES = (
    "wind_history",
    "wind_cells",
    "observations",
    "mail_attempts",
    "alert_outbox",
    "alert_rules",
)


class _ArchivableTable:
    """A versioned table copy and its archive. Both preserve columns outside the standard schema."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work: str, name: str
    ) -> None:
        self._source = spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
        self._archive = f"{work}/archive/{name}"
        self.table = VersionedFolder(spark, f"{work}/{name}", self._source)

    def archived(self) -> DataFrame:
        """Return the archived rows from all sweeps."""
        reader = self._source.sparkSession.read.schema(self._source.schema)
        return reader.parquet(self._archive).select(*self._source.columns)

    def split(self, to_archive: DataFrame, to_keep: DataFrame, sweep_id: int) -> None:
        """Write ``to_archive`` to the archive before publishing ``to_keep`` as the new version."""
        files.write_once(
            to_archive.select(*self._source.columns),
            f"{self._archive}/sweep={sweep_id}",
        )
        self.table.publish(to_keep, sweep_id)


def retire_unlisted_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Move all rows of unlisted stations from six tables into an archive.

    Mail attempts are archived with their alert. Rows with a null station and attempts for unknown
    alerts are kept. No row is modified or merged. Each sweep (archival pass) first snapshots the
    station list, so an interrupted run resumes with the same list. A new sweep starts only after
    another station is removed. Returns the kept and archived row counts per table and station,
    computed from the written output.
    """
    work_path = resolve_work_folder(spark, work_dir)
    stores = {
        name: _ArchivableTable(spark, data_dir, work_path, name) for name in _TABLES
    }
    listed_stations = (
        read_table(spark, data_dir, "stations").select("station_id").distinct()
    )
    snapshots = VersionedFolder(
        spark, f"{work_path}/listed_stations", "station_id bigint"
    )

    last_sweep_id = snapshots.newest_version()
    if last_sweep_id is not None:
        _archive_stations(stores, snapshots.read(), last_sweep_id)
    if (
        last_sweep_id is None
        or not snapshots.read().subtract(listed_stations).isEmpty()
    ):
        sweep_id = snapshots.next_version()
        _archive_stations(
            stores, snapshots.publish(listed_stations, sweep_id), sweep_id
        )
    return _count_station_rows(stores)


def _archive_stations(
    stores: Mapping[str, _ArchivableTable], listed_stations: DataFrame, sweep_id: int
) -> None:
    """Archive the rows of unlisted stations in each table this sweep has not yet processed."""
    station_lookup = listed_stations.select(
        F.col("station_id").alias("_owner"), F.lit(True).alias("_listed")
    )
    is_unlisted = F.col("_owner").isNotNull() & F.col("_listed").isNull()
    for name, store in stores.items():
        if store.table.newest_version() != sweep_id:
            with_owner = _with_owner_station(store.table.read(), name, stores)
            joined = skew_join(with_owner, station_lookup, ["_owner"], "left")
            store.split(
                joined.filter(is_unlisted), joined.filter(~is_unlisted), sweep_id
            )


def _with_owner_station(
    df: DataFrame, name: str, stores: Mapping[str, _ArchivableTable]
) -> DataFrame:
    """Add ``_owner``, the ID of the station that each row of table ``name`` belongs to."""
    if name != "mail_attempts":
        return df.withColumn("_owner", F.col("station_id"))
    outbox = stores["alert_outbox"]
    alerts = outbox.table.read()
    if outbox.table.newest_version() is not None:
        alerts = alerts.unionByName(outbox.archived())
    station_lookup = alerts.select("alert_id", F.col("station_id").alias("_owner"))
    return skew_join(df, station_lookup, ["alert_id"], "left")


def _count_station_rows(stores: Mapping[str, _ArchivableTable]) -> DataFrame:
    tagged_dfs = (
        _with_owner_station(df, name, stores).select(
            F.lit(name).alias("table_name"),
            F.col("_owner").alias("station_id"),
            F.lit(is_kept).alias("kept"),
        )
        for name, store in stores.items()
        for df, is_kept in ((store.table.read(), True), (store.archived(), False))
    )
    is_kept = F.col("kept")
    counts = F.count_if(is_kept).alias("kept_rows"), F.count_if(~is_kept).alias(
        "archived_rows"
    )
    return union_all(tagged_dfs).groupBy("table_name", "station_id").agg(*counts)
