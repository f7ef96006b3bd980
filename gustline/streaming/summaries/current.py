"""A continuously updated table of each station's latest reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, seconds_to_timestamp_ntz
from gustline.functions.wind import alert_flag
from gustline.operators.messages import ARRIVAL_ORDER, get_timed_readings
from gustline.operators.rows import last_per_key
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.folders import VersionedFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

_RETAINED_VERSIONS = 2
_CHANGES_PER_VERSION = 50
_RECENCY_ORDER = ("second", *ARRIVAL_ORDER)
_CURRENT_SCHEMA = """station_id bigint, second bigint, wind_mph double,
    broker_ts timestamp, msg_partition int, msg_offset bigint"""


class CurrentWinds:
    """The latest reading per station, stored as a full snapshot plus a change log.

    An upsert writes only the stations in its batch. The change log is periodically compacted into
    a new snapshot to keep merge-on-read cheap.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(
            spark, path, _CURRENT_SCHEMA, keep=_RETAINED_VERSIONS
        )

    def read(self) -> DataFrame:
        """Return the latest reading for each station."""
        changes = files.read_folder(self._spark, self._changes(), _CURRENT_SCHEMA)
        return last_per_key(
            changes.unionByName(self._versions.read()), ["station_id"], _RECENCY_ORDER
        )

    def upsert(self, batch: MicroBatch) -> None:
        """Upsert a batch of readings. A stored reading is replaced only by a newer one."""
        batch.rows.write.mode("append").parquet(self._changes())
        if (batch.number + 1) % _CHANGES_PER_VERSION == 0:
            self._versions.publish(self.read())

    def _changes(self) -> str:
        return f"{self._path}/changes-{self._versions.next_version():08d}"


def stream_current_wind(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    max_clock_skew_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Maintain each station's latest reading, tolerating late messages and clock skew.

    A reading timestamped far after its arrival is dropped, or it could stay the latest for years.
    Spark's state holds one row per station and emits the rows updated by each micro-batch. These
    are also merged into the table by event time, so the table does not regress during a replay.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = CurrentWinds(spark, f"{work_path}/current")
    source = subscribe(spark, data_dir, work_path, settings)
    readings = get_timed_readings(source.messages())
    valid_readings = readings.filter(
        F.col("second") <= F.unix_seconds("broker_ts") + max_clock_skew_seconds
    )
    latest_readings = last_per_key(valid_readings, ["station_id"], _RECENCY_ORDER)
    source.aggregate_job(latest_readings, table.upsert, "update").run()
    return table.read().select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("second")).alias("reading_time"),
        "wind_mph",
        "broker_ts",
        alert_flag(F.col("wind_mph"), settings.threshold_mph).alias("is_alert"),
    )
