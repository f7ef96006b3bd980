"""The topic between producers and consumers, backed by Kafka or by a folder of Parquet files.

Both implementations return rows with the ``wind_messages`` schema.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date
from gustline.functions.payloads import encode_payload
from gustline.operators.messages import MESSAGE_ID_COLUMNS
from gustline.schemas import TABLE_SCHEMAS
from gustline.settings import Settings
from gustline.sources import files
from gustline.sources.folders import DatePartitionedFolder, conform_to_schema
from gustline.sources.tables import read_table, table_path

_SCHEMA = TABLE_SCHEMAS["wind_messages"]
_KAFKA_SCHEME = "kafka://"
# Kafka's LogAppendTime timestamp type.
_APPEND_TIME = 1
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class Topic(Protocol):
    """Interface for reading from and publishing to a topic.

    Attributes:
        repeats_rows: Whether one stream can deliver the same partition and offset more than once.
    """

    spark: SparkSession
    repeats_rows: bool

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Stream from the earliest offset. Each trigger fetches all new messages."""

    def publish(
        self, readings_df: DataFrame, order_cols: Sequence[str], token: str
    ) -> None:
        """Publish ``station_id``, ``wind_mph`` and ``local_time`` readings taken at ``sent_at``.

        ``order_cols`` breaks ties between readings with the same timestamp. ``token`` is an
        idempotency key that allows retries of this call to be detected.
        """


class FolderTopic:
    """A folder-backed topic for running without a broker. It expects one publisher at a time."""

    repeats_rows = True

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partitions = num_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._next_offsets = [0] * self._partitions
        self._last_micros: int | None = None
        self._uncounted = path

    def read(self) -> DataFrame:
        return files.read_folder(
            self.spark, self.path, _SCHEMA, recursiveFileLookup="true"
        )

    def stream(self) -> DataFrame:
        return files.stream_files(self.spark, self.path, _SCHEMA)

    def publish(
        self, readings_df: DataFrame, order_cols: Sequence[str], token: str
    ) -> None:
        self._read_ends()
        # Range partitioning by send order avoids skew from high-volume stations and makes arrival
        # order (time, partition, offset) match send order. To preserve this across calls, readings
        # that share the previous call's final timestamp must go to the last partition.
        is_new_timestamp = ~F.unix_micros("sent_at").eqNullSafe(self._last_micros)
        range_key = F.when(is_new_timestamp, F.struct("sent_at", *order_cols))
        partitioned_df = readings_df.repartitionByRange(
            self._partitions, range_key.desc_nulls_first()
        )
        partition = self._partitions - 1 - F.spark_partition_id()
        base_offset = F.get(F.lit(self._next_offsets), partition)
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages_df = partitioned_df.sortWithinPartitions(
            "sent_at", *order_cols
        ).select(
            (base_offset + row_index).alias("msg_offset"),
            partition.alias("msg_partition"),
            "station_id",
            encode_payload(F.col("wind_mph"), F.col("local_time")).alias("payload"),
            F.col("sent_at").alias("broker_ts"),
        )
        self.append(messages_df, token)
        self._uncounted = self._segment(token)

    def append(self, messages_df: DataFrame, token: str) -> None:
        """Append messages with preassigned offsets, unless ``token`` has already been used."""
        enriched_df = messages_df.withColumns(
            {
                "topic": F.lit(self.path.rpartition("/")[2]),
                "ts_type": F.lit(_APPEND_TIME),
            }
        )
        files.write_once(conform_to_schema(enriched_df, _SCHEMA), self._segment(token))

    def _segment(self, token: str) -> str:
        return f"{self.path}/segment={token}"

    def _read_ends(self) -> None:
        """Refresh the end offsets and latest timestamp.

        The first call scans the whole topic; later calls scan only the last published segment.
        """
        if not files.exists(self.spark, self._uncounted):
            return
        partition_ends = (
            FolderTopic(self.spark, self._uncounted)
            .read()
            .filter(F.col("msg_partition").between(0, self._partitions - 1))
            .groupBy("msg_partition")
            .agg(F.max("msg_offset") + 1, F.max(F.unix_micros("broker_ts")))
            .collect()
        )
        for partition, end_offset, _ in partition_ends:
            self._next_offsets[partition] = max(
                self._next_offsets[partition], end_offset
            )
        self._last_micros = max(
            (micros for *_, micros in partition_ends), default=self._last_micros
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, keyed by the station ID as a string.

    Delivery is at least once: a retried write produces duplicates at new offsets.

    Attributes:
        options: Additional connector options, such as ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    repeats_rows = False

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options())
        return from_kafka_rows(reader.load())

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_rows(reader.load())

    def publish(
        self, readings_df: DataFrame, order_cols: Sequence[str], token: str
    ) -> None:
        writer = to_kafka_rows(
            readings_df.sortWithinPartitions("sent_at", *order_cols)
        ).write
        writer.format("kafka").options(**self._connection(), topic=self.name).mode(
            "append"
        ).save()

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading from the earliest offset."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Allows a partition skewed by a high-volume station to be split across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return options | self._connection()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


class MessageFolder(DatePartitionedFolder):
    """A table with at most one row per message, partitioned by UTC arrival date.

    Args:
        columns: DDL for the columns stored alongside the message's partition, offset, station
            and arrival time.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        schema = f"""msg_partition int, msg_offset bigint, station_id bigint, broker_ts timestamp,
            arrival_day date, {columns}"""
        super().__init__(
            spark, path, schema, MESSAGE_ID_COLUMNS, "arrival_day", "broker_ts"
        )

    def insert_missing(self, df: DataFrame) -> None:
        super().insert_missing(
            df.withColumn("arrival_day", to_utc_date(F.col("broker_ts")))
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. A non-numeric key gives a null ``station_id``."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").cast("string").try_cast("bigint").alias("station_id"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def to_kafka_rows(readings_df: DataFrame) -> DataFrame:
    """Serialize readings into the ``key`` and ``value`` columns for the Kafka sink."""
    return readings_df.select(
        F.col("station_id").cast("string").cast("binary").alias("key"),
        encode_payload(F.col("wind_mph"), F.col("local_time")).alias("value"),
    )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port,host:port/name``, or in a folder created if missing."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not (servers and name):
            raise ValueError(f"Expected kafka://SERVERS/TOPIC, not {address}")
        return KafkaTopic(spark, servers, name, options or {})
    files.make_folder(spark, address)
    return FolderTopic(spark, address.rstrip("/"))


def open_input_topic(spark: SparkSession, data_dir: str, settings: Settings) -> Topic:
    """Open the configured topic, defaulting to the data folder's ``wind_messages``."""
    if settings.topic:
        return open_topic(spark, settings.topic, settings.topic_options)
    return FolderTopic(spark, table_path(data_dir, "wind_messages"))


def read_messages(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read all retained input messages. Unlike a new topic, a missing table raises an error."""
    if settings.topic:
        return open_input_topic(spark, data_dir, settings).read()
    return read_table(spark, data_dir, "wind_messages")


def open_output_topic(spark: SparkSession, work_dir: str, settings: Settings) -> Topic:
    """Open the configured topic, defaulting to one in the job's work folder."""
    address = settings.topic or table_path(work_dir, "wind_messages")
    return open_topic(spark, address, settings.topic_options)
