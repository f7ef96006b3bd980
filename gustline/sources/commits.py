"""The commit log that tracks consumer offsets."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.rows import last_per_key
from gustline.schemas import TABLE_SCHEMAS
from gustline.session import materialize
from gustline.sources import files

COMMIT_ORDER = ("committed_at", "commit_id")

_MAX_PARTITIONS_IN_FILTER = 128


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer and partition, even if it was a rewind."""
    latest = last_per_key(commits, ["consumer", "msg_partition"], COMMIT_ORDER)
    return latest.select("consumer", "msg_partition", "last_offset")


@dataclass(frozen=True)
class CommitLog:
    """Reads and commits one consumer's offsets in an ``offset_commits`` folder."""

    spark: SparkSession
    path: str
    consumer: str

    def read(self) -> DataFrame:
        """Read the commits of all consumers."""
        schema = TABLE_SCHEMAS["offset_commits"]
        return files.read_folder(
            self.spark, self.path, schema, recursiveFileLookup="true"
        )

    def seed(self, commits: DataFrame) -> None:
        """Initialize the log with earlier commits. No-op if it is already seeded."""
        files.write_once(commits, f"{self.path}/seed")

    def positions(self) -> DataFrame:
        """Return this consumer's ``last_offset`` for each partition it has committed."""
        consumer_commits = self.read().filter(F.col("consumer") == self.consumer)
        return get_committed_offsets(consumer_commits).drop("consumer")

    def unread(self, messages: DataFrame) -> DataFrame:
        """Return messages past the offsets committed at call time, or in partitions with no commit.

        Up to a partition limit, the offsets become a pushdown filter that skips consumed messages.
        """
        partition = F.col("msg_partition")
        offset = F.col("msg_offset")
        positions = self.positions().take(_MAX_PARTITIONS_IN_FILTER + 1)
        if len(positions) > _MAX_PARTITIONS_IN_FILTER:
            joined = messages.join(
                materialize(self.positions()), "msg_partition", "left"
            )
            is_unread = F.coalesce(offset > F.col("last_offset"), F.lit(True))
            return joined.filter(is_unread).drop("last_offset")
        predicates = (
            (partition != partition_id) | (offset > last_offset)
            for partition_id, last_offset in positions
        )
        return messages.filter(reduce(and_, predicates, F.lit(True)))

    def commit(self, processed: DataFrame, idempotency_key: str) -> None:
        """Atomically commit the highest offset of the processed messages in each partition."""
        last_id, last_commit_micros = (
            self.read()
            .agg(F.max("commit_id"), F.max(F.unix_micros("committed_at")))
            .first()
        )
        # Keep commit timestamps monotonic, since an earlier writer's clock may have been ahead.
        commit_ts = F.greatest(
            F.current_timestamp(),
            F.timestamp_micros(F.lit(last_commit_micros).cast("bigint")),
        )
        max_offsets = processed.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("last_offset")
        )
        id_increment = F.pmod(F.col("msg_partition").cast("bigint"), F.lit(2**32)) + 1
        commits = max_offsets.select(
            (id_increment + (last_id or 0)).alias("commit_id"),
            F.lit(self.consumer).alias("consumer"),
            "msg_partition",
            "last_offset",
            commit_ts.alias("committed_at"),
        )
        files.write_once(commits, f"{self.path}/{idempotency_key}")
