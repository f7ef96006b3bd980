"""Null-safe equi-joins that salt hot keys to mitigate data skew."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are counted in hash buckets to keep the shuffle small regardless of key cardinality.
_NUM_BUCKETS = 2**16
# Only buckets with more than this fraction of the rows are salted, so at most 1000 qualify.
HOT_KEY_FRACTION = 0.001
# A bucket with fewer rows than this fits easily in one task, whatever its fraction of the total.
HOT_ROWS = 1000
# Salts hash to arbitrary partitions, so each holds only a fraction of an average partition's rows.
_SALTS_PER_PARTITION = 8
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a DataFrame, detected in one pass and reusable throughout a job.

    Attributes:
        bucket: The hash bucket of a row's key.
        parts: The number of salts for each bucket that contains a hot key.
    """

    bucket: Column
    parts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per hash bucket."""
        typed_keys = (F.col(key).cast(df.schema[key].dataType) for key in keys)
        bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(_NUM_BUCKETS)).cast("int")
        counts_df = df.groupBy(bucket.alias("bucket")).count()
        by_size = F.sort_array(F.collect_list(F.struct("count", "bucket")), asc=False)
        total, top_buckets = counts_df.agg(
            F.sum("count"), F.slice(by_size, 1, round(1 / HOT_KEY_FRACTION))
        ).first()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = _SALTS_PER_PARTITION * num_partitions
        salts_per_bucket = {
            bucket_id: math.ceil(num_salts * size / total)
            for size, bucket_id in top_buckets
            if size > max(total / num_salts, HOT_KEY_FRACTION * total, HOT_ROWS)
        }
        return cls(bucket, salts_per_bucket)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot."""
        return self.bucket.isin(list(self.parts)) if self.parts else F.lit(False)

    def salts(self) -> Column:
        """Return the number of salts for a row's key."""
        salt_counts = F.map_from_arrays(
            F.lit(list(self.parts)), F.lit(list(self.parts.values()))
        )
        return F.when(self.is_hot(), salt_counts[self.bucket]).otherwise(1)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Perform a ``null_safe_join`` that handles skewed join keys in ``df``.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, one pass over
    the keys detects the hot ones. Their rows are salted in proportion to their frequency, and only
    their lookup rows are replicated. If ``df`` is expensive to compute, set ``keys_like`` to a
    plain table with a similar key distribution for that pass, or to precomputed ``HotKeys``.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    hot_keys = df if keys_like is None else keys_like
    if not isinstance(hot_keys, HotKeys):
        hot_keys = HotKeys.of(hot_keys, keys)
    if not hot_keys.parts:
        return null_safe_join(df, lookup_df, keys, how)

    # Unlike a random salt, this one is deterministic across task retries. Hashing the partition id
    # spreads out duplicate rows.
    hashable_cols = (
        name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    num_salts = hot_keys.salts()
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
