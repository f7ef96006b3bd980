"""Size-based repartitioning, which scales the task count with the input to keep tasks small.

A session's shuffle partition count is fixed, and Spark only ever coalesces those partitions.
"""

import math

from pyspark.sql import DataFrame

# About half a million narrow rows, such as readings, in Parquet.
FILE_BYTES_PER_TASK = 2 * 2**20


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by its grouping, window or join keys; no-op if it is small."""
    return df.repartition(_estimate_task_count(df), *keys) if is_large(df) else df


def is_large(df: DataFrame) -> bool:
    """Return whether the input files need more tasks than Spark is guaranteed to use by default."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _estimate_task_count(df) > min(
        partitions, spark.sparkContext.defaultParallelism
    )


def _estimate_task_count(df: DataFrame) -> int:
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        src.relation().sizeInBytes()
        for src in sources
        if src.nodeName() == "LogicalRelation"
    )
    return math.ceil(
        sum(size for size in sizes if size != unknown_size) / FILE_BYTES_PER_TASK
    )
