"""Row-level helpers for unpacking structs, deduplicating and selecting rows per key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def with_struct_fields(frame: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating the struct once per row.

    After a plain projection, Catalyst inlines the expression into every downstream filter. It
    cannot push a filter through the generator that unpacks the struct.
    """
    packed_df = frame.withColumn("_record", struct_expr)
    return packed_df.selectExpr("* EXCEPT (_record)", "inline(array(_record))")


def with_computed_column(frame: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add one expensive column, evaluated once per row via ``with_struct_fields``."""
    return with_struct_fields(frame, F.struct(value.alias(output_col)))


def repartition_large_scan(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large scan into smaller tasks before grouping by nearly unique ``keys``.

    A task that aggregates as it scans holds every key of its files in memory. Including the source
    partition id keeps duplicates read by different tasks apart, which avoids skew.
    """
    return frame.repartition(*keys, F.spark_partition_id())


def deduplicate_rows(frame: DataFrame) -> DataFrame:
    """Drop duplicate rows. The DataFrame must contain the columns that identify a row.

    Including string and binary columns in the key keeps this a hash aggregation. Doubles are
    excluded from the key because grouping would normalize -0.0 to 0.0.
    """
    return frame.dropDuplicates(
        [name for name, dtype in frame.dtypes if dtype != "double"]
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, with nulls sorted first."""
    return _select_per_key(frame, keys, order_by, F.min)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ascending ``order_by``, with nulls sorted first."""
    return _select_per_key(frame, keys, order_by, F.max)


def _select_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select rows with an aggregate, not a window, so each task shuffles only one row per key."""
    other_cols = (name for name in frame.columns if name not in (*keys, *order_by))
    selected_df = frame.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in frame.columns)
    )


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle, so each task sends at most
    ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
