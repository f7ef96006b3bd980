"""Convert a producer's local time strings to UTC instants, handling DST transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import (
    DAY,
    local_to_utc_seconds,
    parse_local_seconds,
    utc_to_local_seconds,
)
from gustline.operators.rows import with_computed_column, with_struct_fields


def with_local_seconds(df: DataFrame) -> DataFrame:
    """Parse ``local_time`` into a wall-clock ``second`` column, which is null if parsing fails."""
    return with_computed_column(df, "second", parse_local_seconds(F.col("local_time")))


def with_utc_instants(df: DataFrame, zone: str) -> DataFrame:
    """Convert ``local_time`` from the time zone ``zone`` to UTC.

    Adds ``second`` and its corresponding epoch seconds, ``earlier`` and ``later``. The two differ
    only for an ambiguous time (DST overlap) and are null for a nonexistent one (DST gap).
    """
    second = F.col("second")
    first = F.col("_first")
    last = F.col("_last")
    parsed_df = with_local_seconds(df)
    offset_next_day = utc_to_local_seconds(first + DAY, zone) - (first + DAY)
    candidates_df = parsed_df.withColumn(
        "_first", local_to_utc_seconds(second, zone)
    ).withColumn("_last", second - offset_next_day)
    # Away from a DST transition, both candidates agree and need no round-trip check.
    earlier = F.when(
        (first == last) | (utc_to_local_seconds(first, zone) == second), first
    )
    later = F.when(
        (last > first) & (utc_to_local_seconds(last, zone) == second), last
    ).otherwise(earlier)
    instants = F.struct(earlier.alias("earlier"), later.alias("later"))
    return with_struct_fields(candidates_df, instants).drop("_first", "_last")


def with_age(df: DataFrame, as_of_col: str, zone: str, output_col: str) -> DataFrame:
    """Add ``second`` and ``output_col``, the age of ``local_time`` in seconds at ``as_of_col``.

    An ambiguous time resolves to its later instant, unless that is after ``as_of_col``.
    """
    as_of = F.unix_seconds(as_of_col)
    event_time = F.when(F.col("later") <= as_of, F.col("later")).otherwise(
        F.col("earlier")
    )
    return (
        with_utc_instants(df, zone)
        .withColumn(output_col, as_of - event_time)
        .drop("earlier", "later")
    )
