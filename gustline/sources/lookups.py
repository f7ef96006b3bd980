"""Partition pruning and key prefiltering for micro-batch lookups against large tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import fits_broadcast, null_safe_join

_MAX_DAYS = 20_000
# Above this many days, filter on the dates only and omit the per-day time ranges.
_MAX_RANGES = 100


@dataclass(frozen=True)
class Extent:
    """The distinct dates in a DataFrame, each with its minimum and maximum time.

    A single range per batch would prune nothing, because one bad timestamp can stretch it over
    decades. ``ranges`` is None, meaning unbounded, if there are more than ``_MAX_DAYS`` dates.
    """

    ranges: dict[str | None, tuple[Column, Column]] | None

    @classmethod
    def of(cls, df: DataFrame, day_col: str, time_col: str) -> "Extent":
        """Compute the range of ``time_col`` for each value of the nullable ``day_col``."""
        # Collect timestamps as epoch microseconds, or Python would convert them to local time.
        is_timestamp = dict(df.dtypes)[time_col] == "timestamp"
        time_expr = F.when(
            F.col(day_col).isNotNull(),
            F.unix_micros(time_col) if is_timestamp else F.col(time_col),
        )
        daily_bounds_df = df.groupBy(day_col).agg(F.min(time_expr), F.max(time_expr))
        daily_bounds = daily_bounds_df.withColumn(
            day_col, F.col(day_col).cast("string")
        ).take(_MAX_DAYS + 1)
        if len(daily_bounds) > _MAX_DAYS:
            return cls(None)

        def to_literal(bound: int | str | None) -> Column:
            return F.timestamp_micros(F.lit(bound)) if is_timestamp else F.lit(bound)

        return cls(
            {
                date: (to_literal(lower), to_literal(upper))
                for date, lower, upper in daily_bounds
            }
        )

    def is_empty(self) -> bool:
        """Return True if the extent was computed from an empty DataFrame."""
        return self.ranges == {}

    def holds(self, day_col: str, time_col: str) -> Column:
        """Build a filter for rows within the extent that prunes both partitions and row groups."""

        def build_range_filter(
            date: str | None, lower: Column, upper: Column
        ) -> Column:
            if date is None:
                return F.col(day_col).isNull()
            return (F.col(day_col) == F.lit(date).cast("date")) & F.col(
                time_col
            ).between(lower, upper)

        if self.ranges and len(self.ranges) > _MAX_RANGES:
            return (
                F.col(day_col).cast("string").isin(list(self.ranges))
                | F.col(day_col).isNull()
            )
        return self.any_day(build_range_filter)

    def any_day(
        self, predicate: Callable[[str | None, Column, Column], Column]
    ) -> Column:
        """Combine ``predicate(date, lower, upper)`` across all dates with OR.

        The result is always true if the extent is unbounded or has more than ``_MAX_RANGES`` dates.
        """
        if self.ranges is None or len(self.ranges) > _MAX_RANGES:
            return F.lit(True)
        return reduce(
            or_,
            (predicate(date, *bounds) for date, bounds in self.ranges.items()),
            F.lit(False),
        )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``stored_df`` to the keys of ``batch_df`` if they are small enough to broadcast."""
    keys_df = batch_df.select(*keys)
    if not fits_broadcast(keys_df):
        return stored_df
    return null_safe_join(stored_df, F.broadcast(keys_df), keys, "left_semi")
