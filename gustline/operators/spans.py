"""Merge overlapping or nearby time spans per station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import floor_div


def to_spans(
    df: DataFrame, time: Column, max_gap: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each station's rows into spans (``start``, ``end``) with no gap above ``max_gap``.

    Rows in the same time bucket are always within ``max_gap``, so they are pre-aggregated before
    the shuffle. This leaves one row per station and bucket regardless of reporting frequency.
    """
    return (
        df.groupBy("station_id", floor_div(time, max_gap + 1).alias("_bucket"))
        .agg(F.min(time).alias("start"), F.max(time).alias("end"), *aggregates)
        .drop("_bucket")
    )


def merge_spans(spans: DataFrame, max_gap: int, *aggregates: Column) -> DataFrame:
    """Merge each station's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("station_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_flag = F.when(F.col("start") - prev_max_end <= max_gap, 0).otherwise(1)
    return (
        spans.withColumn("_begins", new_span_flag)
        .withColumn("_span", F.sum("_begins").over(window))
        .groupBy("station_id", "_span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("_span")
    )
