"""Approximate topic statistics from fixed-size sketches held in Spark's streaming state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date
from gustline.operators.messages import decode
from gustline.operators.rows import union_all
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import Subscription, subscribe

# 2^15 registers give HyperLogLog a standard error of 0.6%.
_REGISTER_BITS = 15
# With this many counters, the error in each count is below 0.03% of all rows.
_COUNTERS = 10_000
# Midway between a 0.5% share of rows, which must be reported, and 0.4%, which must not.
_HEAVY_HITTER_FRACTION = 0.0045


def approx_distinct_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the distinct counts of reporting stations and of keys the stores must hold.

    Returns one row per arrival day, plus an overall row (null day) that merges the daily sketches.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    messages = decode(source.messages())
    key_hash = F.when(
        F.col("local_time").isNotNull(), F.xxhash64("station_id", "local_time")
    )
    sketch_stream = messages.groupBy(
        to_utc_date(F.col("broker_ts")).alias("arrival_day")
    ).agg(
        F.hll_sketch_agg("station_id", _REGISTER_BITS).alias("stations"),
        F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias("keys"),
    )
    daily_sketches = _run_with_snapshots(sketch_stream, source)
    overall_sketches = daily_sketches.agg(
        *(F.hll_union_agg(name).alias(name) for name in ("stations", "keys"))
    )
    return union_all([daily_sketches, overall_sketches]).select(
        "arrival_day",
        F.hll_sketch_estimate("stations").alias("station_estimate"),
        F.hll_sketch_estimate("keys").alias("key_estimate"),
    )


def approx_heavy_stations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find heavy hitters: stations that send roughly 0.5% or more of the topic's rows.

    Duplicate and malformed rows are counted too, since every row adds load.
    """
    source = subscribe(spark, data_dir, resolve_work_folder(spark, work_dir), settings)
    top_k = int(2 / _HEAVY_HITTER_FRACTION)
    summary = (
        source.messages()
        .filter(F.col("station_id").isNotNull())
        .agg(
            F.expr(f"approx_top_k(station_id, {top_k}, {_COUNTERS})").alias("busiest"),
            F.count("*").alias("total_rows"),
        )
    )
    return (
        _run_with_snapshots(summary, source)
        .select(F.inline("busiest").alias("station_id", "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= _HEAVY_HITTER_FRACTION * F.col("total_rows"))
    )


def _run_with_snapshots(aggregate_df: DataFrame, source: Subscription) -> DataFrame:
    """Run a small streaming aggregation, saving a full snapshot after each micro-batch."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregate_df.dtypes)
    table = source.state("summary", schema)

    def save_snapshot(batch: MicroBatch) -> None:
        table.publish(batch.rows)

    source.aggregate_job(aggregate_df, save_snapshot, "complete").run()
    return table.read()
