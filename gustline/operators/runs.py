"""Find runs of consecutive readings that share a state, such as high wind or a constant speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.readings import MAX_GAP_SECONDS, reading_block
from gustline.operators.shuffles import repartition_if_large


def find_wind_runs(
    readings_df: DataFrame, state: Column, run_filter: Column | None = None
) -> DataFrame:
    """Return one row per maximal run of a station's readings with equal ``state`` and no long gap.

    The columns are ``station_id``, ``state``, ``start``, ``end``, ``readings``, ``total_mph``,
    ``peak_mph``, ``peak_second`` (the earliest time of the peak) and ``next_second`` (the time of
    the station's next reading, if any).

    Runs are first built within time blocks. Only the first and last run of a block can cross its
    boundary, so at most two rows per block are shuffled to the station-level merge.

    ``run_filter`` is an optional predicate on the first five columns. Runs that fail it are
    dropped as soon as they are complete.
    """
    run_filter = F.lit(True) if run_filter is None else run_filter
    initial_runs_df = readings_df.select(
        "station_id",
        reading_block().alias("lane"),
        state.alias("state"),
        F.col("second").alias("start"),
        F.col("second").alias("end"),
        F.lit(1).alias("readings"),
        F.col("wind_mph").alias("total_mph"),
        F.struct("wind_mph", (-F.col("second")).alias("earliness")).alias("peak"),
        F.lit(None).cast("bigint").alias("next_second"),
    )
    is_interior = ~F.col("opens_lane") & F.col("next_second").isNotNull()
    block_runs_df = _merge_adjacent_runs(initial_runs_df).withColumn(
        "lane", F.when(is_interior, F.col("lane"))
    )
    return (
        _merge_adjacent_runs(block_runs_df.filter(~is_interior | run_filter))
        .filter(run_filter)
        .withColumns(
            {
                "peak_mph": F.col("peak.wind_mph"),
                "peak_second": -F.col("peak.earliness"),
            }
        )
        .drop("lane", "opens_lane", "peak")
    )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge contiguous partial runs with the same state within each station and ``lane``."""
    window = Window.partitionBy("station_id", "lane").orderBy("start")
    start = F.col("start")
    continues_previous = (
        (F.lag("state").over(window) == F.col("state"))
        & (start - F.lag("end").over(window) <= MAX_GAP_SECONDS)
        & (F.coalesce(F.lag("next_second").over(window), start) == start)
    )
    flagged_df = repartition_if_large(runs_df, "station_id", "lane").withColumns(
        {
            "run": F.when(continues_previous, 0).otherwise(1),
            "next_second": F.coalesce("next_second", F.lead("start").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("run", F.sum("run").over(running_window))
        .groupBy("station_id", "lane", "run", "state")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
            F.sum("total_mph").alias("total_mph"),
            F.max("peak").alias("peak"),
            F.max_by("next_second", "end").alias("next_second"),
        )
        .withColumn("opens_lane", F.col("run") == 1)
        .drop("run")
    )
