"""Fit a Weibull distribution to each station's wind speeds by maximum likelihood."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.joins import skew_join
from gustline.operators.readings import clean_readings
from gustline.session import materialize, register_pickle_by_value
from gustline.sources.tables import read_table

register_pickle_by_value(__name__)

MIN_READINGS = 30
MIN_DISTINCT_WINDS = 5

# Log ratios ln(max / wind) are binned at a relative width of 1/20,000. This caps each station at
# under a million rows and changes the fit by less than 1e-8. Distinct speeds reported in tenths
# never share a bin.
_BINS_PER_LOG_UNIT = 20_000
_TOLERANCE = 1e-12


def fit_weibull(depths: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Return the Weibull shape and the scale as a fraction of the maximum wind speed.

    ``depths`` holds the log ratios ln(max / wind) and ``counts`` their frequencies. The likelihood
    equation increases with the shape, so it is solved with a bracketed Newton's method.
    """
    proportions = counts / counts.sum()
    mean_log_ratio = proportions @ depths
    shape = low = 1 / mean_log_ratio
    high = math.inf
    while True:
        weights = proportions * np.exp(-shape * depths)
        weighted_mean = np.average(depths, weights=weights)
        residual = mean_log_ratio - weighted_mean - 1 / shape
        step = residual / (
            np.average((depths - weighted_mean) ** 2, weights=weights) + shape**-2
        )
        if not math.isfinite(step):
            raise ValueError("Depths must be finite and must not all be zero")
        low, high = (shape, high) if residual < 0 else (low, shape)
        if min(abs(step), high - low) <= _TOLERANCE * shape:
            return shape, weights.sum() ** (1 / shape)
        shape = shape - step if low < shape - step < high else (low + high) / 2


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's wind distribution for site assessment and per-station alert thresholds.

    The likelihood depends only on the frequency of each wind speed, so Spark aggregates the
    readings into a histogram of bounded size before fitting.
    """
    histogram = materialize(
        clean_readings(read_table(spark, data_dir, "wind_history"))
        .where(F.col("wind_mph") > 0)
        .groupBy("station_id", "wind_mph")
        .count()
    )
    count, log_ratio = F.col("count"), F.col("depth")
    station_stats = (
        histogram.groupBy("station_id")
        .agg(
            F.sum(count).alias("readings"),
            F.count("*").alias("winds"),
            F.max("wind_mph").alias("top_mph"),
        )
        .where(
            (F.col("readings") >= MIN_READINGS) & (F.col("winds") >= MIN_DISTINCT_WINDS)
        )
    )
    station_cols = ["station_id", "readings", "top_mph"]
    max_wind = F.col("top_mph")
    wind = F.col("wind_mph")
    # log1p preserves precision near the maximum, while the difference of logs cannot overflow.
    log1p_form = F.log1p((max_wind - wind) / wind)
    log_diff_form = F.log(max_wind) - F.log(wind)
    binned = (
        skew_join(histogram, station_stats, ["station_id"])
        .withColumn(
            "depth", F.when(2 * wind > max_wind, log1p_form).otherwise(log_diff_form)
        )
        .groupBy(*station_cols, F.floor(F.log(log_ratio) * _BINS_PER_LOG_UNIT))
        .agg(
            (F.sum(log_ratio * count) / F.sum(count)).alias("depth"),
            F.sum(count).alias("count"),
        )
        .groupBy(*station_cols)
        .agg(F.sort_array(F.collect_list(F.struct(log_ratio, count))).alias("bins"))
    )

    @F.pandas_udf("shape double, scale double")
    def fit_udf(log_ratios: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_weibull, log_ratios, counts), columns=["shape", "scale"]
        )

    shape = F.col("fit.shape")
    scale = F.col("fit.scale") * F.col("top_mph")
    return binned.withColumn("fit", fit_udf("bins.depth", "bins.count")).select(
        "station_id",
        "readings",
        shape.alias("shape"),
        scale.alias("scale_mph"),
        (scale * F.pow(F.lit(math.log(100)), 1 / shape)).alias("p99_mph"),
    )
