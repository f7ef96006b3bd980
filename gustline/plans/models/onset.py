"""Predict the onset of high wind while conditions are still calm."""

import math
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    datetime_to_seconds,
    time_bucket_index,
)
from gustline.functions.numbers import clamp, floor_div
from gustline.functions.wind import is_plausible_wind
from gustline.operators.joins import skew_join
from gustline.operators.polls import POLL_COLUMNS, null_if_out_of_range
from gustline.operators.rows import deduplicate_rows
from gustline.operators.sequences import BlockedOrder
from gustline.plans.models.training import (
    TRAINING_END,
    feature_vector,
    fit_and_save,
    report_quality,
    with_prior_examples,
)
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table

_BLOCK_MICROS = 10 * MICROS_PER_SECOND
_RECENT_HOURS = 3


def with_onset(
    observations: DataFrame, threshold_mph: float, horizon_seconds: int
) -> DataFrame:
    """Return calm observations, with ``onset`` set to 1 if high wind follows within the horizon.

    Rows with no later observation within the horizon are dropped.
    """
    poll_micros = F.unix_micros("polled_at")
    horizon_micros = horizon_seconds * MICROS_PER_SECOND
    high_wind_flags = (
        observations.groupBy("station_id", "polled_at")
        .agg(F.bool_or(F.col("wind_mph") > threshold_mph).alias("high"))
        .withColumn("countdown", -poll_micros)
    )
    reverse_order = BlockedOrder(
        ["station_id"], ["countdown"], floor_div(F.col("countdown"), _BLOCK_MICROS)
    )
    flags_with_next = materialize(
        reverse_order.with_previous(
            high_wind_flags, F.struct("countdown", "high"), "next"
        )
    )
    next_if_high = F.when(F.col("next.high"), F.col("next.countdown"))
    onset = F.when(
        F.col("countdown") - F.col("next_high") <= horizon_micros, 1
    ).otherwise(0)
    labels = (
        reverse_order.with_running_max(flags_with_next, next_if_high, "next_high")
        .filter(F.col("countdown") - F.col("next.countdown") <= horizon_micros)
        .select("station_id", "polled_at", onset.alias("onset"))
    )
    calm_observations = observations.filter(F.col("wind_mph") <= threshold_mph)
    return skew_join(calm_observations, labels, ["station_id", "polled_at"])


def with_recent_weather(examples: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the latest prior hourly means (``last``) and their trailing averages (``recent``)."""
    hour = time_bucket_index(F.col("polled_at"), HOUR).alias("hour")
    measures = {
        "second": F.unix_seconds("polled_at"),
        "level": F.log1p("wind_mph"),
        "pressure": F.col("pressure_mb"),
    }
    lookback_window = (
        Window.partitionBy("station_id")
        .orderBy("hour")
        .rangeBetween(-_RECENT_HOURS, -1)
    )
    last_means = F.struct(
        *(
            F.last(name, ignorenulls=True).over(lookback_window).alias(name)
            for name in measures
        )
    )
    recent_means = F.struct(
        *(F.avg(name).over(lookback_window).alias(name) for name in measures)
    )
    lag_features = (
        observations.groupBy("station_id", hour)
        .agg(*(F.avg(value).alias(name) for name, value in measures.items()))
        .select(
            "station_id", "hour", last_means.alias("last"), recent_means.alias("recent")
        )
    )
    return skew_join(examples.select("*", hour), lag_features, ["station_id", "hour"])


def _feature_columns() -> dict[str, Column]:
    log_wind = F.log1p("wind_mph")
    poll_seconds = F.unix_seconds("polled_at")
    solar_angle = (
        2 * math.pi * (F.pmod(poll_seconds, F.lit(DAY)) / DAY + F.col("lon") / 360)
    )

    def compute_hourly_change(
        value: Column, lag_column: str, field: str, limit: float
    ) -> Column:
        elapsed_hours = F.greatest(
            (poll_seconds - F.col(f"{lag_column}.second")) / HOUR, F.lit(0.5)
        )
        return clamp(
            (value - F.col(f"{lag_column}.{field}")) / elapsed_hours, -limit, limit
        )

    return {
        "wind": F.col("wind_mph"),
        "level": log_wind,
        "latest wind trend": compute_hourly_change(log_wind, "last", "level", 1.0),
        "wind trend": compute_hourly_change(log_wind, "recent", "level", 1.0),
        "latest pressure tendency": compute_hourly_change(
            F.col("pressure_mb"), "last", "pressure", 5.0
        ),
        "pressure tendency": compute_hourly_change(
            F.col("pressure_mb"), "recent", "pressure", 5.0
        ),
        "morning": F.sin(solar_angle),
        "night": F.cos(solar_angle),
    }


def predict_high_wind_onset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    training_end: datetime = TRAINING_END,
    horizon_seconds: int = 3 * HOUR,
) -> DataFrame:
    """Predict the high-wind onset probability for each calm observation from ``training_end`` on.

    Fits a logistic regression on wind speed, wind trend, pressure tendency and local time of day.
    To avoid leakage, examples whose horizon reaches ``training_end`` are excluded from training.
    """
    work_path = resolve_work_folder(spark, work_dir)
    current = F.col("obs_current")
    lon = F.col("obs_location.lon")
    flattened = read_table(spark, data_dir, "observations").select(
        *POLL_COLUMNS,
        "obs_current.wind_mph",
        null_if_out_of_range(current, "pressure_mb").alias("pressure_mb"),
        F.when(lon.between(-180, 180), lon).alias("lon"),
    )
    observations = materialize(
        deduplicate_rows(flattened.filter(is_plausible_wind(F.col("wind_mph"))))
    )
    labelled = with_onset(observations, settings.threshold_mph, horizon_seconds)
    features = _feature_columns()
    examples = materialize(with_recent_weather(labelled, observations))
    examples = examples.select(*POLL_COLUMNS, "onset", feature_vector(features))

    poll_seconds = F.unix_seconds("polled_at")
    cutoff = datetime_to_seconds(training_end)
    train_df = examples.filter(poll_seconds + horizon_seconds < cutoff).withColumn(
        "label", F.col("onset")
    )
    # With so few features, the IRLS (Newton) solver needs far fewer passes than gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, weightCol="weight", tol=0.01
    )
    model = fit_and_save(
        regression, with_prior_examples(train_df, len(features), 0.0, 1.0), work_path
    )

    predictions = model.transform(examples.filter(poll_seconds >= cutoff)).select(
        "poll_id", "station_id", "onset", F.col("prediction").alias("probability")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="onset"
    )
    metrics = {
        "area_under_roc": F.lit(evaluator.evaluate(predictions)),
        "mean_squared_error": F.avg((F.col("probability") - F.col("onset")) ** 2),
    }
    report_quality(predictions, metrics, work_path)
    return predictions
