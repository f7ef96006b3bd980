"""Forecast each station's hourly mean wind speed a few hours ahead."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, datetime_to_seconds, seconds_to_timestamp_ntz
from gustline.functions.numbers import clamp
from gustline.functions.wind import MAX_WIND_MPH
from gustline.operators.readings import clean_readings, reading_hour
from gustline.plans.models.training import (
    TRAINING_END,
    feature_vector,
    fit_and_save,
    report_quality,
    with_prior_examples,
)
from gustline.session import materialize, resolve_work_folder
from gustline.sources.tables import read_table

_RECENT_HOURS = 3


def build_forecast_examples(readings: DataFrame, lead_hours: int) -> DataFrame:
    """Return each target ``hour`` with its ``actual_mph`` and features as of its base hour's end.

    ``level`` is ln(1 + wind); averaging on the log scale limits the influence of spikes. Window
    functions run on one row per station and hour, regardless of reporting frequency.
    """
    log_wind = F.log1p("wind_mph")
    lead_seconds = lead_hours * HOUR
    station_window = Window.partitionBy("station_id").orderBy("hour")
    recent_window = station_window.rangeBetween(-(_RECENT_HOURS - 1) * HOUR, 0)
    return (
        readings.groupBy("station_id", reading_hour())
        .agg(
            F.avg("wind_mph").alias("base_mph"),
            F.avg(log_wind).alias("level"),
            F.max_by(log_wind, "second").alias("last_level"),
        )
        .withColumn("recent_level", F.avg("level").over(recent_window))
        .withColumn(
            "actual_mph",
            F.max("base_mph").over(
                station_window.rangeBetween(lead_seconds, lead_seconds)
            ),
        )
        .withColumn("hour", F.col("hour") + lead_seconds)
        .filter(F.col("actual_mph").isNotNull())
    )


def forecast_wind(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    lead_hours: int = 3,
) -> DataFrame:
    """Fit the change in wind over ``lead_hours`` and forecast each hour from ``training_end`` on.

    A single ridge regression across all stations models mean reversion and recent trends. Its
    error is reported alongside that of a persistence (no-change) baseline.
    """
    work_path = resolve_work_folder(spark, work_dir)
    readings = clean_readings(read_table(spark, data_dir, "wind_history"))
    log_wind = F.col("level")
    features = {
        "level": log_wind,
        "trend within the hour": F.col("last_level") - log_wind,
        "trend over hours": log_wind - F.col("recent_level"),
    }
    examples = materialize(build_forecast_examples(readings, lead_hours))
    examples = examples.select("*", feature_vector(features))
    in_training_period = F.col("hour") + HOUR <= datetime_to_seconds(training_end)
    train_df = examples.filter(in_training_period).withColumn(
        "label", F.log1p("actual_mph") - log_wind
    )
    regression = LinearRegression(regParam=0.001, weightCol="weight", solver="normal")
    model = fit_and_save(
        regression, with_prior_examples(train_df, len(features), 0.0), work_path
    )

    predicted_mph = clamp(F.expm1(log_wind + F.col("prediction")), 0.0, MAX_WIND_MPH)
    forecasts = model.transform(examples.filter(~in_training_period)).select(
        "station_id",
        seconds_to_timestamp_ntz(F.col("hour")).alias("hour_start"),
        "base_mph",
        "actual_mph",
        predicted_mph.alias("predicted_mph"),
    )
    metrics = {
        "model_error": _rmsle("predicted_mph"),
        "baseline_error": _rmsle("base_mph"),
    }
    report_quality(forecasts, metrics, work_path)
    return forecasts


def _rmsle(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.log1p(prediction_column) - F.log1p("actual_mph")) ** 2))
