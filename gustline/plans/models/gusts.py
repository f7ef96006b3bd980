"""Impute missing or implausible gust speeds."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import datetime_to_seconds
from gustline.functions.numbers import clamp
from gustline.functions.wind import (
    KPH_PER_MPH,
    MAX_GUST_MPH,
    is_plausible_wind,
    is_plausible_gust,
)
from gustline.operators.polls import null_if_out_of_range
from gustline.plans.models.training import (
    TRAINING_END,
    feature_vector,
    fit_and_save,
    report_quality,
    with_prior_examples,
)
from gustline.session import materialize, resolve_work_folder
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

# Gust excess (gust - wind) is roughly proportional to wind plus this offset, so the label is
# normalised by that sum.
_STILL_AIR_MPH = 2.0
# A larger excess indicates a sensor fault, so clip the label to limit its influence on the fit.
_MAX_EXCESS = 3.0


def impute_missing_gusts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Impute missing or implausible gusts by regressing on wind, weather and time of day.

    Writes a copy of the archive with imputed rows flagged by ``gust_is_estimate``. Returns the
    estimates for observations not used in training, alongside the observed gust where valid.
    """
    work_path = resolve_work_folder(spark, work_dir)
    archive = materialize(
        read_table(spark, data_dir, "observations").dropDuplicates(["poll_id"])
    )
    current = F.col("obs_current")
    wind = current["wind_mph"]
    gust = current["gust_mph"]
    scale = F.when(is_plausible_wind(wind), wind + _STILL_AIR_MPH)
    has_valid_gust = F.coalesce(
        is_plausible_wind(wind) & is_plausible_gust(gust, wind), F.lit(False)
    )
    in_training_period = F.unix_seconds("polled_at") < datetime_to_seconds(training_end)
    features = {
        "stillness": 1 / scale,
        "daylight": null_if_out_of_range(current, "is_day") - 0.5,
        "cloud": null_if_out_of_range(current, "cloud") / 100 - 0.5,
        "humidity": null_if_out_of_range(current, "humidity") / 100 - 0.7,
        "rain": F.log1p(null_if_out_of_range(current, "precip_mm")),
        "sunshine": null_if_out_of_range(current, "uv"),
    }
    examples = archive.select("*", feature_vector(features))
    train_examples = examples.filter(has_valid_gust & in_training_period)
    train_df = train_examples.withColumn(
        "label", F.least((gust - wind) / scale, F.lit(_MAX_EXCESS))
    )
    regression = LinearRegression(regParam=0.0001, weightCol="weight", solver="normal")
    model = fit_and_save(
        regression, with_prior_examples(train_df, len(features), 0.0), work_path
    )

    estimate = F.col("estimated_mph")
    is_estimate = F.col("gust_is_estimate")
    predicted_mph = clamp(wind + F.col("prediction") * scale, wind, MAX_GUST_MPH)
    imputed_current = current.withField("gust_mph", estimate).withField(
        "gust_kph", estimate * KPH_PER_MPH
    )
    imputed_archive = (
        model.transform(examples)
        .withColumn("estimated_mph", F.when(scale.isNotNull(), predicted_mph))
        .withColumn("gust_is_estimate", estimate.isNotNull() & ~has_valid_gust)
        .withColumn(
            "obs_current", F.when(is_estimate, imputed_current).otherwise(current)
        )
        .drop("features", "prediction")
    )
    estimates = (
        publish(imputed_archive, f"{work_path}/archive")
        .filter(estimate.isNotNull() & (is_estimate | ~in_training_period))
        .withColumns({"wind_mph": wind, "gust_mph": F.when(~is_estimate, gust)})
        .select("poll_id", "station_id", "wind_mph", "gust_mph", "estimated_mph")
    )
    baseline_gust_factor = F.lit(
        train_examples.agg(F.try_divide(F.sum(gust), F.sum(wind))).first()[0]
    )
    metrics = {
        "model_error": F.avg(F.abs(estimate - F.col("gust_mph"))),
        "baseline_error": F.avg(
            F.abs(F.col("wind_mph") * baseline_gust_factor - F.col("gust_mph"))
        ),
    }
    report_quality(estimates, metrics, work_path)
    return estimates
