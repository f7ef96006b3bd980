"""Shared ML utilities: the train/test cutoff, model fitting, persistence and evaluation."""

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.sources.folders import publish

log = logging.getLogger(__name__)

# Models are trained on data before this cutoff and evaluated on data at or after it.
TRAINING_END = datetime(2024, 10, 26)


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the ``features`` vector. Each feature is defined so nulls can be imputed with 0."""
    values = (
        F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()
    )
    return array_to_vector(F.array(*values)).alias("features")


def with_prior_examples(
    training_df: DataFrame, feature_count: int, *labels: float
) -> DataFrame:
    """Add one example with negligible weight per label, so fitting succeeds on empty input."""
    prior_df = training_df.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), feature_count)).alias("features"),
        F.explode(F.lit(list(labels))).alias("label"),
        F.lit(1e-6).alias("weight"),
    )
    return training_df.select(
        "features", "label", F.lit(1.0).alias("weight")
    ).unionByName(prior_df)


def fit_and_save(estimator: Estimator, training_df: DataFrame, work_dir: str) -> Model:
    """Fit a model, save it to a new folder under ``models``, and return the reloaded model."""
    model = estimator.fit(training_df)
    path = f"{work_dir}/models/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.write().session(training_df.sparkSession).save(path)
    return type(model).read().session(training_df.sparkSession).load(path)


def report_quality(
    predictions: DataFrame, metrics: Mapping[str, Column], work_dir: str
) -> None:
    """Aggregate the predictions into one row of evaluation metrics, then write and log it."""
    metrics_df = predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    log.info(
        "Model quality: %s", publish(metrics_df, f"{work_dir}/quality").first().asDict()
    )
