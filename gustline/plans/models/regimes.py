"""Cluster observations into weather regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.polls import get_valid_observations
from gustline.plans.models.training import feature_vector, fit_and_save
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

_FIELDS = ("wind_mph", "temp_c", "humidity", "cloud", "pressure_mb")


def cluster_weather_regimes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    num_regimes: int = 6,
) -> DataFrame:
    """Cluster observations with k-means on standardised features to identify high-wind regimes.

    Writes each regime's size, feature means and high-wind rate. Returns the cluster assignments.
    """
    work_path = resolve_work_folder(spark, work_dir)
    valid_df = materialize(
        get_valid_observations(read_table(spark, data_dir, "observations"), *_FIELDS)
    )
    feature_stats = valid_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in _FIELDS)
    ).first()
    scaled_features = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in feature_stats.asDict().items()
    }
    features_df = valid_df.select("*", feature_vector(scaled_features))
    if valid_df.isEmpty():
        assignments = features_df.withColumn("regime", F.lit(0))
    else:
        k_means = KMeans(k=num_regimes, predictionCol="regime", seed=1, tol=0.01)
        assignments = fit_and_save(k_means, features_df, work_path).transform(
            features_df
        )

    profiles = assignments.groupBy("regime").agg(
        F.count("*").alias("observations"),
        *(F.avg(name).alias(f"mean_{name}") for name in _FIELDS),
        F.avg((F.col("wind_mph") > settings.threshold_mph).cast("int")).alias(
            "high_share"
        ),
    )
    publish(profiles, f"{work_path}/regimes")
    return assignments.select("poll_id", "station_id", "regime")
