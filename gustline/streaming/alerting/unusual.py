"""Detect wind speed anomalies relative to each station's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.wind import is_plausible_wind
from gustline.operators.joins import skew_join
from gustline.operators.messages import get_wind_readings
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources import files
from gustline.sources.tables import read_table
from gustline.sources.topics import MessageFolder
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe

MIN_ROWS = 30
MIN_DISTINCT_WINDS = 5

_PROFILE_SCHEMA = "station_id bigint, mean double, deviation double"


def compute_wind_profiles(history: DataFrame) -> DataFrame:
    """Compute the ``mean`` and standard ``deviation`` of ln(1 + wind) per station.

    Stations with too few readings or distinct wind speeds are excluded.
    """
    log_wind = F.log1p("wind_mph")
    return (
        history.filter(
            F.col("station_id").isNotNull() & is_plausible_wind(F.col("wind_mph"))
        )
        .groupBy("station_id")
        .agg(
            F.avg(log_wind).alias("mean"),
            F.stddev_pop(log_wind).alias("deviation"),
            F.count("*").alias("rows"),
            F.count_distinct("wind_mph").alias("winds"),
        )
        .filter((F.col("rows") >= MIN_ROWS) & (F.col("winds") >= MIN_DISTINCT_WINDS))
        .drop("rows", "winds")
    )


def stream_unusual_wind(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Build each station's wind profile from its history, then flag outliers by z-score.

    Profiles are saved on the first run and never updated, so scores are consistent across restarts.
    """
    work_path = resolve_work_folder(spark, work_dir)
    files.write_once(
        compute_wind_profiles(read_table(spark, data_dir, "wind_history")),
        f"{work_path}/profiles",
    )
    profiles = files.read_folder(spark, f"{work_path}/profiles", _PROFILE_SCHEMA)
    anomalies = MessageFolder(
        spark, f"{work_path}/unusual", "wind_mph double, score double"
    )
    source = subscribe(spark, data_dir, work_path, settings)

    def detect_anomalies(readings: DataFrame) -> DataFrame:
        z_score = F.try_divide(F.log1p("wind_mph") - F.col("mean"), F.col("deviation"))
        scored = skew_join(readings, profiles, ["station_id"]).withColumn(
            "score", z_score
        )
        return source.without_repeats(scored.filter(F.abs("score") > z_threshold))

    def write_anomalies(batch: MicroBatch) -> None:
        anomalies.insert_missing(batch.rows)

    wind_readings = get_wind_readings(source.messages()).drop("local_time")
    source.job(
        wind_readings, write_anomalies, in_order=False, condense=detect_anomalies
    ).run()
    return anomalies.read().drop("broker_ts", "arrival_day")
