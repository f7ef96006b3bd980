"""Rank stations for inspection by their anomaly score relative to the rest of the network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import DAY
from gustline.functions.wind import is_plausible_wind
from gustline.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    find_neighbourhoods,
    get_located_stations,
)
from gustline.operators.readings import clean_readings, reading_hour
from gustline.operators.rows import union_all
from gustline.operators.sequences import with_global_rank
from gustline.plans.network.neighbours import MIN_NEIGHBOURS, with_neighbours_median
from gustline.plans.quality.observations import violated_rules
from gustline.plans.quality.polls import STALE_AFTER_SECONDS
from gustline.plans.quality.sensors import find_stuck_runs, with_spikes
from gustline.session import materialize, resolve_work_folder
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

# Minimum spread for each symptom. The rarer symptoms are zero at most stations, so without this
# floor a single spike would have an infinite anomaly score.
SYMPTOMS = {
    "impossible_winds": 0.01,
    "spikes": 0.005,
    "stuck": 0.02,
    "disagreement": 0.03,
    "drift": 0.03,
    "broken_documents": 0.03,
    "frozen_feed": 0.03,
}

# Pseudocount added to each rate's denominator, so a small sample cannot flag a station as faulty.
_SMOOTHING_COUNT = 20
_MIN_COMPARED_HOURS = 24
# In a normal distribution, the 84th percentile lies one standard deviation above the median.
_ONE_SIGMA_QUANTILE = 0.84


def detect_faulty_stations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    score_threshold: float = 5.0,
) -> DataFrame:
    """Estimate a baseline for each fault symptom and rank stations by their highest anomaly score.

    There are no labels, so the baseline is the network-wide median and spread, which are robust to
    a minority of faulty stations. The ``score`` is a robust z-score: the number of spreads above
    the median. The baselines and all symptom values are written out to support inspections.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table_names = ("wind_history", "observations", "stations")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    symptoms = publish(compute_station_symptoms(*tables), f"{work_path}/symptoms")

    median, upper_quantile = (
        F.percentile_approx("value", q) for q in (0.5, _ONE_SIGMA_QUANTILE)
    )
    min_spreads = F.map_from_arrays(
        F.lit(list(SYMPTOMS)), F.lit(list(SYMPTOMS.values()))
    )
    baselines = symptoms.groupBy("symptom").agg(
        median.alias("usual"),
        F.greatest(upper_quantile - median, min_spreads[F.col("symptom")]).alias(
            "spread"
        ),
    )
    z_score = F.greatest(
        (F.col("value") - F.col("usual")) / F.col("spread"), F.lit(0.0)
    )
    worst_symptom = F.max(F.struct(z_score.alias("score"), "symptom", "value"))
    scored = materialize(
        symptoms.join(publish(baselines, f"{work_path}/norms"), "symptom")
        .groupBy("station_id")
        .agg(worst_symptom.alias("worst"))
        .select("station_id", "worst.*")
    )
    ranked = with_global_rank(scored, [F.desc("score"), "station_id"], "place")
    return ranked.select(
        "place",
        "station_id",
        (F.col("score") >= score_threshold).alias("faulty"),
        "score",
        F.col("symptom").alias("worst_symptom"),
        F.col("value").alias("symptom_value"),
    )


def compute_station_symptoms(
    history: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return non-null symptom metrics in long format: ``station_id``, ``symptom`` and ``value``."""
    history = history.filter(F.col("station_id").isNotNull())
    flagged = with_spikes(clean_readings(history))
    readings = materialize(
        flagged.select("station_id", "second", "wind_mph", "is_spike")
    )
    wide_dfs = (
        _compute_sensor_symptoms(history, readings),
        _compute_neighbour_symptoms(readings, stations),
        _compute_document_symptoms(observations),
    )
    long_dfs = (df.unpivot("station_id", None, "symptom", "value") for df in wide_dfs)
    return union_all(long_dfs).filter(F.col("value").isNotNull())


def _smoothed_rate(count: Column, total: Column) -> Column:
    return F.coalesce(count, F.lit(0)) / (total + _SMOOTHING_COUNT)


def _compute_sensor_symptoms(history: DataFrame, readings: DataFrame) -> DataFrame:
    indicator_dfs = [
        history.select(
            "station_id", (~is_plausible_wind(F.col("wind_mph"))).alias("impossible")
        ),
        readings.select("station_id", "is_spike"),
        find_stuck_runs(readings).select(
            "station_id", F.col("readings").alias("stuck")
        ),
    ]
    return (
        union_all(indicator_dfs)
        .groupBy("station_id")
        .agg(
            _smoothed_rate(F.count_if("impossible"), F.count("impossible")).alias(
                "impossible_winds"
            ),
            _smoothed_rate(F.count_if("is_spike"), F.count("is_spike")).alias("spikes"),
            _smoothed_rate(F.sum("stuck"), F.count("is_spike")).alias("stuck"),
        )
    )


def _compute_neighbour_symptoms(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the trend and residual spread of each station's log wind ratio to its neighbours.

    Exposure only adds a constant offset. Spikes are excluded because they are a separate symptom.
    """
    hourly_means = materialize(
        readings.filter(~F.col("is_spike"))
        .groupBy("station_id", reading_hour())
        .agg(F.round(F.avg("wind_mph"), 1).alias("own_mph"))
    )
    neighbourhoods = find_neighbourhoods(
        get_located_stations(stations), NEIGHBOUR_RADIUS_M
    )
    log_ratio = F.log1p("own_mph") - F.log1p("median_mph")
    days = F.col("hour") / DAY
    slope = F.regr_slope(log_ratio, days)
    residual_stddev = F.sqrt(
        F.greatest(
            F.var_pop(log_ratio) - slope * F.covar_pop(log_ratio, days), F.lit(0.0)
        )
    )
    has_enough_hours = F.count("*") >= _MIN_COMPARED_HOURS
    return (
        with_neighbours_median(hourly_means, "own_mph", neighbourhoods)
        # With fewer neighbours, a discrepancy cannot be attributed to a specific station.
        .filter(F.col("neighbours") >= MIN_NEIGHBOURS)
        .groupBy("station_id")
        .agg(
            F.when(has_enough_hours, residual_stddev).alias("disagreement"),
            F.when(has_enough_hours, F.abs(slope)).alias("drift"),
        )
    )


def _compute_document_symptoms(observations: DataFrame) -> DataFrame:
    age_seconds = F.try_subtract(
        F.unix_seconds("polled_at"), "obs_current.last_updated_epoch"
    )
    is_invalid = F.size(violated_rules()) > 0
    is_stale = age_seconds > STALE_AFTER_SECONDS
    return (
        observations.select(
            "poll_id",
            "station_id",
            is_invalid.alias("broken"),
            is_stale.alias("frozen"),
        )
        .distinct()
        .groupBy("station_id")
        .agg(
            _smoothed_rate(F.count_if("broken"), F.count("*")).alias(
                "broken_documents"
            ),
            _smoothed_rate(F.count_if("frozen"), F.count("*")).alias("frozen_feed"),
        )
    )
