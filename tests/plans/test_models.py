"""Check exact fits against brute force, and trained models against baselines on held-out data."""

import math
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from gustline import plans
from gustline.plans.models import exposure
from gustline.plans.models.weibull import fit_weibull
from gustline.statements import load_statement
from tests.support.compare import assert_same_rows, query, collect_sorted_rows
from tests.support.tables import at, format_london_time, make_reading

CUTOFF = datetime(2024, 10, 26)
VALID_OBSERVATIONS_SQL = (
    "SELECT DISTINCT * FROM observations WHERE obs_current.wind_mph BETWEEN 0 AND 200"
)
# All edge-case observations fall after the default training cutoff.
EDGE_CASE_CUTOFF = datetime(2024, 10, 27, 2)


def query_as_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return query(data_dir, sql).to_pandas()


def fit_weibull_by_bisection(winds: np.ndarray) -> tuple[float, float]:
    normalised = winds / winds.max()
    low = 1e-3
    high = 1e4
    for _ in range(200):
        shape = (low + high) / 2
        slope = (
            np.average(np.log(normalised), weights=normalised**shape)
            - np.log(normalised).mean()
        )
        low, high = (shape, high) if slope < 1 / shape else (low, shape)
    return shape, winds.max() * np.mean(normalised**shape) ** (1 / shape)


def test_weibull_fit(spark, awkward):
    readings = query_as_pandas(awkward, load_statement("clean_readings")).query(
        "wind_mph > 0"
    )
    expected = []
    for station, winds in readings.groupby("station_id")["wind_mph"]:
        if len(winds) >= 30 and winds.nunique() >= 5:
            shape, scale = fit_weibull_by_bisection(winds.to_numpy())
            p99 = scale * math.log(100) ** (1 / shape)
            expected.append((station, len(winds), shape, scale, p99))
    assert len(expected) > 40
    assert_same_rows(
        collect_sorted_rows(plans.weibull_wind_fit(spark, awkward)), expected, 1e-8
    )


def fit_exposures_by_least_squares(data_dir: str) -> list[tuple]:
    regions = query_as_pandas(
        data_dir, "SELECT station_id, country, region_name FROM stations"
    )
    hourly_winds = query_as_pandas(data_dir, load_statement("hourly_winds")).merge(
        regions
    )
    expected = []
    for _, region in hourly_winds.groupby(["country", "region_name"]):
        station_dummies = pd.get_dummies(region["station_id"], dtype=float)
        design = np.hstack(
            [station_dummies, pd.get_dummies(region["hour_start"], dtype=float)]
        )
        penalty = np.eye(station_dummies.shape[1], design.shape[1])
        targets = np.append(np.log1p(region["mean_mph"]), np.zeros(len(penalty)))
        solution = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
        expected += zip(
            station_dummies.columns, station_dummies.sum().astype(int), np.exp(solution)
        )
    return expected


@pytest.mark.parametrize("stations_per_tile", [256, 3])
def test_exposure_matches_least_squares_fit(
    spark, awkward, monkeypatch, stations_per_tile
):
    monkeypatch.setattr(
        "gustline.plans.models.exposure.STATIONS_PER_TILE", stations_per_tile
    )
    job_group = f"exposure in tiles of {stations_per_tile}"
    spark.sparkContext.setJobGroup(job_group, job_group)
    exposures = collect_sorted_rows(plans.station_exposure_factors(spark, awkward))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) < 70
    assert_same_rows(exposures, fit_exposures_by_least_squares(awkward), 1e-8)


def test_exposure_fit_packs_small_regions_into_one_state_row(spark, data, monkeypatch):
    rng = np.random.default_rng(0)
    times = [
        "1969-12-31 23:00:00",
        *(format_london_time(at(3600 * hour)) for hour in range(5)),
    ]
    keys = [
        (station, time)
        for station in range(120)
        for time in times
        if rng.random() < 0.7
    ]
    data.add(
        "wind_history",
        [make_reading(station, rng.uniform(0, 30), time) for station, time in keys],
    )
    station_regions = [
        (0, "alone"),
        *((station, str(station % 40)) for station in range(120)),
    ]
    rows = [
        {"station_id": station, "country": "A", "region_name": region}
        for station, region in station_regions
    ]
    data.add("stations", rows)
    original_counted = exposure._counted
    state_row_counts = []

    def record_state_row_count(state_df):
        state_df, unconverged = original_counted(state_df)
        state_row_counts.append(state_df.count())
        return state_df, unconverged

    monkeypatch.setattr(exposure, "_counted", record_state_row_count)
    exposures = collect_sorted_rows(plans.station_exposure_factors(spark, data.path))
    assert set(state_row_counts) == {1}
    assert_same_rows(exposures, fit_exposures_by_least_squares(data.path), 1e-8)


def test_weibull_fit_converges_without_overflow_on_near_zero_wind(spark, data):
    winds = [1e-310, *(1.0 + i % 9 for i in range(39))]
    rows = [
        make_reading(1, wind, f"2024-01-01 10:{minute:02d}:00")
        for minute, wind in enumerate(winds)
    ]
    ((shape,),) = collect_sorted_rows(
        plans.weibull_wind_fit(spark, data.add("wind_history", rows)), "shape"
    )
    log_winds = np.log(winds)
    assert np.average(
        log_winds, weights=np.exp(shape * log_winds)
    ) - log_winds.mean() == pytest.approx(1 / shape)
    with pytest.raises(ValueError, match="finite"), np.errstate(all="ignore"):
        fit_weibull(np.array([0, 1, np.inf]), np.ones(3))


def test_forecast_covers_all_examples_in_edge_case_data(spark, awkward):
    forecasts = plans.forecast_wind(spark, awkward).toArrow()
    examples_sql = f"""
        WITH hours AS ({load_statement("hourly_winds")})
        SELECT h.station_id, h.hour_start, b.mean_mph AS base_mph, h.mean_mph AS actual_mph
        FROM hours h JOIN hours b
            ON b.station_id = h.station_id AND b.hour_start = h.hour_start - INTERVAL 3 HOUR
        WHERE h.hour_start >= '{CUTOFF}'"""
    expected = query(awkward, examples_sql)
    assert_same_rows(
        collect_sorted_rows(forecasts, *expected.column_names),
        collect_sorted_rows(expected),
    )
    assert all(0 <= wind <= 200 for wind in forecasts["predicted_mph"].to_pylist())


def test_forecast_beats_persistence_baseline(spark, recorded, work):
    forecasts = plans.forecast_wind(spark, recorded, work).toPandas()
    log_winds = np.log1p(forecasts[["predicted_mph", "base_mph", "actual_mph"]])
    model_rmsle, baseline_rmsle, _ = np.sqrt(
        (log_winds.sub(log_winds["actual_mph"], axis=0) ** 2).mean(skipna=False)
    )
    assert model_rmsle <= 0.98 * baseline_rmsle
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(f"{work}/quality/version-*")),
        [(model_rmsle, baseline_rmsle)],
    )


def test_forecast_does_not_leak_data_after_base_hour(spark, data):
    start = CUTOFF.replace(tzinfo=UTC)
    times = [f"{at(3600 * hour, start):%Y-%m-%d %H:%M}" for hour in range(-60, 6)]
    rows = [
        make_reading(1, 8 + 5 * math.sin(n / 4), f"{time}:00")
        for n, time in enumerate(times)
    ]
    before = collect_sorted_rows(
        plans.forecast_wind(spark, data.add("wind_history", rows)), "predicted_mph"
    )
    data.add(
        "wind_history", [make_reading(1, 150.0, f"{time}:30") for time in times[-3:]]
    )
    assert_same_rows(
        collect_sorted_rows(plans.forecast_wind(spark, data.path), "predicted_mph"),
        before,
    )


def load_onset_examples(data_dir: str, cutoff: datetime) -> pd.DataFrame:
    sql = f"""
        WITH used AS ({VALID_OBSERVATIONS_SQL})
        SELECT now.poll_id, now.station_id, now.polled_at >= '{cutoff}+00' AS held_out,
            max(later.obs_current.wind_mph > 8)::INT AS onset
        FROM used now JOIN used later ON later.station_id = now.station_id
            AND later.polled_at > now.polled_at
            AND later.polled_at <= now.polled_at + INTERVAL 3 HOUR
        WHERE now.obs_current.wind_mph <= 8
        GROUP BY ALL"""
    return query_as_pandas(data_dir, sql)


def test_onset_labels_on_edge_case_data(spark, awkward):
    predictions = plans.predict_high_wind_onset(
        spark, awkward, training_end=EDGE_CASE_CUTOFF
    ).toArrow()
    expected = (
        load_onset_examples(awkward, EDGE_CASE_CUTOFF)
        .query("held_out")
        .drop(columns="held_out")
    )
    assert_same_rows(
        collect_sorted_rows(predictions, *expected), expected.itertuples(index=False)
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_onset_probabilities_beat_base_rate(spark, recorded):
    predictions = plans.predict_high_wind_onset(spark, recorded).toPandas()
    base_rate = (
        load_onset_examples(recorded, CUTOFF).query("not held_out")["onset"].mean()
    )
    onset = predictions["onset"].to_numpy()
    probability = predictions["probability"].to_numpy()
    assert np.mean(probability[onset == 1][:, None] > probability[onset == 0]) >= 0.72
    assert np.mean((probability - onset) ** 2) <= 0.95 * np.mean(
        (base_rate - onset) ** 2
    )


def load_labeled_gusts(data_dir: str, cutoff: datetime) -> pd.DataFrame:
    sql = f"""
        SELECT poll_id, obs_current.wind_mph AS wind,
            if(obs_current.gust_mph BETWEEN wind AND 300, obs_current.gust_mph, NULL) AS gust,
            gust IS NOT NULL AND polled_at < '{cutoff}+00' AS learned
        FROM ({VALID_OBSERVATIONS_SQL})"""
    return query_as_pandas(data_dir, sql)


def test_gust_estimates_beat_fixed_factor_baseline(spark, recorded):
    estimates = plans.impute_missing_gusts(spark, recorded).toPandas().dropna()
    training_set = load_labeled_gusts(recorded, CUTOFF).query("learned")
    baseline = (
        estimates["wind_mph"] * training_set["gust"].sum() / training_set["wind"].sum()
    )
    gust = estimates["gust_mph"]
    assert (estimates["estimated_mph"] - gust).abs().mean() <= 0.8 * (
        baseline - gust
    ).abs().mean()


def test_missing_gusts_are_imputed_and_flagged(spark, awkward, work):
    estimates = plans.impute_missing_gusts(
        spark, awkward, work, EDGE_CASE_CUTOFF
    ).toPandas()
    gusts = load_labeled_gusts(awkward, EDGE_CASE_CUTOFF)
    assert sorted(estimates["poll_id"]) == sorted(gusts.query("not learned")["poll_id"])
    assert estimates["estimated_mph"].between(estimates["wind_mph"], 300).all()
    archive_df = spark.read.parquet(f"{work}/archive/version-*")
    imputed_df = archive_df.where(
        "gust_is_estimate AND obs_current.gust_mph >= obs_current.wind_mph"
    )
    assert collect_sorted_rows(imputed_df, "poll_id") == sorted(
        zip(gusts[gusts["gust"].isna()]["poll_id"])
    )


def test_regime_clusters_are_compact_and_well_separated(spark, recorded, work):
    sql = f"""
        SELECT poll_id, wind_mph, temp_c, humidity, cloud, pressure_mb
        FROM (SELECT poll_id, obs_current.* FROM ({VALID_OBSERVATIONS_SQL}))
        WHERE temp_c BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
            AND cloud BETWEEN 0 AND 100 AND pressure_mb BETWEEN 850 AND 1100"""
    features = query_as_pandas(recorded, sql).set_index("poll_id").sort_index()
    assignments = plans.cluster_weather_regimes(spark, recorded, work).toPandas()
    regime = assignments.set_index("poll_id").sort_index()["regime"]
    assert regime.index.equals(features.index)

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(regime).mean().loc[range(6)].to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[range(len(regime)), regime].sum() <= 0.55 * points.size
    assert np.mean(squared_distances.argmin(axis=1) == regime) >= 0.9
    profiles_df = spark.read.parquet(f"{work}/regimes/version-*")
    assert (
        dict(collect_sorted_rows(profiles_df, "regime", "observations"))
        == regime.value_counts().to_dict()
    )


def test_clustering_recovers_synthetic_regimes_and_skips_invalid_rows(spark, data):
    rng = np.random.default_rng(0)
    centroids = [(wind, temp) for wind in (2, 30) for temp in (-20, 5, 30)]

    def make_observation(poll_id: int, **overrides) -> dict:
        wind, temp = rng.normal(centroids[poll_id % 6], 0.2)
        defaults = {
            "wind_mph": wind,
            "temp_c": temp,
            "humidity": 50,
            "cloud": 0,
            "pressure_mb": 1000,
        }
        poll = {"poll_id": poll_id, "station_id": 1, "polled_at": at(poll_id)}
        return poll | {"obs_current": defaults | overrides}

    valid_rows = [make_observation(poll_id) for poll_id in range(300)]
    invalid_rows = [
        make_observation(300, wind_mph=math.nan),
        make_observation(301, humidity=255),
        make_observation(302, cloud=None),
    ]
    data_dir = data.add("observations", [*valid_rows, *valid_rows[:9], *invalid_rows])
    assignments = collect_sorted_rows(
        plans.cluster_weather_regimes(spark, data_dir), "poll_id", "regime"
    )
    assert sorted(regime for _, regime in assignments[:6]) == list(range(6))
    assert assignments == [
        (poll_id, assignments[poll_id % 6][1]) for poll_id in range(300)
    ]


def test_stations_with_injected_faults_rank_first(spark, data):
    rng = np.random.default_rng(0)
    faults = {
        "spikes": lambda hour, wind: wind + 60 * (hour % 9 == 4),
        "stuck": lambda hour, wind: 9.0 if 20 < hour < 60 else wind,
        "drift": lambda hour, wind: wind * math.exp(hour / 60 - 1),
        "impossible_winds": lambda hour, wind: -9999.0 if hour % 3 == 0 else wind,
    }
    sensors = [*faults.values(), *[lambda hour, wind: wind] * 26]
    rows = []
    for hour in range(96):
        for station, sensor in enumerate(sensors):
            wind = (9 + 3 * math.sin(hour / 7)) * (0.7 + station / 40) + rng.normal(
                0, 0.3
            )
            rows.append(
                make_reading(
                    station,
                    round(sensor(hour, wind), 1),
                    format_london_time(at(3600 * hour)),
                )
            )
    stations = [
        {"station_id": n, "lat": 50 + n / 500, "lon": 0.0} for n in range(len(sensors))
    ]
    data_dir = data.add_all(
        {"wind_history": rows, "stations": stations, "observations": []}
    )

    ranking = (
        plans.detect_faulty_stations(spark, data_dir).toPandas().sort_values("place")
    )
    assert list(ranking["place"]) == list(range(1, 31))
    assert list(ranking["faulty"]) == [True] * 4 + [False] * 26
    assert dict(zip(ranking["station_id"][:4], ranking["worst_symptom"])) == dict(
        enumerate(faults)
    )
