"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs write only to
their ``work_dir`` and never modify the data directory.
"""

from gustline.plans.alerts.audits import (
    audit_past_alerts,
    missed_high_wind,
    threshold_backtest,
)
from gustline.plans.alerts.context import alert_weather_context
from gustline.plans.alerts.delivery import alert_delivery_report, deliver_pending_alerts
from gustline.plans.alerts.digest import recipient_daily_digest
from gustline.plans.alerts.pressure import pressure_falls
from gustline.plans.alerts.skill import alert_skill
from gustline.plans.alerts.trace import trace_polls_to_mail
from gustline.plans.climate.daily import wind_daily_rollup, windiest_stations
from gustline.plans.climate.series import (
    high_wind_episodes,
    resample_wind,
    rolling_wind,
    time_above_threshold,
)
from gustline.plans.climate.weather import daily_weather_summary, wind_rose
from gustline.plans.estimates.key_filter import approx_stored_key_filter
from gustline.plans.estimates.percentiles import (
    approx_delay_percentiles,
    approx_wind_percentiles,
)
from gustline.plans.ingest.archive import (
    backfill_history,
    merge_observation_archive,
    observations_to_cells,
)
from gustline.plans.ingest.documents import load_saved_responses, parse_observations
from gustline.plans.ingest.republish import republish_history, republish_lost_polls
from gustline.plans.ingest.requests import build_request_urls
from gustline.plans.ingest.stamps import stamp_station_time
from gustline.plans.models.exposure import station_exposure_factors
from gustline.plans.models.faults import detect_faulty_stations
from gustline.plans.models.forecast import forecast_wind
from gustline.plans.models.gusts import impute_missing_gusts
from gustline.plans.models.onset import predict_high_wind_onset
from gustline.plans.models.regimes import cluster_weather_regimes
from gustline.plans.models.weibull import weibull_wind_fit
from gustline.plans.network.filling import fill_silent_stations
from gustline.plans.network.neighbours import neighbour_check, upwind_stations
from gustline.plans.network.stations import merge_duplicate_stations, nearest_stations
from gustline.plans.network.storms import storm_systems
from gustline.plans.network.wind_map import hourly_wind_map
from gustline.plans.quality.drift import response_schema_drift
from gustline.plans.quality.masts import compare_feeds_with_masts
from gustline.plans.quality.observations import validate_observations
from gustline.plans.quality.polls import clock_change_collisions, poll_health_hourly
from gustline.plans.quality.sensors import stuck_sensors, wind_spikes
from gustline.plans.quality.topic import (
    consumer_lag,
    station_completeness,
    topic_offset_audit,
)
from gustline.plans.upkeep.cells import (
    cells_to_readings,
    compact_cells,
    export_cells_to_store,
    reconcile_history_cells,
)
from gustline.plans.upkeep.history import (
    compact_history,
    reflag_history,
    rekey_history_utc,
)
from gustline.plans.upkeep.preview import preview_newest_readings
from gustline.plans.upkeep.repairs import (
    repair_history_times,
    restore_history_from_cells,
)
from gustline.plans.upkeep.retention import downsample_old_history
from gustline.plans.upkeep.retirement import retire_unlisted_stations

__all__ = [
    "alert_delivery_report",
    "alert_skill",
    "alert_weather_context",
    "approx_delay_percentiles",
    "approx_stored_key_filter",
    "approx_wind_percentiles",
    "audit_past_alerts",
    "backfill_history",
    "build_request_urls",
    "cells_to_readings",
    "clock_change_collisions",
    "cluster_weather_regimes",
    "compact_cells",
    "compact_history",
    "compare_feeds_with_masts",
    "consumer_lag",
    "daily_weather_summary",
    "deliver_pending_alerts",
    "detect_faulty_stations",
    "downsample_old_history",
    "export_cells_to_store",
    "fill_silent_stations",
    "forecast_wind",
    "high_wind_episodes",
    "hourly_wind_map",
    "impute_missing_gusts",
    "load_saved_responses",
    "merge_duplicate_stations",
    "merge_observation_archive",
    "missed_high_wind",
    "nearest_stations",
    "neighbour_check",
    "observations_to_cells",
    "parse_observations",
    "poll_health_hourly",
    "predict_high_wind_onset",
    "pressure_falls",
    "preview_newest_readings",
    "recipient_daily_digest",
    "reconcile_history_cells",
    "reflag_history",
    "rekey_history_utc",
    "repair_history_times",
    "republish_history",
    "republish_lost_polls",
    "resample_wind",
    "response_schema_drift",
    "restore_history_from_cells",
    "retire_unlisted_stations",
    "rolling_wind",
    "stamp_station_time",
    "station_completeness",
    "station_exposure_factors",
    "storm_systems",
    "stuck_sensors",
    "threshold_backtest",
    "time_above_threshold",
    "topic_offset_audit",
    "trace_polls_to_mail",
    "upwind_stations",
    "validate_observations",
    "weibull_wind_fit",
    "wind_daily_rollup",
    "wind_rose",
    "wind_spikes",
    "windiest_stations",
]
