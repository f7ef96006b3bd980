"""Test that every job expressible in SQL matches its reference SQL statement."""

import pytest

from gustline.catalog import JOBS
from gustline.statements import list_statement_files
from tests.support.compare import assert_matches_reference_sql
from tests.support.parallel import run_selected_jobs

JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & list_statement_files().keys())


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward):
    return run_selected_jobs(request, spark, awkward)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_data(awkward_runs, awkward, name):
    assert_matches_reference_sql(awkward_runs[name].result(), name, awkward)


@pytest.mark.parametrize("name", ["produce_wind_messages", "consume_to_cells"])
def test_matches_reference_sql_on_recorded_data(spark, recorded, name):
    assert_matches_reference_sql(JOBS[name](spark, recorded), name, recorded)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "alert_weather_context",
        "audit_past_alerts",
        "consume_validated_history",
        "consumer_lag",
        "resume_history_consumer",
        "retire_unlisted_stations",
        "route_alerts_by_rule",
        "station_completeness",
        "stream_alert_raise_clear",
        "trace_polls_to_mail",
    ],
)
def test_matches_reference_sql_with_broadcast_disabled(spark, awkward, name):
    assert_matches_reference_sql(JOBS[name](spark, awkward), name, awkward)
