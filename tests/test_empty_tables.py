"""Test that jobs succeed on empty input tables, as in a new deployment."""

import pytest

from gustline import plans, streaming
from gustline.schemas import TABLE_SCHEMAS
from tests.support.parallel import run_selected_jobs
from tests.support.tables import DataFolder

# load_saved_responses reads files instead of tables, and poll_live_service runs indefinitely.
EXCLUDED_JOBS = {"load_saved_responses", "poll_live_service"}
EMPTY_INPUT_ROW_COUNTS = {"threshold_backtest": 7, "approx_distinct_keys": 1}


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    data_dir = DataFolder(tmp_path_factory.mktemp("empty")).add_all(
        {name: [] for name in TABLE_SCHEMAS}
    )
    return run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize(
    "name", sorted({*plans.__all__, *streaming.__all__} - EXCLUDED_JOBS)
)
def test_job_handles_empty_input(empty_runs, name):
    assert empty_runs[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
