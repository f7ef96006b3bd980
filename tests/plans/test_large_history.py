"""Tests for run detection on a history too large for a few shuffle partitions."""

import re

import pytest

from gustline.catalog import JOBS
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import at, format_london_time, make_reading

# Spark multiplies its file size estimates by this factor, so small files can simulate a large input.
COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"


@pytest.fixture
def history(data) -> str:
    """Runs of varying length within and across time blocks, plus a file of lower-wind duplicates."""
    keys = [(station, step) for station in range(1, 30) for step in range(100)]
    for scale in (1.0, 0.5):
        rows = (
            make_reading(
                station,
                scale * (n // station % 4 * 4),
                format_london_time(at(1200 * n)),
            )
            for station, n in keys
        )
        data.add("wind_history", rows)
    return data.path


@pytest.mark.parametrize("name", ["stuck_sensors", "high_wind_episodes"])
def test_shuffle_partitions_scale_with_history_size(
    spark, history, configured, capsys, name
):
    min_partition_counts = []
    for factor in ("1000", "4000"):
        configured({COMPRESSION_FACTOR_KEY: factor})
        runs_df = JOBS[name](spark, history)
        runs_df.explain()
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\),", capsys.readouterr().out
        )
        min_partition_counts.append(min(map(int, partition_counts)))
    assert min_partition_counts[1] >= 3 * min_partition_counts[0]
    assert_matches_reference_sql(runs_df, name, history)
