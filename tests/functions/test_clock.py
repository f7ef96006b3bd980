"""Tests for formatting and parsing local times across DST transitions."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import format_local_time, parse_local_seconds
from gustline.operators.instants import with_utc_instants
from tests.support.compare import assert_column_mapping, collect_sorted_rows

YEAR_TIMESTAMPS = range(1_704_067_200, 1_735_689_600, 1800)
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
ZONES = ["Europe/London", "America/Santiago", "Australia/Lord_Howe"]


@pytest.mark.parametrize("zone", ZONES)
def test_formats_local_time_over_full_year(spark, zone):
    cases = {
        ts: datetime.fromtimestamp(ts, ZoneInfo(zone)).strftime(TIME_FORMAT)
        for ts in YEAR_TIMESTAMPS
    }
    assert_column_mapping(
        spark,
        lambda ts: format_local_time(F.timestamp_seconds(ts + 0.9), zone),
        "bigint",
        cases,
    )


@pytest.mark.parametrize("zone", ZONES)
def test_resolves_utc_instants_over_full_year(spark, zone):
    expected = []
    for ts in YEAR_TIMESTAMPS:
        local_time = datetime.fromtimestamp(ts, UTC).replace(tzinfo=ZoneInfo(zone))
        earlier, later = (local_time.replace(fold=fold).timestamp() for fold in (0, 1))
        instants = (earlier, later) if earlier <= later else (None, None)
        expected.append((local_time.strftime(TIME_FORMAT), *instants))
    df = spark.createDataFrame([row[:1] for row in expected], "local_time string")
    assert (
        collect_sorted_rows(
            with_utc_instants(df, zone), "local_time", "earlier", "later"
        )
        == expected
    )


def test_parses_only_valid_times_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-10-26 24:00:00",
        "2024-10-26 23:59:60",
        "2024-10-26T10:00:00",
        "2024-10-26 10:00:00\n",
        " 2024-10-26 9:00:00",
        "2024-10-26 9:00:00Z",
        "2024-1-2 10:00:00.0",
        "+024-10-26 10:00:00",
        "0000-01-01 00:00:00",
        "2024-10-26",
        None,
    ]
    cases = {"1969-12-31 23:59:59": -1, "2024-02-29 00:00:00": 1_709_164_800}
    assert_column_mapping(
        spark, parse_local_seconds, "string", cases | dict.fromkeys(invalid_inputs)
    )
