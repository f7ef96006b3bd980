"""Check that retiring stations never loses or duplicates rows, wherever a run is interrupted."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gustline.plans import retire_unlisted_stations
from gustline.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.support.faults import Stopped, run_with_injected_failures, fail_after_writes
from tests.support.tables import DataFolder, make_reading

HISTORY = [
    make_reading(1, 9.0, "a"),
    make_reading(2, 3.0, "b"),
    make_reading(2, 3.0, "b"),
    make_reading(None, 1.0, ""),
]


def make_tables(*station_ids: int) -> dict[str, list[dict]]:
    return dict.fromkeys(TABLE_SCHEMAS, []) | {
        "stations": [{"station_id": station} for station in station_ids],
        "wind_history": HISTORY,
        "alert_outbox": [
            {"alert_id": 10, "station_id": 1},
            {"alert_id": 20, "station_id": 2},
        ],
        "mail_attempts": [
            {"attempt_id": alert_id, "alert_id": alert_id}
            for alert_id in (10, 20, 20, 99)
        ],
    }


EXPECTED_WITHOUT_STATION_2 = [
    ("alert_outbox", 1, 1, 0),
    ("alert_outbox", 2, 0, 1),
    ("mail_attempts", None, 1, 0),
    ("mail_attempts", 1, 1, 0),
    ("mail_attempts", 2, 0, 2),
    ("wind_history", None, 1, 0),
    ("wind_history", 1, 1, 0),
    ("wind_history", 2, 0, 2),
]


def test_archiving_preserves_all_columns_and_is_idempotent(spark, data, work):
    other_tables = {
        name: rows for name, rows in make_tables(1).items() if name != "wind_history"
    }
    history_df = spark.createDataFrame(
        HISTORY, TABLE_SCHEMAS["wind_history"]
    ).withColumn("note", F.lit("x"))
    history_df.write.parquet(f"{data.add_all(other_tables)}/wind_history.parquet")

    assert (
        collect_sorted_rows(retire_unlisted_stations(spark, data.path, work))
        == EXPECTED_WITHOUT_STATION_2
    )
    archived_df = spark.read.parquet(f"{work}/archive/wind_history").drop("sweep")
    assert collect_sorted_rows(archived_df) == [(2, 3.0, "b", 0, "x")] * 2
    written_paths = set(Path(work).rglob("*"))
    assert (
        collect_sorted_rows(retire_unlisted_stations(spark, data.path, work))
        == EXPECTED_WITHOUT_STATION_2
    )
    assert set(Path(work).rglob("*")) == written_paths


def test_interrupted_runs_complete_on_retry(spark, awkward, work):
    run = partial(retire_unlisted_stations, spark, awkward, work)
    assert run_with_injected_failures(run) > 0
    assert_matches_reference_sql(run(), "retire_unlisted_stations", awkward)


def test_no_rows_are_lost_when_station_is_delisted_before_retry(
    spark, data, tmp_path, work
):
    with pytest.raises(Stopped), fail_after_writes(3):
        retire_unlisted_stations(spark, data.add_all(make_tables(1, 2)), work)
    updated_dir = DataFolder(tmp_path / "later").add_all(make_tables(1))
    assert (
        collect_sorted_rows(retire_unlisted_stations(spark, updated_dir, work))
        == EXPECTED_WITHOUT_STATION_2
    )
