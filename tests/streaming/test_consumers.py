"""Tests for the consumers on a small scenario with hand-computed expected results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from gustline import streaming
from gustline.operators.cells import decode_cells
from gustline.settings import Settings
from gustline.sources.cell_store import CellStore
from gustline.sources.history import HISTORY_COLUMNS, HistoryTable
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at, make_message, payload


def format_minute(minute: int) -> str:
    return f"2024-01-01 10:{minute:02d}:00"


# Payloads for four batches. The corrupt payload is synthetic test data.
BATCHES = [
    [payload(12.0, format_minute(0)), payload(8.0, format_minute(1))],
    [
        payload(wind_mph, format_minute(m))
        for wind_mph, m in [(3.0, 1), (5.0, 2), (6.0, 2), (8.1, 3)]
    ],
    [payload(20.0, format_minute(0))],
    [payload(None, format_minute(4)), b"not json"],
]
EXPECTED_HISTORY = [
    (1, 12.0, format_minute(0), 1),
    (1, 8.0, format_minute(1), 0),
    (1, 5.0, format_minute(2), 0),
    (1, 6.0, format_minute(2), 0),
    (1, 8.1, format_minute(3), 1),
    (1, None, format_minute(4), 0),
    (1, None, None, 0),
]
EXPECTED_ALERTS = [(8.1, format_minute(3)), (20.0, format_minute(0))]
EXPECTED_CELLS = [
    (format_minute(0), "20.0"),
    (format_minute(1), "3.0"),
    (format_minute(2), "6.0"),
    (format_minute(3), "8.1"),
]


def messages(station_id: int | None = 1) -> list[dict]:
    arrivals = [
        (at(5 * slot), content)
        for slot, batch in enumerate(BATCHES)
        for content in batch
    ]
    return [
        make_message(offset, *arrival, station_id)
        for offset, arrival in enumerate(arrivals)
    ]


@pytest.fixture
def story(data) -> str:
    empty_tables = dict.fromkeys(
        ["wind_history", "wind_cells", "alert_outbox", "offset_commits"], []
    )
    return data.add_all({"wind_messages": messages(), **empty_tables})


def test_cell_store_reads_only_requested_date_partitions(spark, story, data, work):
    data.add(
        "wind_messages", [make_message(9, at(60), payload(1.0, "2024-01-02 00:00:00"))]
    )
    streaming.consume_to_cells(spark, story, work)
    first_day_df = CellStore(spark, f"{work}/cells").visible([date(2024, 1, 1)])
    assert (
        collect_sorted_rows(decode_cells(first_day_df), "row_key", "cell_value")
        == EXPECTED_CELLS
    )
    assert all("2024-01-01" in file for file in first_day_df.inputFiles())
    assert CellStore(spark, f"{work}/cells").visible([date(2023, 1, 1)]).isEmpty()


def test_second_replay_appends_only_rows_with_null_time(spark, story, data, work):
    data.add("wind_messages", [make_message(9, at(60), payload(9.0, format_minute(5)))])
    first_df = streaming.replay_topic_backlog(spark, story, work)
    assert collect_sorted_rows(first_df) == [(1, 10, 10, format_minute(5), 9.0, "new")]
    second_df = streaming.replay_topic_backlog(spark, story, work)
    assert collect_sorted_rows(second_df) == [
        (1, 10, 1, format_minute(5), 9.0, "known")
    ]
    assert spark.read.parquet(f"{work}/outbox").count() == 1


def test_resume_starts_after_committed_offset_and_commits_last_offset(
    spark, story, data, work
):
    commit = {
        "commit_id": 1,
        "consumer": "history",
        "msg_partition": 0,
        "last_offset": 5,
    }
    data.add("offset_commits", [commit | {"committed_at": at(10)}])
    appended_df = streaming.resume_history_consumer(spark, story, work)
    assert collect_sorted_rows(appended_df, "msg_offset") == [(6,), (7,), (8,)]
    commits_df = spark.read.parquet(f"{work}/offset_commits", recursiveFileLookup=True)
    assert commits_df.agg(F.max_by("last_offset", "committed_at")).first()[0] == 8


def test_validating_consumer_deduplicates_keys_and_quarantines_invalid_payloads(
    spark, story, work
):
    for group in ("main", "replay"):
        streaming.consume_validated_history(spark, story, work, Settings(group=group))
    history_df = HistoryTable.open(spark, f"{work}/history").read()
    assert_same_rows(
        collect_sorted_rows(history_df, *HISTORY_COLUMNS),
        [*EXPECTED_HISTORY[:3], EXPECTED_HISTORY[4]],
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{work}/quarantine"), "reason", "payload"
    ) == [
        ("bad_wind", payload(None, format_minute(4))),
        ("unreadable", b"not json"),
    ]
