"""Tests that handlers get complete time slots in arrival order for any topic layout or fetch order."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from gustline import streaming
from gustline.settings import DEFAULTS, Settings
from gustline.streaming.sequencer import Sequencer
from gustline.streaming.subscription import subscribe
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_sorted_rows
from tests.support.faults import run_with_injected_failures
from tests.support.tables import (
    DataFolder,
    at,
    format_london_time,
    make_message,
    payload,
)


def make_wind_message(
    offset: int, seconds: float, wind_mph: float, partition: int = 0
) -> dict:
    return make_message(
        offset,
        at(seconds),
        payload(wind_mph, format_london_time(at(seconds))),
        partition=partition,
    )


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory) -> str:
    """Write the edge-case tables with separate files per partition and the latest rows first."""
    data_folder = DataFolder(tmp_path_factory.mktemp("scattered"))
    tables = generate_edge_case_tables()
    for name, partition_col in (
        ("wind_messages", "msg_partition"),
        ("poll_responses", "http_status"),
    ):
        rows = tables.pop(name)
        for half in (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
            for value in {row[partition_col] for row in half}:
                data_folder.add(
                    name, [row for row in half if row[partition_col] == value]
                )
    return data_folder.add_all(tables)


@pytest.fixture
def trigger(spark, work, monkeypatch) -> Callable:
    """Return a function that batches (partition, second) rows through a restarted live stream."""

    def run_trigger(
        batch_id: int, now: float, *rows: tuple[int, int], **overrides
    ) -> list[list[int]]:
        monkeypatch.setattr("gustline.streaming.sequencer.time", lambda: now)
        input_df = spark.createDataFrame(list(rows), "lane int, second int").selectExpr(
            "*", "timestamp_seconds(second) AS at"
        )
        sequencer = Sequencer(
            input_df, work, Settings(**{"live": True} | overrides), "at", "lane"
        )
        batches = sequencer.batches(input_df, batch_id)
        return [
            [second for (second,) in collect_sorted_rows(batch_df, "second")]
            for batch_df, *_ in batches
        ]

    return run_trigger


def test_backlog_is_split_only_at_slot_boundaries(trigger):
    rows = [(0, 21), (1, 3), (0, -1), (0, 4), (1, 0), (1, 900), (0, 22), (0, 901)]
    batches = trigger(0, 0, *rows, live=False, batch_limit=2)
    assert batches == [[-1, 0, 3, 4], [21, 22], [900, 901]]


def test_live_stream_waits_for_slowest_partition_until_idle(trigger):
    assert trigger(0, 0, (0, 50)) == [[]]
    assert trigger(1, 5, (0, 56), (1, 11)) == [[]]
    assert trigger(2, 10, (0, 61), (1, 12), (1, 53)) == [[11, 12]]
    assert trigger(3, 15, (0, 66)) == [[]]
    assert trigger(4, 20, (0, 71)) == [[50, 53, 56, 61, 66]]
    assert trigger(5, 30) == [[71]]
    assert trigger(6, 35) == []


def test_catch_up_after_live_run_flushes_buffered_rows(trigger):
    assert trigger(0, 0, (0, 1)) == [[]]
    assert trigger(1, 1, (0, 2), live=False) == [[1, 2]]


def test_failure_during_backlog_retries_only_incomplete_batch(spark, data, work):
    def handle_batch(batch) -> None:
        calls.append((collect_sorted_rows(batch.rows, "msg_offset"), batch.is_retry))
        if len(calls) == 2:
            raise OSError("The store is away")

    calls = []
    data_dir = data.add(
        "wind_messages", [make_wind_message(n, 5 * n, 1.0) for n in range(3)]
    )
    source = subscribe(spark, data_dir, work, Settings(batch_limit=1))
    with pytest.raises(Exception, match="The store is away"):
        source.job(source.messages(), handle_batch).run()
    source = subscribe(spark, data_dir, work, DEFAULTS)
    source.job(source.messages(), handle_batch).run()
    assert calls == [([(0,)], False), ([(1,)], False), ([(1,)], True), ([(2,)], False)]


def test_handler_is_not_called_for_empty_batch(spark, data, work):
    batches = []
    data_dir = data.add("wind_messages", [make_wind_message(0, 0, 1.0)])
    source = subscribe(spark, data_dir, work, DEFAULTS)
    source.job(source.messages().filter("station_id = 2"), batches.append).run()
    assert Path(source.folder, "checkpoint", "commits", "0").exists() and batches == []


def test_duplicate_two_hours_later_on_lagging_partition_is_forwarded(spark, data, work):
    content = payload(9.0, "any")
    data.add(
        "wind_messages",
        [make_message(0, at(0), content), make_wind_message(1, 20_000, 1.0)],
    )
    duplicates = [
        make_message(n, at(7200 + 600 * n), content, partition=1) for n in range(2)
    ]
    data_dir = data.add("wind_messages", duplicates)
    run = partial(
        streaming.stream_drop_resends, spark, data_dir, work, Settings(batch_limit=1)
    )
    assert run_with_injected_failures(run) > 0
    assert collect_sorted_rows(run(), "msg_partition", "msg_offset") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_each_run_retains_one_small_state_version(spark, data, work):
    for run_number in range(1, 3):
        data.add(
            "wind_messages",
            [
                make_wind_message(n, 3600 * n, 1.0)
                for n in range(3 * run_number, 3 * run_number + 3)
            ],
        )
        streaming.stream_drop_resends(spark, data.path, work, Settings(batch_limit=1))
        assert (
            spark.read.parquet(f"{work}/groups/main/recent/version-*").count()
            == run_number
        )
