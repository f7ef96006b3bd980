"""Tests that streaming results are unaffected by restarts and replays."""

from collections.abc import Iterator

import pytest

from gustline.catalog import JOBS
from gustline.settings import Settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import DataFolder

STREAM_TIMESTAMP_COLUMNS = {"wind_messages": "broker_ts", "poll_responses": "polled_at"}


def write_incremental_batches(
    data_folder: DataFolder, num_batches: int
) -> Iterator[str]:
    """Write the static tables, then append a batch to each streaming table before each yield."""
    tables = generate_edge_case_tables()
    data_folder.add_all(
        {
            name: rows
            for name, rows in tables.items()
            if name not in STREAM_TIMESTAMP_COLUMNS
        }
    )
    boundaries_by_table = {
        name: _cuts(tables[name], timestamp_col, num_batches)
        for name, timestamp_col in STREAM_TIMESTAMP_COLUMNS.items()
    }
    for batch_index in range(num_batches):
        for name, boundaries in boundaries_by_table.items():
            data_folder.add(
                name,
                tables[name][boundaries[batch_index] : boundaries[batch_index + 1]],
            )
        yield data_folder.path


def _cuts(rows: list[dict], timestamp_col: str, num_batches: int) -> list[int]:
    slots = [row[timestamp_col].timestamp() // 5 for row in rows]
    boundaries, latest_slot = [], slots[0]
    for index, slot in enumerate(slots):
        if slot > latest_slot:
            boundaries.append(index)
        latest_slot = max(latest_slot, slot)
    return [
        0,
        *(
            boundaries[len(boundaries) * batch_index // num_batches]
            for batch_index in range(1, num_batches)
        ),
        len(rows),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "archive_decoded_topic",
        "consume_to_cells",
        "consume_to_external_store",
        "consume_validated_history",
        "route_alerts_by_rule",
        "stream_current_wind",
    ],
)
def test_full_replay_is_idempotent(spark, awkward, work, name):
    JOBS[name](spark, awkward, work)
    assert_matches_reference_sql(
        JOBS[name](spark, awkward, work, Settings(group="again")), name, awkward
    )
