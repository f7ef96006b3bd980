"""Tests for resuming from committed offsets."""

import pytest

from gustline.schemas import TABLE_SCHEMAS
from gustline.sources.commits import CommitLog
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at


@pytest.mark.parametrize("committed", [2, 128, 200])
def test_unread_returns_only_messages_after_latest_commit(spark, work, committed):
    commit_log = CommitLog(spark, work, "history")
    initial_commits = [
        (partition, "history", partition, 2, at(0)) for partition in range(committed)
    ]
    rewind_commits = [
        (-1 - partition, "history", partition, 1, at(1))
        for partition in range(committed)
    ]
    other_consumer_commit = (1000, "cells", committed, 2, at(2))
    commit_log.seed(
        spark.createDataFrame(
            [*initial_commits, *rewind_commits, other_consumer_commit],
            TABLE_SCHEMAS["offset_commits"],
        )
    )

    positions = [
        (partition, offset) for partition in range(committed + 1) for offset in range(3)
    ]
    messages_df = spark.createDataFrame(
        positions, "msg_partition int, msg_offset bigint"
    )
    assert collect_sorted_rows(commit_log.unread(messages_df)) == [
        (partition, offset)
        for partition, offset in positions
        if offset > 1 or partition == committed
    ]
