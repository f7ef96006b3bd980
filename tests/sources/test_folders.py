"""Tests for idempotent writes to plain Parquet folders."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from gustline.sources import files
from gustline.sources.folders import (
    DatePartitionedFolder,
    UpsertFolder,
    VersionedFolder,
    publish,
)
from tests.support.compare import collect_sorted_rows

SCHEMA = "key int, day date, value string"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_write_once_skips_already_written_folder(spark, work):
    files.write_once(spark.range(2), work)
    assert files.write_once(spark.range(5), work) is None
    assert files.read_folder(spark, work, "id bigint").count() == 2


def test_version_failing_validation_is_not_published(spark, work):
    def fail_validation(df) -> None:
        raise RuntimeError(f"{df.count()} rows")

    publish(spark.range(2), work)
    with pytest.raises(RuntimeError, match="5 rows"):
        publish(spark.range(5), work, check=fail_validation)
    assert VersionedFolder(spark, work, "id bigint").read().count() == 2


def test_only_versions_from_current_run_are_deleted(spark, work):
    publish(spark.range(1), work)
    state = VersionedFolder(spark, work, "id bigint", keep=1)
    for row_count in (2, 3):
        state.publish(spark.range(row_count))
    assert sorted(path.name[-1] for path in Path(work).glob("version-*")) == ["0", "2"]
    assert state.read(before=2).count() == 1


def test_insert_skips_existing_keys_and_lookup_prunes_partitions(spark, work, table):
    folder = DatePartitionedFolder(spark, work, SCHEMA, ["key"], "day", "key")
    folder.insert_missing(table((1, MONDAY, "old"), (None, None, "old")))
    folder.insert_missing(
        table((1, MONDAY, "new"), (None, None, "new"), (2, TUESDAY, "new"))
    )
    assert collect_sorted_rows(folder.read(), "key", "value") == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]
    (file,) = folder.around(table((2, TUESDAY, ""))).inputFiles()
    assert f"day={TUESDAY}" in file


def test_lookup_spanning_many_days_still_prunes_partitions(spark, work, table):
    folder = DatePartitionedFolder(spark, work, SCHEMA, ["key"], "day", "key")
    rows = [(i, MONDAY + timedelta(i), "") for i in range(150)]
    folder.append(table(rows[0], rows[-1], (-1, MONDAY - timedelta(1), "")))
    assert collect_sorted_rows(folder.missing(table(*rows))) == rows[1:-1]
    assert len(folder.around(table(*rows)).inputFiles()) == 2


def test_upserts_are_idempotent_and_support_time_travel(spark, work, table):
    folder = UpsertFolder(spark, work, SCHEMA, ["key"], "day", "key")
    folder.upsert(table((1, MONDAY, "a"), (2, MONDAY, "b")), version=0)
    for _ in range(2):
        folder.replace(
            folder.read(before=1), table((2, MONDAY, "c"), (3, None, "d")), version=1
        )
    assert collect_sorted_rows(folder.read(), "key", "value") == [(2, "c"), (3, "d")]
    assert collect_sorted_rows(folder.read(before=1), "key", "value") == [
        (1, "a"),
        (2, "b"),
    ]
