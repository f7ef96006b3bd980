"""Tests for the tables written by batch jobs, including reruns and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gustline import plans
from gustline.schemas import TABLE_SCHEMAS
from gustline.settings import Settings
from gustline.sources.history import HistoryTable
from gustline.sources.topics import open_topic
from tests.support.compare import (
    assert_matches_reference_sql,
    query,
    collect_sorted_rows,
)
from tests.support.faults import Stopped, run_with_injected_failures, fail_after_writes
from tests.support.tables import (
    DataFolder,
    at,
    make_message,
    payload,
    make_reading,
    response,
)


def count(data_dir: str, from_clause: str) -> int:
    return collect_sorted_rows(query(data_dir, f"SELECT count(*) FROM {from_clause}"))[
        0
    ][0]


def list_version_paths(work_dir: str, table: str) -> list[str]:
    return sorted(map(str, Path(work_dir, table).glob("version-*")))


def read_latest_version(spark, work_dir: str, table: str):
    return spark.read.parquet(list_version_paths(work_dir, table)[-1])


def test_compaction_writes_one_file_per_day_and_quarantines_null_keys(
    spark, awkward, work
):
    plans.compact_history(spark, awkward, work)
    partition_dirs = list(
        Path(list_version_paths(work, "history")[-1]).glob("reading_day=*")
    )
    assert len(partition_dirs) > 3 and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )
    null_key_count = count(awkward, "wind_history WHERE local_time IS NULL")
    assert read_latest_version(spark, work, "quarantine").count() == null_key_count > 0


def test_reflagging_preserves_rows_and_is_idempotent(spark, awkward, work):
    settings = Settings(threshold_mph=20.0)
    assert not plans.reflag_history(spark, awkward, work, settings).isEmpty()
    assert plans.reflag_history(spark, awkward, work, settings).isEmpty()
    assert len(list_version_paths(work, "history")) == 1
    flag_counts = dict(
        read_latest_version(spark, work, "history")
        .groupBy("is_alert")
        .count()
        .collect()
    )
    assert flag_counts[1] == count(
        awkward, "wind_history WHERE wind_mph > 20 OR isnan(wind_mph)"
    )
    assert flag_counts[0] + flag_counts[1] == count(awkward, "wind_history")


def test_time_repair_preserves_rows_and_is_idempotent(spark, awkward, work):
    assert not plans.repair_history_times(spark, awkward, work).isEmpty()
    assert plans.repair_history_times(spark, awkward, work).isEmpty()
    assert read_latest_version(spark, work, "history").count() == count(
        awkward, "wind_history"
    )


def test_republished_poll_is_not_reported_lost_again(spark, data, work):
    data.add("poll_responses", [response(1, 4, at(60), 9.0)])
    topic = open_topic(spark, f"{work}/topic")
    unrelated_messages = [
        make_message(offset, at(3600 * offset), b"") for offset in (0, 1)
    ]
    topic.append(
        spark.createDataFrame(unrelated_messages, TABLE_SCHEMAS["wind_messages"]),
        "earlier",
    )
    for expected in ([(1,)], []):
        lost_df = plans.republish_lost_polls(
            spark, data.path, work, Settings(topic=topic.path)
        )
        assert collect_sorted_rows(lost_df, "poll_id") == expected
    republished_df = topic.read().where("station_id = 4")
    assert collect_sorted_rows(republished_df, "payload") == [
        (payload(9.0, "2024-01-01 10:01:00"),)
    ]


def test_lost_poll_is_republished_once_to_work_dir_topic(spark, data, work):
    unrelated_messages = [
        make_message(offset, at(3600 * offset), None) for offset in range(2)
    ]
    data.add("poll_responses", [response(1, 4, at(60), 9.0)])
    data_dir = data.add("wind_messages", unrelated_messages)
    for expected in ([(1,)], []):
        assert (
            collect_sorted_rows(
                plans.republish_lost_polls(spark, data_dir, work), "poll_id"
            )
            == expected
        )
    assert open_topic(spark, f"{work}/wind_messages.parquet").read().count() == 1


@pytest.mark.parametrize(
    "job", [plans.backfill_history, plans.restore_history_from_cells]
)
def test_backfill_rerun_inserts_no_rows(spark, awkward, work, job):
    inserted_count = job(spark, awkward, work).count()
    assert inserted_count > 0 and job(spark, awkward, work).isEmpty()
    history_df = HistoryTable.open(spark, f"{work}/history").read()
    assert history_df.count() == count(awkward, "wind_history") + inserted_count


def test_retention_recovers_from_failures_without_data_loss(spark, awkward, work):
    assert (
        run_with_injected_failures(
            lambda: plans.downsample_old_history(spark, awkward, work)
        )
        > 0
    )
    result_df = plans.downsample_old_history(spark, awkward, work)
    assert_matches_reference_sql(result_df, "downsample_old_history", awkward)
    assert len(list_version_paths(work, "history")) == 1
    assert (
        read_latest_version(spark, work, "history")
        .where("local_time < '2024-10-26'")
        .isEmpty()
    )


def test_retention_requires_hour_aligned_cutoff(spark, awkward):
    with pytest.raises(ValueError, match="full hour"):
        plans.downsample_old_history(
            spark, awkward, cutoff=datetime(2024, 10, 26, 0, 30)
        )


def test_archive_merge_is_idempotent(spark, awkward, work):
    plans.merge_observation_archive(spark, awkward, work)
    rerun_df = plans.merge_observation_archive(spark, awkward, work)
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("kept",)}
    first_df, second_df = map(spark.read.parquet, list_version_paths(work, "archive"))
    assert (
        first_df.count() == second_df.count()
        and first_df.exceptAll(second_df).isEmpty()
    )
    reasons = set(
        collect_sorted_rows(read_latest_version(spark, work, "quarantine"), "reason")
    )
    assert reasons == {("unreadable",), ("no_epoch",)}


def test_validation_routes_each_document_to_exactly_one_table(spark, awkward, work):
    plans.validate_observations(spark, awkward, work)
    clean_ids, quarantined_ids = (
        collect_sorted_rows(read_latest_version(spark, work, name), "poll_id")
        for name in ("clean", "quarantine")
    )
    assert clean_ids and quarantined_ids
    poll_ids = query(awkward, "SELECT DISTINCT poll_id FROM observations")
    assert sorted(clean_ids + quarantined_ids) == collect_sorted_rows(poll_ids)


@pytest.mark.parametrize("job", [plans.observations_to_cells, plans.compact_cells])
def test_cell_files_have_sorted_binary_keys_and_survive_failed_run(
    spark, awkward, work, job
):
    job(spark, awkward, work)
    with fail_after_writes(1), pytest.raises(Stopped):
        job(spark, awkward, work)
    (version_path,) = list_version_paths(work, "cells")
    sort_keys = [
        (row["station_id"] is not None, row["station_id"], row["row_key"])
        for file in sorted(Path(version_path).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys) and isinstance(sort_keys[0][-1], bytes)


def test_cell_export_is_idempotent(spark, awkward, work):
    plans.export_cells_to_store(spark, awkward, work)
    rerun_df = plans.export_cells_to_store(spark, awkward, work)
    assert_matches_reference_sql(rerun_df, "export_cells_to_store", awkward)


def test_delivery_rerun_retries_only_failed_alerts(spark, awkward, work):
    first_run = collect_sorted_rows(plans.deliver_pending_alerts(spark, awkward, work))
    second_run = collect_sorted_rows(plans.deliver_pending_alerts(spark, awkward, work))
    assert {outcome for *_, outcome in first_run} == {"sent", "failed", "refused"}
    assert second_run == [
        (alert, recipient, attempts + (outcome == "failed"), outcome)
        for alert, recipient, attempts, outcome in first_run
        if outcome != "sent"
    ]


def test_rollup_overwrites_only_days_present_in_input(spark, tmp_path, work):
    runs = {"first": [(1.0, "01"), (2.0, "02")], "second": [(5.0, "02")]}
    for name, readings in runs.items():
        rows = [
            make_reading(1, wind_mph, f"2024-01-{day} 10:00:00")
            for wind_mph, day in readings
        ]
        data_dir = DataFolder(tmp_path / name).add_all(
            {"wind_history": rows, "stations": []}
        )
        report_df = plans.wind_daily_rollup(spark, data_dir, work)
    assert collect_sorted_rows(report_df.where("grain = 'all'"), "max_mph") == [
        (1.0,),
        (5.0,),
    ]


def test_repairs_table_contains_all_mismatched_keys(spark, awkward, work):
    counts = plans.reconcile_history_cells(spark, awkward, work).toPandas()
    repairs_df = (
        read_latest_version(spark, work, "repairs")
        .select("station_id", "local_time", "verdict")
        .distinct()
    )
    expected = counts[["differing", "history_only", "cells_only"]].sum().to_dict()
    assert dict(repairs_df.groupBy("verdict").count().collect()) == expected


def test_saved_responses_are_exploded_and_corrupt_lines_quarantined(
    spark, tmp_path, work
):
    # The corrupt lines are synthetic test data.
    corrupt_lines = ["<html>", '[{"current":{}},3]', '{"current":', "{} {}"]
    valid_lines = [
        '[{"location":{"name":"A"}},{"current":{"wind_mph":2}}]',
        '{"current":{"uv":"x"}}',
    ]
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "responses.txt").write_text(
        "\n".join([*corrupt_lines, "", " ", "[]", *valid_lines])
    )
    loaded_df = plans.load_saved_responses(spark, str(tmp_path / "saved"), work)
    assert collect_sorted_rows(loaded_df, "is_corrupt", "city", "wind_mph") == [
        (False, None, None),
        (False, None, 2.0),
        (False, "A", None),
        *[(True, None, None)] * 4,
    ]
    assert collect_sorted_rows(
        read_latest_version(spark, work, "quarantine")
    ) == sorted(zip(corrupt_lines))
