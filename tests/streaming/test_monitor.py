"""Tests that batch jobs can process the output of the end-to-end streaming pipeline."""

import pytest

from gustline import plans, streaming
from gustline.settings import Settings
from tests.support.compare import (
    assert_matches_reference_sql,
    collect_sorted_rows,
    query_reference_rows,
)


@pytest.fixture(scope="module")
def written(spark, awkward, tmp_path_factory) -> str:
    work_dir = str(tmp_path_factory.mktemp("system"))
    streaming.monitor_end_to_end(spark, awkward, work_dir)
    return work_dir


def test_cell_store_returns_latest_wind_speed_per_key(spark, awkward, written):
    columns = ("polled_at", "poll_id", "station_id", "local_time", "wind_mph")
    polls = query_reference_rows(awkward, "stamped_readings", *columns)
    latest_by_key = {
        (station_id, local_time): wind_mph
        for *_, station_id, local_time, wind_mph in polls
        if wind_mph is not None
    }
    expected = sorted((*key, wind_mph) for key, wind_mph in latest_by_key.items())
    assert (
        collect_sorted_rows(plans.cells_to_readings(spark, written), *columns[2:])
        == expected
    )
    latest_df = plans.compact_cells(spark, written).where("version_no = 1")
    assert (
        collect_sorted_rows(
            latest_df.selectExpr("station_id", "row_key", "double(cell_value)")
        )
        == expected
    )


def test_history_and_outbox_reports_match_pipeline_totals(spark, awkward, written):
    expected_counts = query_reference_rows(
        awkward, "monitor_end_to_end", "history_rows", "alerts"
    )
    history_count, alert_count = map(sum, zip(*expected_counts))
    assert (
        plans.compact_history(spark, written).toPandas()["copies"].sum()
        == history_count
    )
    assert (
        plans.alert_delivery_report(spark, written).toPandas()["delivered"].sum()
        == alert_count
    )
    assert plans.deliver_pending_alerts(spark, written).isEmpty()


def test_topic_has_no_offset_gaps_or_duplicates(spark, written):
    audit_df = plans.topic_offset_audit(spark, written)
    assert set(collect_sorted_rows(audit_df, "holes", "repeated_rows")) == {(0, 0)}


def test_report_reads_configured_topic(spark, awkward, tmp_path):
    settings = Settings(topic=f"{awkward}/wind_messages.parquet")
    missed_df = plans.missed_high_wind(spark, str(tmp_path), settings)
    assert_matches_reference_sql(missed_df, "missed_high_wind", awkward)
