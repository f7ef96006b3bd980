"""Check the reports' physical plans for performance problems that small inputs would not reveal."""

import re
from inspect import signature

import pytest

from gustline import plans
from gustline.catalog import JOBS
from gustline.operators.joins import HotKeys
from gustline.operators.sequences import BlockedOrder

REPORTS = [
    name for name in plans.__all__ if "work_dir" not in signature(JOBS[name]).parameters
]


@pytest.fixture
def plan_of(spark, recorded, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, recorded).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_row_wise_udf(plan_of, name):
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plan_of(name))


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(wind_mph,0.0)" in plan_of("rolling_wind")


def test_unused_nested_fields_are_pruned(plan_of):
    assert "obs_current:struct<wind_mph:double,wind_degree:int>>" in plan_of(
        "wind_rose"
    )


def test_offset_audit_does_not_read_payload(plan_of):
    assert "payload" not in plan_of("topic_offset_audit")


def get_shuffle_input_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_alert_weather_join_uses_at_most_two_shuffles(plan_of):
    assert len(get_shuffle_input_columns(plan_of("alert_weather_context"))) <= 2


def test_consumer_lag_aggregates_messages_before_join(plan_of):
    shuffle_inputs = get_shuffle_input_columns(plan_of("consumer_lag"))
    assert len(shuffle_inputs) <= 5 and not any(
        "msg_offset" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name", ["decoded_readings", "flagged_readings", "parsed_payloads"]
)
def test_payloads_are_decoded_before_single_shuffle(plan_of, name):
    (shuffled_columns,) = get_shuffle_input_columns(plan_of(name))
    assert "payload" not in shuffled_columns


def test_with_previous_uses_one_shuffle_without_hot_keys(spark, capsys):
    df = spark.range(9).selectExpr(
        "id % 2 AS station_id", "timestamp_seconds(id) AS at"
    )
    order = BlockedOrder.by_instant(
        ["station_id"], ["at"], HotKeys.of(df, ["station_id"])
    )
    order.with_previous(df, df.at, "previous").explain("formatted")
    assert len(get_shuffle_input_columns(capsys.readouterr().out)) == 1
