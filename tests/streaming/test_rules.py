"""Tests for alert routing when a station has many rules and many readings within a few seconds."""

import random

from gustline import streaming
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import at, make_message, payload


def test_pruning_does_not_change_routed_alerts(spark, data):
    rng = random.Random(0)

    def make_random_timestamp(step_seconds: float):
        return at(
            rng.choice([0, 57, 120])
            + step_seconds * rng.randrange(int(6 / step_seconds))
        )

    messages = [
        make_message(
            offset,
            make_random_timestamp(0.1),
            payload(rng.randrange(30), rng.choice("abcdefgh")),
        )
        for offset in range(3000)
    ]
    rules = [
        {
            "rule_id": rule_id,
            "station_id": 1,
            "recipient": f"desk {rng.randrange(12)}",
            "threshold_mph": rng.randrange(5, 30),
            "valid_from": make_random_timestamp(1.5),
            "valid_to": rng.choice([None, make_random_timestamp(0.1)]),
        }
        for rule_id in range(80)
    ]
    data_dir = data.add_all({"wind_messages": messages, "alert_rules": rules})
    assert_matches_reference_sql(
        streaming.route_alerts_by_rule(spark, data_dir),
        "route_alerts_by_rule",
        data_dir,
    )
