"""Tests for poll-to-mail tracing, using polls that reach successive pipeline stages."""

from gustline.plans import trace_polls_to_mail
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at,
    format_london_time,
    make_message,
    payload,
    make_reading,
    response,
)


def test_lost_alert_is_attributed_to_next_pipeline_stage(spark, data):
    times = [format_london_time(at(second)) for second in range(5)]
    polls = [
        response(n, 1, at(n + 0.9), wind)
        for n, wind in enumerate([8.0, 9.0, 9.0, 9.0, 9.0])
    ]
    base_cell = {"station_id": 1, "cell_family": "cf"}
    data_dir = data.add_all(
        {
            "poll_responses": [
                *polls,
                polls[1],
                response(9, 1, at(9), 9.0) | {"body": None},
            ],
            "wind_messages": [
                make_message(n, at(9999), payload(1.0, times[n])) for n in (2, 3, 4, 4)
            ],
            "wind_history": [
                make_reading(1, None, times[2]),
                make_reading(2, 9.0, times[1]),
            ],
            "wind_cells": [
                base_cell | {"row_key": times[2].encode(), "qualifier": "gust_mph"},
                base_cell | {"row_key": times[4].encode(), "qualifier": "wind_mph"},
            ],
            "alert_outbox": [
                {"alert_id": n, "station_id": 1, "local_time": times[n]} for n in (3, 4)
            ],
            "mail_attempts": [
                {"alert_id": n, "reply_code": code}
                for n, code in [(3, 451), (4, 250), (4, 250)]
            ],
        }
    )
    assert collect_sorted_rows(trace_polls_to_mail(spark, data_dir)) == [
        (0, 1, times[0], 8.0, False, False, False, False, False, None),
        (1, 1, times[1], 9.0, False, False, False, False, False, "producer"),
        (2, 1, times[2], 9.0, True, True, False, False, False, "consumer"),
        (3, 1, times[3], 9.0, True, False, False, True, False, "mail"),
        (4, 1, times[4], 9.0, True, False, True, True, True, None),
    ]


def test_poll_time_range_is_pushed_down_to_store_scans(spark, recorded, capsys):
    trace_polls_to_mail(spark, recorded).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(local_time," in plan
        and "GreaterThanOrEqual(row_key," in plan
    )
