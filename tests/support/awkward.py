"""Generate a small edge-case dataset for every table, within each table's constraints.

The data is skewed: one station has a third of the rows. Timestamps lie on a coarse grid with
microsecond jitter, so ties and boundary values are common. Stations are densely clustered, share
coordinates, and straddle a pole and the antimeridian. All content is synthetic, including the
corrupted text and the addresses.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support.tables import (
    at,
    format_london_time,
    make_message,
    payload,
    make_reading,
)

SKEWED_STATION_ID = 7
# Seven hours before daylight saving time ends in London.
_START = datetime(2024, 10, 26, 18, tzinfo=UTC)
_WINDS = [
    0.0,
    0.5,
    1.0,
    3.0,
    5.9,
    6.0,
    7.0,
    8.0,
    8.1,
    9.5,
    12.0,
    20.0,
    28.1,
    45.5,
    200.0,
]
_BAD_WINDS = [None, math.nan, -9999.0, 999.9, -0.1, 200.1, 12345678.9]
_BAD_TIMES = [
    None,
    "",
    "2024-10-26 19:00:00 ",
    "2024-10-26 19:00:00\n",
    "2024-10-26T19:00:00Z",
    "2024-10-26 9:00",
    "2024-09-31 10:00:00",
    "2024-10-26 24:00:00",
    "2024-03-31 01:30:00",
    "2023-10-29 01:30:00",
    "1970-01-01 00:20:00",
    "1969-12-31 23:55:00",
    "2036-02-07 06:28:16",
    "0000-01-01 00:00:00",
    'gestern "früh" \\ 😀',
    "～",
]
_BAD_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"\x1f\x8b\xff",
    b'{"wind_mph":9.5,"localtime":"\xff"}',
    b'{"wind_mph":9.5,"localtime":"2024-10-26 19:00:00"',
    b'{"wind_mph":9.5,"localtime":"2024-10-26 19:00:00"} x',
    b'{"wind_mph":9.5}{"wind_mph":9.5}',
    b'[{"wind_mph":9.5,"localtime":"2024-10-26 19:00:00"}]',
    b"{'wind_mph':9.5}",
    b'{"wind_mph":"9.5","localtime":"2024-10-26 19:00:00"}',
    b'{"wind_mph":"Infinity","localtime":17}',
    b'{"WIND_MPH":9.5,"debug":{"wind_mph":30.0},"localtime":[1,2]}',
    b' {\n "localtime": "2024-10-26 19:00:00", "wind_mph": 9 }\n',
]
_BAD_BODIES = [
    None,
    "",
    " ",
    "<html>\n</html>",
    "[]",
    '{"error":{"code":7}}',
    '{"current":[1]}',
]
_RECIPIENTS = [
    "desk@example.org",
    " Desk@Example.org ",
    "night@example.org",
    "front desk",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of every table, with messages and responses in arrival order."""
    generator = _EdgeCaseGenerator(seed)
    responses, observations = generator.polls()
    messages = generator.messages(responses)
    alerts = generator.alerts()
    return {
        "stations": generator.stations(),
        "poll_responses": responses,
        "observations": observations,
        "wind_messages": messages,
        "offset_commits": generator.commits(messages),
        "wind_history": generator.history(),
        "wind_cells": generator.cells(),
        "alert_outbox": alerts,
        "mail_attempts": generator.attempts(alerts),
        "alert_rules": generator.rules(),
        "mast_readings": generator.mast_samples(),
    }


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def station(self, unnamed: float = 0.04) -> int | None:
        station_id = self.sometimes(
            0.35, [SKEWED_STATION_ID], self.choice([*range(-1, 14), 999])
        )
        return self.sometimes(unnamed, [None], station_id)

    def instant(self, hours: int = 14) -> datetime:
        jitter = self.sometimes(0.5, [-1e-6, 1e-6, 0.4, 1, 4.999999, 5], 0)
        return at(300 * self.randrange(12 * hours) + jitter, _START)

    def wind(self) -> float | None:
        return self.sometimes(0.08, _BAD_WINDS, self.choice(_WINDS))

    def stamp(self, instant: datetime) -> str | None:
        delay = self.sometimes(
            0.3, [600, 601, -60, -61, 2700, 3600, -7200, -7201, 20000], 0
        )
        return self.sometimes(
            0.08, _BAD_TIMES, format_london_time(instant - timedelta(seconds=delay))
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = []
        for index, row in enumerate(rows):
            with_duplicates += [
                row,
                *self.sometimes(0.1, [[rows[self.randrange(index + 1)]], [row]], []),
            ]
        return with_duplicates

    def stations(self) -> list[dict]:
        def generate_coordinates(station_id: int) -> tuple:
            jitter = self.uniform(-1, 1), self.uniform(-1, 1)
            if station_id < 12:
                return 50 + 0.17 * station_id, 0.0
            if station_id < 20:
                return -16 + 0.1 * jitter[0], math.copysign(
                    180 - 0.1 * abs(jitter[1]), jitter[1]
                )
            if station_id < 26:
                return 90 - 0.2 * abs(jitter[0]), 180 * jitter[1]
            if station_id < 30:
                return self.choice(
                    [(None, 1.0), (math.nan, 1.0), (91.0, 0.0), (0.0, -181.0)]
                )
            if station_id < 100:
                return 50.1, 0.2
            return 50.0 + 0.05 * jitter[0], 0.3 + 0.08 * jitter[1]

        cities = [
            "Kelby",
            " KELBY ",
            "Kel by",
            "Ébène",
            "éBÈNE",
            "a&b=c/~*?",
            "北の町",
            "",
            " ",
            None,
        ]
        zones = ["Europe/London", "Australia/Adelaide", "America/St_Johns", "UTC"]
        return [
            {
                "station_id": station_id,
                "city": self.choice(cities),
                "region_name": self.sometimes(0.3, ["Vale", "vale", None], "Coast"),
                "country": self.sometimes(0.2, ["Borea", None], "Aland"),
                **dict(zip(("lat", "lon"), generate_coordinates(station_id))),
                "tz_id": self.choice(
                    [*zones, "europe/london", "+01:00", "UTC ", "", None]
                ),
                "poll_seconds": self.choice([None, -5, 0, 1, 60, 7000, 100000]),
            }
            for station_id in range(-1, 230)
        ]

    def document(self, instant: datetime) -> dict:
        wind = self.sometimes(0.05, [None, -9999.0, 999.9], self.choice(_WINDS))
        current = {
            "last_updated_epoch": int(instant.timestamp()) // 900 * 900
            - self.choice([0, 0, 1800]),
            "temp_c": self.choice([-3.5, 0.0, 10.0]),
            "temp_f": self.choice([32.0, 50.0, 50.25]),
            "is_day": self.choice([0, 1]),
            "condition": {
                "text": self.choice(["Fog", " fog", "Clear", "", None]),
                "code": 1,
            },
            "wind_mph": wind,
            "wind_kph": (
                None if wind is None else round(wind * self.choice([1.609344, 1.7]), 1)
            ),
            "wind_degree": self.choice(
                [0, 11, 12, 90, 180, 270, 348, 349, 360, 361, -1]
            ),
            "wind_dir": self.choice(["N", ""]),
            "pressure_mb": self.choice([0.0, 850.0, 1013.0, 1020.5, 1100.0]),
            "humidity": self.choice([0, 40, 70, 100, 255]),
            "cloud": self.choice([0, 50, 100]),
            "gust_mph": (
                None if wind is None else wind + self.choice([-1.0, 0.0, 4.0, 250.0])
            ),
        }
        current = {
            name: self.sometimes(0.04, [None], value) for name, value in current.items()
        }
        location = {
            "name": "Kelby",
            "lon": 0.5,
            "localtime_epoch": int(instant.timestamp()),
        }
        return {
            "location": self.sometimes(0.04, [None], location),
            "current": self.sometimes(0.04, [None], current),
        }

    def body(self, document: dict) -> str | None:
        text = json.dumps(document)
        mistyped = {
            "wind_mph": "9.5",
            "humidity": 70.5,
            "cloud": "x",
            "wind_dir": 3,
            "uv": True,
        }
        schema_drift = {
            "a": {"b": {"c": [1], "d": {}}},
            "a.b": {"c": []},
            "Current": {"wind_mph": 1},
        }
        overrides = dict(self.sample(sorted(mistyped.items()), 2))
        variants = [
            text[:-9],
            f"[{text},{text}]",
            f"{text} x",
            json.dumps(document | schema_drift, indent=1),
            json.dumps(document | {"current": (document["current"] or {}) | overrides}),
        ]
        return self.sometimes(0.25, [*_BAD_BODIES, *variants, *variants], text)

    def polls(self) -> tuple[list[dict], list[dict]]:
        responses, observations = [], []
        for poll_id in self.sample(range(-50, 5000), 1200):
            instant = self.instant()
            poll = {
                "poll_id": poll_id,
                "station_id": self.station(unnamed=0),
                "polled_at": instant,
            }
            document = self.document(instant)
            if self.random() < 0.7:
                status = self.sometimes(0.1, [None, 429, 502], 200)
                latency = self.sometimes(
                    0.1, [None, -1, 2**31 - 1], self.randrange(3000, 3040)
                )
                response = {
                    "http_status": status,
                    "latency_ms": latency,
                    "body": self.body(document),
                }
                responses.append(poll | response)
            if self.random() < 0.6:
                nan_fields = self.sometimes(
                    0.05, [{"wind_mph": math.nan}, {"temp_f": math.nan}], {}
                )
                current = document["current"] and document["current"] | nan_fields
                observation = {
                    "obs_location": document["location"],
                    "obs_current": current,
                }
                observations.append(poll | observation)
        responses.sort(key=lambda row: (row["polled_at"], row["poll_id"]))
        return self.with_repeats(responses), self.with_repeats(observations)

    def messages(self, responses: list[dict]) -> list[dict]:
        events = []
        for _ in range(1200):
            instant, wind = self.instant(), self.wind()
            payload_bytes = payload(
                "NaN" if wind != wind else wind, self.stamp(instant)
            )
            events.append(
                (
                    instant,
                    self.station(),
                    self.sometimes(0.08, _BAD_PAYLOADS, payload_bytes),
                )
            )
        for poll in self.sample(responses, 300):
            instant = poll["polled_at"]
            station = poll["station_id"]
            events.append(
                (
                    instant,
                    station,
                    payload(self.choice(_WINDS), format_london_time(instant)),
                )
            )
        resend_delays = [0, -1e-6, 0.3, 3, 599.9, 600, 600.000001, 1200]
        duplicates = self.choices(events, k=600)
        events += [
            (at(self.choice(resend_delays), sent_at), *rest)
            for sent_at, *rest in duplicates
        ]

        rows = []
        last_offsets = {0: 0, 3: 2**40 - 100, 9: -70}
        for instant, station, payload_bytes in sorted(events, key=lambda row: row[0]):
            partition = self.choice([0, 0, 3, 9])
            last_offsets[partition] += self.sometimes(0.05, [2, 3, 64, 130, 2**23], 1)
            rows.append(
                make_message(
                    last_offsets[partition], instant, payload_bytes, station, partition
                )
            )
        rows.sort(
            key=lambda row: (row["broker_ts"], row["msg_partition"], row["msg_offset"])
        )
        return self.with_repeats(rows)

    def commits(self, messages: list[dict]) -> list[dict]:
        return [
            {
                "commit_id": commit_id,
                "consumer": self.choice(["history", "history", "cells", "History"]),
                "msg_partition": (
                    5 if row["msg_partition"] == 9 else row["msg_partition"]
                ),
                "last_offset": row["msg_offset"],
                "committed_at": self.instant(hours=3),
            }
            for commit_id, row in enumerate(self.sample(messages[:1200], 80))
        ]

    def history(self) -> list[dict]:
        rows = [
            make_reading(self.station(), self.wind(), self.stamp(self.instant()))
            for _ in range(1500)
        ]
        for station in [*range(12, 40, 2), *range(95, 230, 6)]:
            lead_hours = self.randrange(3)
            for hour in self.sample(range(-30, 6), 33):
                wind = round(
                    7 + 5 * math.sin((hour + lead_hours) / 3) + self.random(), 1
                )
                rows.append(
                    make_reading(
                        station, wind, format_london_time(at(3600 * hour, _START))
                    )
                )
        for station in (13, 15, 17):
            seconds, wind = -200_000, 0.0
            for _ in range(120):
                seconds += self.choice(
                    [60, 600, 1800, 1800, 1800, 3600, 3600, 3600, 3601]
                )
                wind = self.sometimes(0.1, [0.0, 9.5], wind)
                rows.append(
                    make_reading(station, wind, format_london_time(at(seconds, _START)))
                )
        rows = [
            row | self.sometimes(0.05, [{"is_alert": 1 - row["is_alert"]}], {})
            for row in rows
        ]
        return self.with_repeats(rows)

    def cells(self) -> list[dict]:
        edge_cases = [
            "NaN",
            "n/a",
            "7,5",
            "",
            "1e1",
            " 9.5",
            "9.",
            "-3",
            "9.50",
            "9.5\n",
        ]
        return [
            {
                "put_seq": put_seq,
                "station_id": self.station(),
                "row_key": (self.stamp(self.instant(hours=3)) or "").encode(),
                "cell_family": self.sometimes(0.05, ["CF"], "cf"),
                "qualifier": self.sometimes(
                    0.3, ["gust_mph", "humidity", "Wind_mph"], "wind_mph"
                ),
                "cell_value": self.sometimes(
                    0.3, edge_cases, str(self.choice(_WINDS))
                ).encode(),
            }
            for put_seq in self.sample(range(-100, 9000), 900)
        ]

    def alerts(self) -> list[dict]:
        return [
            {
                "alert_id": alert_id,
                "station_id": self.station(),
                "batch_id": int((instant := self.instant()).timestamp()) // 5,
                "wind_mph": self.choice([8.1, 9.5, 45.5, 999.9, math.nan]),
                "local_time": self.sometimes(0.1, _BAD_TIMES[-2:], self.stamp(instant)),
                "recipient": self.choice(_RECIPIENTS),
                "subject": "High Wind Alert",
                "body": "High wind speed detected!",
                "raised_at": instant,
            }
            for alert_id in self.sample(range(5000), 500)
        ]

    def attempts(self, alerts: list[dict]) -> list[dict]:
        rows = [
            {
                "attempt_id": attempt_id,
                "alert_id": self.sometimes(0.05, [-1], alert["alert_id"]),
                "attempted_at": at(self.uniform(-2, 9), alert["raised_at"]),
                "reply_code": self.choice(
                    [250, 250, 250, 251, 421, 499, 500, 599, 600, None]
                ),
            }
            for attempt_id, alert in enumerate(self.choices(alerts, k=700))
        ]
        return self.with_repeats(rows)

    def rules(self) -> list[dict]:
        return [
            {
                "rule_id": rule_id,
                "station_id": self.station(unnamed=0),
                "recipient": self.choice(_RECIPIENTS),
                "threshold_mph": self.choice([None, 8.0, 20.0, -1.0, math.nan]),
                "valid_from": self.instant(hours=6),
                "valid_to": self.sometimes(0.4, [None], self.instant()),
            }
            for rule_id in self.sample(range(200), 100)
        ]

    def mast_samples(self) -> list[dict]:
        rows = [
            {
                "sample_id": sample_id,
                "station_id": self.station(unnamed=0),
                "local_time": self.sometimes(
                    0.1, _BAD_TIMES, self.stamp(self.instant())
                ),
                "wind_mph": self.sometimes(0.1, _BAD_WINDS, self.choice(_WINDS)),
            }
            for sample_id in range(1500)
        ]
        return self.with_repeats(rows)
