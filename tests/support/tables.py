"""Helpers for writing small Parquet tables from Python rows, one file at a time."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.schemas import TABLE_SCHEMAS

# A winter morning, when London local time equals UTC.
START = datetime(2024, 1, 1, 10, tzinfo=UTC)


class DataFolder:
    """A data directory whose tables grow one file at a time, like a streaming file source."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)

    def add(self, table: str, rows: Iterable[Mapping]) -> str:
        """Append a part file with the table's latest mtime. Return the data directory path."""
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        part_file = table_dir / f"part-{part_number:04d}.parquet"
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)
        os.utime(part_file, (START.timestamp() + part_number,) * 2)
        return self.path

    def add_all(self, tables: Mapping[str, Iterable[Mapping]]) -> str:
        """Append a part file to each of the given tables."""
        for table, rows in tables.items():
            self.add(table, rows)
        return self.path


def at(seconds: float, start: datetime = START) -> datetime:
    """Return the timestamp ``seconds`` after ``start``."""
    return start + timedelta(seconds=seconds)


def format_london_time(instant: datetime) -> str:
    """Format an instant as London local time, in the producer's timestamp format."""
    return instant.astimezone(ZoneInfo("Europe/London")).strftime("%Y-%m-%d %H:%M:%S")


def payload(wind_mph, local_time) -> bytes:
    """Build a JSON message payload, omitting fields that are None."""
    fields = {"wind_mph": wind_mph, "localtime": local_time}
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return json.dumps(non_null_fields, separators=(",", ":")).encode()


def make_message(
    offset: int,
    broker_ts: datetime,
    payload_bytes: bytes | None,
    station=1,
    partition=0,
) -> dict:
    """Build a ``wind_messages`` row."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "wind",
        "station_id": station,
        "payload": payload_bytes,
        "broker_ts": broker_ts,
        "ts_type": 1,
    }


def make_reading(
    station: int | None, wind_mph: float | None, local_time: str | None
) -> dict:
    """Build a ``wind_history`` row."""
    is_alert = int(wind_mph is not None and not wind_mph <= 8)
    return {
        "station_id": station,
        "wind_mph": wind_mph,
        "local_time": local_time,
        "is_alert": is_alert,
    }


def response(poll_id: int, station: int, polled_at: datetime, wind_mph: float) -> dict:
    """Build a ``poll_responses`` row."""
    body = json.dumps({"current": {"wind_mph": wind_mph}})
    return {
        "poll_id": poll_id,
        "station_id": station,
        "polled_at": polled_at,
        "body": body,
    }
