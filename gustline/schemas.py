"""Explicit schemas for the weather API response and the system's tables. None are inferred."""

from collections.abc import Iterator, Mapping

Fields = Mapping[str, "str | Fields"]

# The fields of the weather API response, with their Spark types.
DOCUMENT_FIELDS: Fields = {
    "location": {
        "name": "string",
        "region": "string",
        "country": "string",
        "lat": "double",
        "lon": "double",
        "tz_id": "string",
        "localtime_epoch": "bigint",
        "localtime": "string",
    },
    "current": {
        "last_updated_epoch": "bigint",
        "last_updated": "string",
        "temp_c": "double",
        "temp_f": "double",
        "is_day": "int",
        "condition": {"text": "string", "icon": "string", "code": "int"},
        "wind_mph": "double",
        "wind_kph": "double",
        "wind_degree": "int",
        "wind_dir": "string",
        "pressure_mb": "double",
        "pressure_in": "double",
        "precip_mm": "double",
        "precip_in": "double",
        "humidity": "int",
        "cloud": "int",
        "feelslike_c": "double",
        "feelslike_f": "double",
        "vis_km": "double",
        "vis_miles": "double",
        "uv": "double",
        "gust_mph": "double",
        "gust_kph": "double",
    },
}

# The fields of a message's JSON payload.
PAYLOAD_FIELDS: Fields = {"wind_mph": "double", "localtime": "string"}


def to_struct_ddl(fields: Fields) -> str:
    """Return the Spark DDL string for a struct with the given fields."""
    field_ddls = (
        f"`{name}`: {data_type if isinstance(data_type, str) else to_struct_ddl(data_type)}"
        for name, data_type in fields.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def iter_leaf_fields(fields: Fields) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and data type of every non-struct field."""
    for name, data_type in fields.items():
        if isinstance(data_type, str):
            yield name, data_type
        else:
            yield from (
                (f"{name}.{path}", leaf_type)
                for path, leaf_type in iter_leaf_fields(data_type)
            )


TABLE_SCHEMAS = {
    "stations": """
        station_id bigint, city string, region_name string, country string,
        lat double, lon double, tz_id string, poll_seconds int""",
    "poll_responses": """
        poll_id bigint, station_id bigint, polled_at timestamp,
        http_status int, latency_ms int, body string""",
    "observations": f"""
        poll_id bigint, station_id bigint, polled_at timestamp,
        obs_location {to_struct_ddl(DOCUMENT_FIELDS["location"])},
        obs_current {to_struct_ddl(DOCUMENT_FIELDS["current"])}""",
    "wind_messages": """
        msg_offset bigint, msg_partition int, topic string, station_id bigint,
        payload binary, broker_ts timestamp, ts_type int""",
    "offset_commits": """
        commit_id bigint, consumer string, msg_partition int,
        last_offset bigint, committed_at timestamp""",
    "wind_history": "station_id bigint, wind_mph double, local_time string, is_alert int",
    "wind_cells": """
        put_seq bigint, station_id bigint, row_key binary,
        cell_family string, qualifier string, cell_value binary""",
    "alert_outbox": """
        alert_id bigint, station_id bigint, batch_id bigint, wind_mph double, local_time string,
        recipient string, subject string, body string, raised_at timestamp""",
    "mail_attempts": """
        attempt_id bigint, alert_id bigint, attempted_at timestamp,
        reply_code int, error_text string""",
    "alert_rules": """
        rule_id bigint, station_id bigint, recipient string, threshold_mph double,
        valid_from timestamp, valid_to timestamp""",
    "mast_readings": "sample_id bigint, station_id bigint, local_time string, wind_mph double",
}
