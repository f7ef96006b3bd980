"""Decode topic messages and define their ordering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import time_bucket_index
from gustline.functions.payloads import decode_payload
from gustline.functions.wind import alert_flag, is_plausible_wind
from gustline.operators.instants import with_local_seconds
from gustline.operators.rows import last_per_key, with_struct_fields
from gustline.settings import DEFAULTS, Settings

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_ts", *MESSAGE_ID_COLUMNS)
# The consumers compare local_time as a string, whether or not it is a valid timestamp.
RECENCY_ORDER = ("local_time", *ARRIVAL_ORDER)
STATION_BATCH_KEY = ("batch_id", "station_id")


def decode(messages_df: DataFrame) -> DataFrame:
    """Add ``wind_mph`` and ``local_time``. Both are null if the payload cannot be decoded."""
    return with_struct_fields(messages_df, decode_payload(F.col("payload")))


def decode_and_flag_messages(
    messages_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode each message for the consumers, adding its alert flag and ``batch_id``.

    A batch is a fixed window of arrival time rather than the messages fetched by one trigger, so
    processing a backlog produces the same alerts and rows as running continuously.
    """
    return decode(messages_df).select(
        "station_id",
        "wind_mph",
        "local_time",
        alert_flag(F.col("wind_mph"), settings.threshold_mph).alias("is_alert"),
        time_bucket_index(F.col("broker_ts"), settings.trigger_seconds).alias(
            "batch_id"
        ),
        *ARRIVAL_ORDER,
    )


def get_latest_per_station_batch(flagged_df: DataFrame) -> DataFrame:
    """Return the latest message per station and batch, breaking ties by latest arrival."""
    return last_per_key(flagged_df, STATION_BATCH_KEY, RECENCY_ORDER)


def get_wind_readings(messages_df: DataFrame) -> DataFrame:
    """Return decoded messages with a non-null station id and a plausible wind speed."""
    with_station_df = messages_df.filter(F.col("station_id").isNotNull())
    valid_df = decode(with_station_df).filter(is_plausible_wind(F.col("wind_mph")))
    return valid_df.select("station_id", "wind_mph", "local_time", *ARRIVAL_ORDER)


def get_timed_readings(messages_df: DataFrame) -> DataFrame:
    """Return wind readings with a valid timestamp, parsed into wall-clock ``second``."""
    parsed_df = with_local_seconds(get_wind_readings(messages_df)).filter(
        F.col("second").isNotNull()
    )
    return parsed_df.drop("local_time")
