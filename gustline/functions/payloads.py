"""The payload of a message: ``{"wind_mph":8.1,"localtime":"2024-10-27 01:30:00"}`` in UTF-8."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.json_text import parse_object
from gustline.functions.numbers import format_double, has_needless_exponent
from gustline.schemas import PAYLOAD_FIELDS

_WIND_PREFIX_LENGTH = len('{"wind_mph":')
_WIND_SUFFIX_LENGTH = len(',"localtime":"yyyy-MM-dd HH:mm:ss"}')
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
# The range "#" to ":" covers all date and time characters, and none that JSON would escape.
_FAST_PATH_PATTERN = (
    r'\A\{(?:"wind_mph":(?!0\d)\d++\.\d++,)?+"localtime":"[#-:]{10} [#-:]{8}"\}\z'
)


def encode_payload(wind_mph: Column, local_time: Column) -> Column:
    """Encode a reading as compact JSON, omitting null fields and writing NaN as ``"NaN"``."""
    text = F.to_json(
        F.struct(wind_mph.alias("wind_mph"), local_time.alias("localtime"))
    )
    plain_notation = F.overlay(
        text,
        format_double(wind_mph),
        _WIND_PREFIX_LENGTH + 1,
        F.length(wind_mph.cast("string")),
    )
    return (
        F.when(has_needless_exponent(wind_mph), plain_notation)
        .otherwise(text)
        .cast("binary")
    )


def decode_payload(payload: Column) -> Column:
    """Decode to a struct of ``wind_mph`` and ``local_time``, or null if not a single JSON object.

    Nearly all payloads exactly match the ``encode_payload`` format. These take a fast path that
    slices by byte offset, several times faster than starting a JSON parser for fifty bytes.
    """

    def slice_payload(start: int, length: Column | int) -> Column:
        return F.substring(payload, start, length).cast("string")

    wind_length = F.octet_length(payload) - (_WIND_PREFIX_LENGTH + _WIND_SUFFIX_LENGTH)
    wind_text = F.when(
        wind_length > 0, slice_payload(_WIND_PREFIX_LENGTH + 1, wind_length)
    )
    fast_path_result = F.struct(
        wind_text.try_cast("double").alias("wind_mph"),
        slice_payload(-_TIME_LENGTH - len('"}'), _TIME_LENGTH).alias("local_time"),
    )
    use_fast_path = payload.cast("string").rlike(_FAST_PATH_PATTERN)
    return F.when(use_fast_path, fast_path_result).otherwise(parse_payload(payload))


def parse_payload(payload: Column) -> Column:
    """Decode a payload like ``decode_payload``, but always use the JSON parser."""
    text = F.try_validate_utf8(payload.cast("string"))
    wind_text = F.from_json(text, "wind_mph string")["wind_mph"]

    def to_reading(fields: Column) -> Column:
        wind = F.coalesce(fields["wind_mph"], F.when(wind_text == "NaN", float("nan")))
        return F.when(
            fields.isNotNull(),
            F.struct(wind.alias("wind_mph"), fields["localtime"].alias("local_time")),
        )

    return F.transform(F.array(parse_object(text, PAYLOAD_FIELDS)), to_reading)[0]
