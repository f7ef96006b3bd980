"""Tests for parsing and formatting payloads, documents, numbers and URLs. Corrupt input is synthetic."""

import math
from urllib.parse import unquote_plus

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions.documents import extract_wind_mph, build_request_url
from gustline.functions.numbers import (
    format_double,
    floor_div,
    parse_plain_decimal,
    round_to_tenths,
)
from gustline.functions.payloads import decode_payload, encode_payload, parse_payload
from tests.support.compare import (
    assert_column_mapping,
    assert_same_rows,
    collect_sorted_rows,
)

few_examples_settings = settings(max_examples=3, deadline=None, database=None)
TIME = "2024-10-27 01:30:00"


def test_decode_payload(spark):
    cases = {
        f'{{"wind_mph":8.1,"localtime":"{TIME}"}}': (8.1, TIME),
        f'{{"localtime":"{TIME}"}}': (None, TIME),
        '{"wind_mph":9,"localtime":"T","x":{"wind_mph":1}}': (9.0, "T"),
        '{"wind_mph":"9.5","localtime":"T"}': (None, "T"),
        '{"wind_mph":"Infinity","localtime":17}': (None, "17"),
        '{"WIND_MPH":9.5}': (None, None),
        f'{{"wind_mph":08.1,"localtime":"{TIME}"}}': None,
        f'{{"wind_mph":8.1,"localtime":"{TIME}"}} x': None,
        '{"wind_mph":9.5}{"wind_mph":9.5}': None,
        '{"wind_mph":9.5},{"wind_mph":9.5}': None,
        '{"wind_mph":9.5},{"_end_of_text":true}] junk': None,
        '[{"wind_mph":9.5}]': None,
        "": None,
    }
    assert_column_mapping(
        spark, lambda text: decode_payload(text.cast("binary")), "string", cases
    )


def test_fast_path_matches_parser_on_single_character_mutations(spark):
    valid_payload = f'{{"wind_mph":18.15,"localtime":"{TIME}"}}'
    replacements = ["", *'0.-e,: "\\\né']
    mutations = [
        valid_payload[:i] + char + valid_payload[i + 1 :]
        for i in range(len(valid_payload) + 1)
        for char in replacements
    ]
    payloads = spark.createDataFrame(
        [(text.encode(),) for text in mutations], "payload binary"
    )
    results_match = decode_payload(F.col("payload")).eqNullSafe(
        parse_payload(F.col("payload"))
    )
    assert payloads.filter(~results_match).collect() == []


@few_examples_settings
@given(st.lists(st.tuples(st.floats(allow_infinity=False), st.text()), min_size=40))
def test_payload_encoding_round_trips(spark, readings):
    readings = [*readings, (math.nan, TIME), (None, TIME), (1e7, None), (None, None)]
    df = spark.createDataFrame(readings, "wind double, time string")
    decoded = decode_payload(encode_payload(F.col("wind"), F.col("time")))
    assert_same_rows(
        collect_sorted_rows(df.select(F.inline(F.array(decoded)))),
        readings,
        tolerance=0,
    )


def test_extracts_wind_speed_from_document(spark):
    cases = {
        '{"current":{"humidity":"x","wind_mph":3}}': 3.0,
        '{"location":[],\n"current":{"wind_mph":3.5}}': 3.5,
        '{"current":{"wind_mph":"3"}}': None,
        '{"current":{"wind_mph":"NaN"}}': None,
        '{"current":{"wind_mph":3}': None,
        '[{"current":{"wind_mph":3}}]': None,
        "<html>": None,
    }
    assert_column_mapping(spark, extract_wind_mph, "string", cases)


@few_examples_settings
@given(st.lists(st.text(), min_size=40))
def test_city_url_encoding_round_trips(spark, cities):
    df = spark.createDataFrame(zip(cities), "city string")
    for city, url in df.select("city", build_request_url(F.col("city"), "e")).collect():
        assert url.isascii() and unquote_plus(url.removeprefix("e?q=")) == city


def test_numeric_formatting_parsing_and_rounding(spark):
    format_cases = {
        8.0: "8.0",
        -0.0: "-0.0",
        12345678.9: "12345678.9",
        5e-4: "0.0005",
        math.nan: "NaN",
    }
    assert_column_mapping(spark, format_double, "double", format_cases)
    parse_cases = {"-3": -3.0, "9.50": 9.5} | dict.fromkeys(
        ["9.", "7,5", "1e1", " 9", "9\n", "NaN"]
    )
    assert_column_mapping(spark, parse_plain_decimal, "string", parse_cases)
    assert_column_mapping(
        spark, round_to_tenths, "double", {30.15 - 10.1: 20.1, -0.25: -0.3}
    )
    division_cases = {-1: -1, -5: -1, 4: 0, 2**63 - 1: (2**63 - 1) // 5}
    assert_column_mapping(
        spark, lambda value: floor_div(value, 5), "bigint", division_cases
    )
