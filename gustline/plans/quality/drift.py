"""Detect schema drift: added or retyped response fields that a fixed schema silently drops."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.json_text import parse_object
from gustline.schemas import DOCUMENT_FIELDS, iter_leaf_fields
from gustline.session import register_pickle_by_value
from gustline.sources.tables import read_table

register_pickle_by_value(__name__)

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Matches an object key (group 1), a string value (opening quote in group 2), or a number.
_JSON_TOKEN = rf'("{_REST_OF_STRING}\s*+:)|("){_REST_OF_STRING}|[-\d][-+.\deE]*+'


def extract_typed_paths(body: str) -> list[tuple[str, str]]:
    """Return the dotted path and JSON type of every leaf in an object. Arrays count as leaves."""
    typed_paths = set()
    stack = [("", json.loads(body, parse_int=float, strict=False))]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
            else:
                path = f"{prefix}{name}".encode(errors="replace").decode()
                typed_paths.add((path, _JSON_TYPES[type(value)]))
    return list(typed_paths)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observed response field and type as ``expected``, ``mistyped`` or ``unknown``.

    Responses are grouped by a structural fingerprint: a hash of the body with its string and
    number values stripped. There are few fingerprints, and only one response of each is traversed.
    """
    fingerprint = F.sha2(F.regexp_replace("body", _JSON_TOKEN, "$1$2"), 256)
    schema_variants = (
        read_table(spark, data_dir, "poll_responses")
        .select("poll_id", "polled_at", "body")
        .distinct()
        .filter(parse_object(F.col("body"), {"location": "string"}).isNotNull())
        .groupBy(fingerprint.alias("shape"))
        .agg(
            F.count("*").alias("polls"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.any_value("body").alias("example"),
        )
    )
    paths_udf = F.udf(
        extract_typed_paths,
        "array<struct<field_path: string, json_type: string>>",
        useArrow=True,
    )

    path = F.col("field_path")
    json_type = F.col("json_type")
    string_paths = [
        name for name, dtype in iter_leaf_fields(DOCUMENT_FIELDS) if dtype == "string"
    ]
    numeric_paths = [
        name for name, dtype in iter_leaf_fields(DOCUMENT_FIELDS) if dtype != "string"
    ]
    expected_type = F.when(path.isin(string_paths), "string").when(
        path.isin(numeric_paths), "number"
    )
    drift_status = (
        F.when(expected_type.isNull(), "unknown")
        .when(json_type.isin(F.lit("null"), expected_type), "expected")
        .otherwise("mistyped")
    )
    return (
        schema_variants.select(
            "polls", "first_seen", "last_seen", F.inline(paths_udf("example"))
        )
        .groupBy(path, json_type)
        .agg(
            F.sum("polls").alias("polls"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("verdict", drift_status)
    )
