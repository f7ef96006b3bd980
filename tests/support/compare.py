"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from gustline.statements import load_statement


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timezone-aware timestamps to naive UTC."""
    table = _to_arrow_table(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return _normalize_and_sort_rows(zip(*values))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, with NaNs equal and doubles within ``tolerance``."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row}; {len(actual)} rows, {len(expected)} expected"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_column_mapping(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    data_type: str,
    cases: Mapping,
) -> None:
    """Assert that ``transform`` maps each key of ``cases``, typed ``data_type``, to its value."""
    input_df = spark.createDataFrame(zip(cases), f"value {data_type}")
    outputs = [
        output for (output,) in input_df.select(transform(input_df.value)).collect()
    ]
    assert dict(zip(cases, outputs)) == cases


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_reference_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Run the named reference SQL and return the selected columns as sorted rows."""
    return collect_sorted_rows(query(data_dir, load_statement(name)), *columns)


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that a result has the same columns, types and rows as the named reference SQL."""
    actual = _to_arrow_table(result)
    expected = query(data_dir, load_statement(name))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _normalize_and_sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def normalize_value(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
