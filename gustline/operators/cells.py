"""Wide-column layout: last-write-wins cells keyed by station, row key, family and qualifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import format_double, parse_plain_decimal
from gustline.operators.messages import ARRIVAL_ORDER
from gustline.operators.rows import last_per_key

COLUMN_FAMILY = "cf"
CELL_KEY = ("station_id", "row_key", "cell_family", "qualifier")
# Puts without a source message have no arrival order, so they sort before those that do.
PUT_ORDER = (*ARRIVAL_ORDER, "put_seq")


def encode_cell_value(value: Column, dtype: str) -> Column:
    """Encode a value of Spark type ``dtype`` as UTF-8 text, e.g. 8.0 becomes ``b"8.0"``."""
    return (format_double(value) if dtype == "double" else value.cast("string")).cast(
        "binary"
    )


def parse_cell_number(value: Column) -> Column:
    """Parse a cell value as a plain decimal or ``NaN``, returning null for anything else."""
    text = value.cast("string")
    return F.when(text == "NaN", float("nan")).otherwise(parse_plain_decimal(text))


def to_puts(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one put per row and measure, keyed by ``local_time``. Skip null keys or values."""
    dtypes = dict(df.dtypes)
    encoded_df = df.filter(F.col("local_time").isNotNull()).select(
        *keep,
        "station_id",
        F.col("local_time").cast("binary").alias("row_key"),
        F.lit(COLUMN_FAMILY).alias("cell_family"),
        *(
            encode_cell_value(F.col(name), dtypes[name]).alias(name)
            for name in measures
        ),
    )
    id_cols = [*keep, "station_id", "row_key", "cell_family"]
    puts_df = encoded_df.unpivot(id_cols, list(measures), "qualifier", "cell_value")
    return puts_df.filter(F.col("cell_value").isNotNull())


def get_latest_puts(
    puts_df: DataFrame, order_by: Sequence[str] = PUT_ORDER
) -> DataFrame:
    """Return the latest put for each cell, including the ordering columns."""
    return last_per_key(
        puts_df.select(*CELL_KEY, "cell_value", *order_by), CELL_KEY, order_by
    )


def get_visible_cells(
    puts_df: DataFrame, order_by: Sequence[str] = PUT_ORDER
) -> DataFrame:
    """Return each cell with its latest value."""
    return get_latest_puts(puts_df, order_by).drop(*order_by)


def wind_cells(puts_df: DataFrame) -> DataFrame:
    """Return the latest wind speed per ``station_id`` and ``local_time`` as ``cell_value``."""
    wind_df = puts_df.filter(
        (F.col("cell_family") == COLUMN_FAMILY) & (F.col("qualifier") == "wind_mph")
    )
    local_time = F.col("row_key").cast("string").alias("local_time")
    return get_visible_cells(wind_df).select("station_id", local_time, "cell_value")


def decode_cells(cells_df: DataFrame) -> DataFrame:
    """Decode the binary ``row_key`` and ``cell_value`` columns to strings."""
    return cells_df.withColumns(
        {name: decode_utf8(F.col(name)) for name in ("row_key", "cell_value")}
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(content.cast("string"))
