"""Readers for the input tables. Each is a ``NAME.parquet`` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.schemas import TABLE_SCHEMAS
from gustline.sources.files import stream_files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema, dropping any extra partition columns."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
