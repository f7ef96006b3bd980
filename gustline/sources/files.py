"""Parquet folder I/O for Hadoop file systems with atomic rename, which streaming also requires."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gustline.operators.rows import create_empty_df

_MARKER_FILE = "note.txt"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, location = _resolve_hadoop_path(spark, path)
    return fs.exists(location)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for clients other than Spark."""
    fs, location = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(location).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, location = _resolve_hadoop_path(spark, path)
    if not fs.exists(location):
        fs.mkdirs(location)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, location = _resolve_hadoop_path(spark, path)
    if not fs.exists(location):
        return []
    return [status.getPath().getName() for status in fs.listStatus(location)]


def read_folder(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    if not exists(spark, path):
        return empty_df
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*empty_df.columns)
    )


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder as a streaming DataFrame."""
    fs, location = _resolve_hadoop_path(spark, path)
    if fs.isFile(location):
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = f"{location.getParent().toString()}/{{{location.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


class WrittenFolder:
    """A handle to a folder just created by this module. Only these folders can be deleted."""

    def __init__(self, fs: JavaObject, location: JavaObject) -> None:
        self._system = fs
        self._location = location

    @property
    def path(self) -> str:
        """The folder's path."""
        return self._location.toString()

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def write_new(
    df: DataFrame, parent: str, partition_by: Sequence[str] = ()
) -> WrittenFolder:
    """Write Parquet to a new, uniquely named folder under ``parent``."""
    path = f"{parent}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return WrittenFolder(*_resolve_hadoop_path(df.sparkSession, path))


def write_once(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> WrittenFolder | None:
    """Atomically create a Parquet folder. If it already exists, do nothing and return None.

    Rows are staged and then renamed into place, so readers never see a partial write and failures
    are safe to retry. ``validate`` receives the staged rows and may raise to reject them.
    """
    spark = df.sparkSession
    fs, location = _resolve_hadoop_path(spark, path)
    if fs.exists(location):
        return None
    staging_path = write_new(
        df, f"{location.getParent().toString()}/_staging", partition_by
    ).path
    if validate:
        validate(spark.read.schema(df.schema).parquet(staging_path))
    return _commit_staging_folder(spark, staging_path, path)


def write_marker(spark: SparkSession, path: str, text: str) -> WrittenFolder:
    """Atomically create a folder with a small text marker file, without running a Spark job."""
    staging_path = f"{path.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
    fs, location = _resolve_hadoop_path(spark, f"{staging_path}/{_MARKER_FILE}")
    with closing(fs.create(location)) as file:
        file.write(text.encode())
    return _commit_staging_folder(spark, staging_path, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by ``write_marker``, or None if the marker does not exist."""
    fs, location = _resolve_hadoop_path(spark, f"{path}/{_MARKER_FILE}")
    if not fs.exists(location):
        return None
    with closing(fs.open(location)) as file:
        return bytes(file.readAllBytes()).decode()


def _commit_staging_folder(
    spark: SparkSession, staging_path: str, path: str
) -> WrittenFolder:
    fs, location = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], location):
        raise OSError(f"Could not rename {staging_path} to {path}")
    return WrittenFolder(fs, location)
