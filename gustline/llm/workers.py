"""Python worker utilities: size-bounded batches, per-worker object caching and file I/O."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from gustline.session import register_pickle_by_value
from gustline.sources import files

register_pickle_by_value(__name__)

T = TypeVar("T")
_BATCH_BYTES = 2**21


class WorkerLocal(Generic[T]):
    """An object built lazily once per Python worker and reused across tasks.

    ``source`` is broadcast, so it must have a fixed size, such as a vocabulary file.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], source: bytes
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MB in ``column``. Larger values are not split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // _BATCH_BYTES, prepend=-1))
        for start, stop in pairwise([*split_indices, batch.num_rows]):
            yield batch.slice(start, stop - start)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.to_qualified_uri(spark, folder).rstrip("/")


def task_file_name(suffix: str) -> str:
    """Return a part file name that is stable across task attempts and sorts by partition ID."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file_atomically(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A lost executor leaves no visible partial file, so its task can be retried safely.
    """
    filesystem, path = FileSystem.from_uri(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(address)
    return filesystem.open_input_file(path)
