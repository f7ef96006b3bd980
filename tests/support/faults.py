"""Fault injection helpers that stop a job between writes or once a condition is met."""

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession


class Stopped(Exception):
    """Simulates a crash of the process running a job."""


@contextmanager
def fail_after_writes(writes: int) -> Iterator[None]:
    """Allow ``writes`` writes, raise ``Stopped`` after the last one, and fail any later writes."""
    call_counter = count(1)

    def limit_writes(write: Callable) -> Callable:
        def wrapper(*args, **kwargs) -> None:
            call_number = next(call_counter)
            if call_number <= writes:
                write(*args, **kwargs)
            if call_number >= writes:
                raise Stopped(f"Stopped after {writes} writes")

        return wrapper

    with ExitStack() as patches:
        for name in ("parquet", "insertInto"):
            replacement = limit_writes(getattr(DataFrameWriter, name))
            patches.enter_context(patch.object(DataFrameWriter, name, replacement))
        yield


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, allowing one more write per run. Return the failure count."""
    for failure_count in count():
        try:
            with fail_after_writes(failure_count + 1):
                job()
        except (Stopped, StreamingQueryException) as error:
            if "Stopped after" not in str(error):
                raise
        else:
            return failure_count


def stop_streams_when(spark: SparkSession, condition: Callable[[], bool]) -> None:
    """Stop all active streams in the background once ``condition`` holds, or after two minutes."""

    def wait_and_stop() -> None:
        deadline = time.monotonic() + 120
        while not condition() and time.monotonic() < deadline:
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()

    threading.Thread(target=wait_and_stop, daemon=True).start()
