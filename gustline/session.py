"""Spark session setup and helpers for caching and materializing data in shared storage."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gustline.sources import files

# Performance settings that do not affect results.
TUNING_CONF = {
    # Unlike legacy INT96, this type has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce a small cached micro-batch into a few partitions, and so a few output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Caches are read only a few times, and compression doubles the time to populate them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Narrow rows take about ten times their shuffle size in a hash table.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def build_session(
    app_name: str = "gustline",
    master: str | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Jobs also run on any other session, regardless of its time zone."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # One micro-batch overflows the default codegen cache, forcing every batch to recompile.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | TUNING_CONF | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply ``TUNING_CONF`` to a session without overriding explicitly set values."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def min_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily start shuffles with at least this many partitions. AQE coalesces small ones."""
    previous_value = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    current_partitions = int(
        previous_value or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(_INITIAL_PARTITIONS_CONF, max(partitions, current_partitions))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS_CONF)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_CONF, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return a job's output path: ``work_dir`` if set, else a unique path in the shared folder."""
    return (
        work_dir.rstrip("/")
        if work_dir
        else f"{get_shared_folder(spark)}/gustline/{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    The result survives executor loss and has no lineage. It also has accurate size statistics,
    whereas a checkpoint keeps its plan's size estimate, which blows up in iterative joins.
    """
    spark = frame.sparkSession
    output_folder = files.write_new(
        frame, f"{get_shared_folder(spark)}/gustline", partition_by
    )
    if stack := _scratch_stack.get():
        stack.callback(output_folder.discard)
    return spark.read.schema(frame.schema).parquet(output_folder.path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block."""
    with ExitStack() as stack:
        stack.callback(_scratch_stack.reset, _scratch_stack.set(stack))
        yield


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_tables():
        return outer_context.run(materialize, compute())


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes.

    Otherwise they remain until garbage collection, so a multi-step job needs disk for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def eagerly_cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but populate the cache up front so join planning uses the actual size."""
    with cached(frame):
        frame.count()
        yield frame


@contextmanager
def run_in_background(
    spark: SparkSession, step: Callable[[], None]
) -> Iterator[Callable[[], None]]:
    """Run ``step`` in a background thread and yield a function that waits for it.

    An action on a small batch spends most of its time planning and committing, leaving executors
    idle. The block always waits for the step on exit and raises if either fails. The step
    inherits the caller's job group, so stopping a stream cancels it too.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
        yield future.result
    future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
