"""Shared streaming infrastructure: triggers, checkpoints and micro-batch preprocessing.

Most jobs keep their state in tables rather than in Spark's state store. A watermark would drop late
readings, which these jobs must not do, and a stateful function would process all of a high-volume
station's rows in one task. Spark may retry a failed micro-batch, so every write is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.session import (
    cached,
    scratch_tables,
    tune_session,
    min_shuffle_partitions,
)
from gustline.settings import Settings
from gustline.streaming.ledger import ProcessedRowBitmap
from gustline.streaming.sequencer import Sequencer, with_heartbeat

Step = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
# A task that reads 128 MB of files can produce up to ten million messages.
_TASKS_PER_READER = 8


@dataclass(frozen=True)
class MicroBatch:
    """A batch of rows that are processed together.

    Attributes:
        run_id: An ID that is stable across restarts and changes when the checkpoint is discarded.
        number: The batch ID, which increases monotonically within a run.
        is_retry: Whether an earlier attempt at this batch may have written output.
    """

    rows: DataFrame
    run_id: str
    number: int
    is_retry: bool = True

    @property
    def token(self) -> str:
        """An idempotency key that is unique to this micro-batch and stable across retries."""
        return f"{self.run_id}-{self.number:08d}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    In append mode, ``handle`` receives cached rows and is skipped for empty batches. The output of
    a streaming aggregation is passed through unchanged and must be read exactly once.

    Attributes:
        folder: The directory for the job's checkpoint and progress.
        interval_seconds: The live trigger interval. Defaults to ``settings.trigger_seconds``.
        sequencer: Splits rows into micro-batches. If omitted, each trigger produces one batch.
        condense: A transform applied to each micro-batch before caching, such as deduplication.
        ledger: Filters out rows already processed by an earlier micro-batch.
        finish: A callback that finalizes pending work once a bounded run has caught up.
    """

    stream: DataFrame
    handle: Callable[[MicroBatch], None]
    folder: str
    settings: Settings
    interval_seconds: int | None = None
    output_mode: str = "append"
    sequencer: Sequencer | None = None
    condense: Step | None = None
    ledger: ProcessedRowBitmap | None = None
    finish: Callable[[], None] | None = None

    def run(self) -> None:
        """Run until stopped in live mode; otherwise process the available data and return."""
        if self.settings.live:
            run_continuously(self)
        else:
            run_available_now(self)

    def start(self, live: bool) -> StreamingQuery:
        """Start a background query with a processing-time trigger if live, else available-now."""
        stream = with_heartbeat(self.stream) if self.sequencer else self.stream
        writer = (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_trigger)
        )
        if not live:
            return writer.trigger(availableNow=True).start()
        interval = self.interval_seconds or self.settings.trigger_seconds
        return writer.trigger(processingTime=f"{interval} seconds").start()

    def _on_trigger(self, df: DataFrame, trigger_id: int) -> None:
        # Each streaming query uses a cloned session, so this does not affect the caller's session.
        tune_session(df.sparkSession)
        run_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.output_mode != "append":
            self.handle(MicroBatch(df, run_id, trigger_id))
        elif self.sequencer is None:
            self._handle_cached(MicroBatch(df, run_id, trigger_id))
        else:
            with closing(self.sequencer.batches(df, trigger_id)) as batches:
                for batch_df, *metadata in batches:
                    self._handle_cached(MicroBatch(batch_df, run_id, *metadata))

    def _handle_cached(self, batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        ledger = self.ledger
        with scratch_tables(), ExitStack() as stack:
            with min_shuffle_partitions(spark, estimate_backlog_tasks(batch.rows)):
                df = self.condense(batch.rows) if self.condense else batch.rows
                df = stack.enter_context(cached(df))
                # Counting materializes the cache, giving later query plans the actual batch size.
                row_count, needs_dedup = (
                    ledger.size_up(df) if ledger else (df.count(), False)
                )
            stack.enter_context(
                min_shuffle_partitions(spark, row_count // ROWS_PER_TASK)
            )
            if needs_dedup:
                df = stack.enter_context(cached(ledger.unseen(df, batch.number)))
                row_count = df.count()
            if row_count == 0:
                return
            self.handle(replace(batch, rows=df))
            if ledger:
                ledger.record(df, batch.number)


def estimate_backlog_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed for a batch without counting its rows; return 0 if it is small.

    Spark reads at least a few MB per task, so a batch that leaves half of the cores idle is small.
    """
    num_partitions = df.rdd.getNumPartitions()
    is_backlog = 2 * num_partitions > df.sparkSession.sparkContext.defaultParallelism
    return num_partitions * _TASKS_PER_READER if is_backlog else 0


def get_progress_folder(work_dir: str, settings: Settings) -> str:
    """Return the directory for a stream's checkpoint and all state versioned by batch ID."""
    return f"{work_dir}/groups/{settings.group}"


def run_available_now(*jobs: StreamJob) -> None:
    """Run the jobs concurrently until they have processed all currently available data."""
    with _running_queries(jobs, live=False) as queries:
        for query in queries:
            query.awaitTermination()
    for job in jobs:
        if job.finish:
            job.finish()


def run_continuously(*jobs: StreamJob) -> None:
    """Run the jobs until one of them fails or is stopped, and then stop the others."""
    with _running_queries(jobs, live=True) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass


@contextmanager
def _running_queries(
    jobs: Sequence[StreamJob], live: bool
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(live))
        yield queries
    finally:
        for query in queries:
            # A live query being stopped by another thread becomes inactive before its batch ends.
            if live or query.isActive:
                query.stop()


def preview(df: DataFrame, settings: Settings) -> None:
    """Print the first rows of a batch if ``settings.preview_rows`` is set."""
    if settings.preview_rows:
        df.show(settings.preview_rows, truncate=False)
