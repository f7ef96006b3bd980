"""A job's subscription to the topic: its checkpoint and the state tied to that checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.messages import MESSAGE_ID_COLUMNS
from gustline.operators.rows import repartition_large_scan, deduplicate_rows
from gustline.settings import Settings
from gustline.sources.folders import VersionedFolder
from gustline.sources.topics import Topic, open_input_topic
from gustline.streaming.jobs import (
    MicroBatch,
    Step,
    StreamJob,
    estimate_backlog_tasks,
    get_progress_folder,
)
from gustline.streaming.ledger import ProcessedRowBitmap
from gustline.streaming.sequencer import Sequencer

# A retried micro-batch needs the previous state version.
_RETAINED_STATE_VERSIONS = 2


@dataclass(frozen=True)
class Subscription:
    """A topic consumed from its earliest offset, with progress checkpointed under ``work``."""

    topic: Topic
    work: str
    settings: Settings
    _states: list[VersionedFolder] = field(default_factory=list, init=False)

    @property
    def folder(self) -> str:
        """The progress folder. A replay under another consumer group starts with an empty one."""
        return get_progress_folder(self.work, self.settings)

    def messages(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return self.topic.stream()

    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch's messages. Broker batches skip this, avoiding a shuffle."""
        if not self.topic.repeats_rows:
            return df
        return deduplicate_rows(
            repartition_large_scan(df, MESSAGE_ID_COLUMNS)
            if estimate_backlog_tasks(df)
            else df
        )

    def state(self, name: str, schema: str) -> VersionedFolder:
        """Register and return a state table versioned by batch number.

        Each micro-batch reads the version before its own number and publishes under that number.
        Once a run has caught up, only the latest version it wrote is retained.
        """
        path = f"{self.folder}/{name}"
        self._states.append(
            VersionedFolder(self.topic.spark, path, schema, _RETAINED_STATE_VERSIONS)
        )
        return self._states[-1]

    def job(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        *,
        arrival: str = "broker_ts",
        in_order: bool = True,
        condense: Step | None = None,
        skip_handled: bool = False,
        finish: Callable[[], None] | None = None,
    ) -> StreamJob:
        """Build a job that processes a stream derived from ``messages``, one slot at a time.

        Args:
            arrival: Name of the stream's arrival time column.
            in_order: Whether a live run waits for the slowest partition. Not needed for jobs that
                correct their results when rows arrive out of order.
            skip_handled: Whether to skip messages already processed in an earlier micro-batch.
        """
        processed_rows = None
        if skip_handled and self.topic.repeats_rows:
            path = f"{self.folder}/handled"
            processed_rows = ProcessedRowBitmap(
                self.topic.spark, path, "msg_offset", arrival, "msg_partition"
            )
        partition_col = "msg_partition" if in_order else None

        def finish_and_clean_up() -> None:
            if finish:
                finish()
            self._tidy()

        return StreamJob(
            stream,
            process_batch,
            self.folder,
            self.settings,
            sequencer=Sequencer(
                stream, self.folder, self.settings, arrival, partition_col
            ),
            condense=condense,
            ledger=processed_rows,
            finish=finish_and_clean_up,
        )

    def aggregate_job(
        self,
        aggregate_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str,
    ) -> StreamJob:
        """Build a job that processes a streaming aggregation of ``messages`` in ``output_mode``."""
        return StreamJob(
            aggregate_df,
            process_batch,
            self.folder,
            self.settings,
            output_mode=output_mode,
            finish=self._tidy,
        )

    def _tidy(self) -> None:
        for state in self._states:
            state.trim(keep=1)


def subscribe(
    spark: SparkSession, data_dir: str, work_dir: str, settings: Settings
) -> Subscription:
    """Subscribe to the configured topic, falling back to the one in the data folder."""
    return Subscription(open_input_topic(spark, data_dir, settings), work_dir, settings)
