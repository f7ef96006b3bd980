"""Split each trigger's input into batches of complete time slots, in arrival order.

Files and offsets do not map reliably to time, so a trigger always fetches all available data. A
large backlog is then split at slot boundaries, and a live stream buffers slots that may still
receive rows.
"""

import json
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from statistics import median_low
from time import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import DAY, time_bucket_index
from gustline.functions.numbers import floor_div
from gustline.session import cached, materialize, scratch_tables
from gustline.settings import Settings
from gustline.sources import files
from gustline.sources.folders import VersionedFolder

_BATCHES_PER_TRIGGER = 2**20
# Placeholder for partitions that have not yet delivered data when an idle topic becomes active.
_UNSEEN = "unheard"


@dataclass
class _BatchPlan:
    """A plan for splitting a trigger's rows, saved up front so retries produce the same batches.

    Attributes:
        cuts: The starting slot of each batch after the first.
        active: The latest slot and last delivery time of each active partition.
    """

    cuts: list[int] = field(default_factory=list)
    active: dict[str, tuple[int, float]] = field(default_factory=dict)

    def is_due(self) -> Column:
        """Return a predicate that is true once all active partitions have passed a row's slot."""
        if not self.active:
            return F.lit(True)
        return F.col("_slot") < min(slot for slot, _ in self.active.values())


class Sequencer:
    """Splits a stream's rows into batches ordered by arrival time.

    A live stream emits a slot once every active partition has delivered a later one. A partition is
    considered idle, and no longer blocks progress, after delivering nothing for one slot plus
    ``idle_seconds``. A row that arrives after its slot was emitted goes into the next batch.

    Args:
        folder: The stream's progress directory.
        timestamp_col: The arrival timestamp column.
        partition: The column within which rows arrive in order. If None, no rows are buffered.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        settings: Settings,
        timestamp_col: str,
        partition: str | None,
    ) -> None:
        self._spark = stream.sparkSession
        self._folder = folder
        self._settings = settings
        self._slot = time_bucket_index(F.col(timestamp_col), settings.trigger_seconds)
        self._partition = partition
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*stream.dtypes, ("_slot", "bigint")]
        )
        self._kept_back = VersionedFolder(
            self._spark, f"{folder}/kept_back", schema, keep=2
        )
        self._saved_plans: deque[files.WrittenFolder] = deque()

    def batches(
        self, input_df: DataFrame, trigger_id: int
    ) -> Iterator[tuple[DataFrame, int, bool]]:
        """Yield the rows, batch ID and retry flag of each batch that has not yet completed."""
        prev_plan = self._saved_plan(trigger_id - 1) or _BatchPlan()
        plan = self._saved_plan(trigger_id)
        is_retry = plan is not None
        df = input_df.withColumn("_slot", self._slot)
        with scratch_tables(), ExitStack() as stack:
            if plan is None:
                plan = _BatchPlan()
                if self._settings.live and self._partition:
                    df = stack.enter_context(cached(df))
                    plan.active = self._active_partitions(df, prev_plan)
                    if not plan.active and not prev_plan.active:
                        return
            if prev_plan.active:
                df = df.unionByName(self._kept_back.read(before=trigger_id))
            if not is_retry:
                plan.cuts = self._cuts(df.filter(plan.is_due()))
                self._save(plan, trigger_id)
            if plan.active:
                self._kept_back.publish(df.filter(~plan.is_due()), trigger_id)

            for index, batch_df in enumerate(
                _split_at_boundaries(df.filter(plan.is_due()), plan.cuts)
            ):
                done_marker = f"{self._plan_folder(trigger_id)}/done-{index}"
                if not (is_retry and files.exists(self._spark, done_marker)):
                    yield batch_df.drop(
                        "_slot"
                    ), trigger_id * _BATCHES_PER_TRIGGER + index, is_retry
                    files.make_folder(self._spark, done_marker)
                    is_retry = False

    def _active_partitions(
        self, df: DataFrame, prev_plan: _BatchPlan
    ) -> dict[str, tuple[int, float]]:
        now, active = time(), dict(prev_plan.active)
        slot_ranges = (
            df.groupBy(self._partition).agg(F.min("_slot"), F.max("_slot")).collect()
        )
        if slot_ranges and not active:
            active[_UNSEEN] = min(min_slot for _, min_slot, _ in slot_ranges), now
        active |= {
            str(partition): (max_slot, now) for partition, _, max_slot in slot_ranges
        }
        timeout = self._settings.trigger_seconds + self._settings.idle_seconds
        return {
            name: (slot, seen_at)
            for name, (slot, seen_at) in active.items()
            if now - seen_at < timeout
        }

    def _cuts(self, df: DataFrame) -> list[int]:
        if not self._settings.batch_limit:
            return []
        count = F.col("count")
        by_slot = Window.orderBy("_slot")
        min_batch_size = F.ceil(
            F.sum(count).over(Window.partitionBy()) / _BATCHES_PER_TRIGGER
        )
        batch_size = F.greatest(min_batch_size, F.lit(self._settings.batch_limit))
        batch_index = floor_div(F.sum(count).over(by_slot) - count, batch_size)
        slots = df.groupBy("_slot").count().withColumn("batch", batch_index)
        return sorted(
            min_slot for _, min_slot in slots.groupBy("batch").min("_slot").collect()
        )[1:]

    def _plan_folder(self, trigger_id: int) -> str:
        return f"{self._folder}/triggers/{trigger_id:08d}"

    def _saved_plan(self, trigger_id: int) -> _BatchPlan | None:
        plan_json = files.read_marker(self._spark, self._plan_folder(trigger_id))
        return None if plan_json is None else _BatchPlan(**json.loads(plan_json))

    def _save(self, plan: _BatchPlan, trigger_id: int) -> None:
        plan_json = json.dumps(asdict(plan))
        self._saved_plans.append(
            files.write_marker(self._spark, self._plan_folder(trigger_id), plan_json)
        )
        if len(self._saved_plans) > 2:
            self._saved_plans.popleft().discard()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an empty rate source so triggers fire without new data and can flush buffered rows."""
    reader = stream.sparkSession.readStream.format("rate-micro-batch")
    ticks = reader.options(rowsPerBatch=1, numPartitions=1)
    null_cols = (F.lit(None).cast(column.dataType) for column in stream.schema)
    return stream.union(ticks.load().filter(F.lit(False)).select(*null_cols))


def _split_at_boundaries(df: DataFrame, boundaries: list[int]) -> Iterator[DataFrame]:
    """Yield one DataFrame per slot range, split at the given boundaries.

    The input is materialized in time partitions so that each batch can use partition pruning.
    """
    if not boundaries:
        yield df
        return
    width = median_low([stop - start for start, stop in pairwise(boundaries)] or [DAY])
    slot, period = F.col("_slot"), F.col("_period")
    partitioned_df = materialize(
        df.withColumn("_period", floor_div(slot, width)), ["_period"]
    )
    for start, stop in pairwise([None, *boundaries, None]):
        batch_df = partitioned_df
        if start is not None:
            batch_df = batch_df.filter((period >= start // width) & (slot >= start))
        if stop is not None:
            batch_df = batch_df.filter((period <= (stop - 1) // width) & (slot < stop))
        yield batch_df.drop("_period")
