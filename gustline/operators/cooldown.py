"""Throttle events per station: keep the first, then the first after each cooldown expires.

Each selection depends on the previous one, but a hot station's events must not all go through one
task. Time is therefore split into buckets of width ``cell``, and buckets that are a multiple of the
cooldown (``pause``) apart form a lane. A cooldown starts and ends in the same lane, so the next
selected event is either in that lane's next bucket or the first event of a later bucket. This
allows two passes:

1. Prune each lane to its candidates: the first event of each bucket and all events that could be
   selected in a chain starting from one.
2. Scan each station's candidates in time order. They include every event that a full scan would
   select, so the result is the same.

Per-task input is bounded regardless of row count. With microsecond timestamps, 0.1 s buckets and a
30-minute cooldown, a lane holds at most 4.8 million timestamps per day, and its nth bucket has at
most n candidates. The scan streams the candidates and tracks only when the current cooldown ends.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import floor_div
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EVENT_SCHEMA = "station_id bigint, at bigint"


def apply_cooldown(events_df: DataFrame, pause: int, cell: int) -> DataFrame:
    """Keep events at least ``pause`` apart per ``station_id``, by integer timestamp ``at``."""
    candidates_df = find_candidate_events(events_df, pause, cell).repartition(
        "station_id"
    )
    sorted_df = candidates_df.sortWithinPartitions("station_id", "at")
    return sorted_df.mapInArrow(partial(_throttle_sorted_events, pause), _EVENT_SCHEMA)


def find_candidate_events(events_df: DataFrame, pause: int, cell: int) -> DataFrame:
    """Return the distinct events that could be selected, evaluating each lane independently."""
    if pause < cell or pause % cell:
        raise ValueError(f"A pause of {pause} is not a whole number of cells of {cell}")
    station_id, event_time = (
        F.col(name).cast("bigint") for name in ("station_id", "at")
    )
    by_lane = events_df.groupBy(
        station_id.alias("station_id"),
        floor_div(F.pmod(event_time, F.lit(pause)), cell),
    )
    lanes_df = by_lane.agg(F.sort_array(F.collect_set(event_time)).alias("times"))
    return lanes_df.select("station_id", "times").mapInArrow(
        partial(_prune_lanes, cell), _EVENT_SCHEMA
    )


def _prune_lanes(
    cell: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate events, vectorizing across lanes by concatenating their non-empty buckets."""
    for batch in batches:
        lane_ids = pc.list_parent_indices(batch["times"]).to_numpy()
        times = pc.list_flatten(batch["times"]).to_numpy()
        is_bucket_start = (np.diff(lane_ids, prepend=-1) != 0) | (
            np.diff(times // cell, prepend=0) != 0
        )
        positions = np.cumsum(is_bucket_start) * cell + times % cell
        successors = positions.searchsorted(positions + cell)
        has_successor = successors < lane_ids.searchsorted(lane_ids, side="right")

        is_candidate = is_bucket_start
        frontier = np.flatnonzero(is_bucket_start)
        while len(frontier):
            frontier = successors[frontier[has_successor[frontier]]]
            frontier = frontier[~is_candidate[frontier]]
            is_candidate[frontier] = True
        station_ids = batch["station_id"].take(lane_ids[is_candidate])
        yield pa.record_batch({"station_id": station_ids, "at": times[is_candidate]})


def _throttle_sorted_events(
    pause: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter sorted events to those at least ``pause`` after the station's last selected event."""
    current_station = cooldown_end = None
    for batch in batches:
        keep_mask = []
        for station_id, event_time in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            keep_mask.append(
                station_id != current_station or event_time >= cooldown_end
            )
            if keep_mask[-1]:
                current_station = station_id
                cooldown_end = event_time + pause
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
