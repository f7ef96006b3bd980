"""Check block-wise ordered computations against sequential per-key implementations."""

import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustline.operators.cooldown import find_candidate_events, apply_cooldown
from gustline.operators.quantiles import exact_percentile
from gustline.operators.sequences import BlockedOrder, with_global_rank
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Sorted (key, time, value) rows covering dense, sparse, single-row and null keys."""
    rng = random.Random(0)
    rows_per_key = {1: 900, 2: 25, 3: 1, None: 60}
    return [
        (key, time, rng.choice([rng.randrange(-5, 5), rng.randrange(-(2**62), 2**62)]))
        for key, row_count in rows_per_key.items()
        for time in sorted(rng.sample(range(-700, 700), row_count))
    ]


@pytest.fixture(scope="module")
def frame(spark, series):
    return spark.createDataFrame(series, "station_id bigint, at bigint, value bigint")


def group_series_by_key(series: list[tuple]):
    for key, rows in groupby(series, lambda row: row[0]):
        _, times, values = zip(*rows)
        yield key, times, values


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_window_results_propagate_across_blocks(frame, series, width):
    order = BlockedOrder(["station_id"], ["at"], F.floor(F.col("at") / width))
    result_df = order.with_previous(frame, F.col("value"), "previous")
    result_df = order.with_running_max(
        order.with_row_number(result_df, "place"), F.col("value"), "top"
    )
    expected = [
        (key, *row)
        for key, times, values in group_series_by_key(series)
        for row in zip(
            times, values, (None, *values), range(1, 1000), accumulate(values, max)
        )
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_global_rank(frame, series):
    ranked_df = with_global_rank(frame, [F.desc("value")], "place")
    values = sorted((value for *_, value in series), reverse=True)
    assert collect_sorted_rows(ranked_df, "place", "value") == list(
        enumerate(values, 1)
    )


@pytest.mark.parametrize(
    ("pause", "cell"), [(1, 1), (2, 1), (7, 7), (90, 5), (90, 30), (5000, 10)]
)
def test_cooldown_matches_sequential_implementation(frame, series, pause, cell):
    expected = []
    for key, time, _ in series:
        if key and (
            not expected or expected[-1][0] != key or time - expected[-1][1] >= pause
        ):
            expected.append((key, time))
    assert collect_sorted_rows(apply_cooldown(frame.dropna(), pause, cell)) == expected


def test_cooldown_prunes_candidate_events_for_hot_key(spark):
    times = sorted(random.Random(3).sample(range(-50_000, 50_000), 30_000))
    events_df = spark.createDataFrame(
        pa.table({"station_id": [1] * len(times), "at": times})
    )
    expected = times[:1]
    for time in times:
        if time - expected[-1] >= 10_000:
            expected.append(time)
    assert collect_sorted_rows(apply_cooldown(events_df, 10_000, 1000)) == [
        (1, time) for time in expected
    ]
    num_windows = cells_per_window = 10
    assert find_candidate_events(events_df, 10_000, 1000).count() <= num_windows * sum(
        range(cells_per_window + 1)
    )


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile(frame, series, percent):
    expected = [
        (key, int(np.sort(values)[-(-len(values) * percent // 100) - 1]))
        for key, _, values in group_series_by_key(series)
    ]
    result_df = exact_percentile(frame, ["station_id"], "value", percent, "percentile")
    assert_same_rows(collect_sorted_rows(result_df), expected)
