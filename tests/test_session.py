"""Tests for background tasks that run concurrently with a ``with`` block."""

import time
from threading import Event

import pytest

from gustline.session import run_in_background


def fail() -> None:
    raise OSError("The step failed")


def test_background_task_runs_concurrently_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    block_started = Event()
    observed = []

    def task() -> None:
        observed.append((block_started.wait(30), sc.getLocalProperty("purpose")))

    sc.setLocalProperty("purpose", "alerts")
    with run_in_background(spark, task) as await_task:
        block_started.set()
        await_task()
        assert observed == [(True, "alerts")]
    sc.setLocalProperty("purpose", None)


def test_background_task_error_propagates_without_explicit_wait(spark):
    with pytest.raises(OSError, match="The step failed"), run_in_background(
        spark, fail
    ):
        pass


def test_failing_block_waits_for_background_task(spark):
    task_finished = Event()

    def task() -> None:
        time.sleep(0.3)
        task_finished.set()

    with pytest.raises(OSError), run_in_background(spark, task):
        fail()
    assert task_finished.is_set()
