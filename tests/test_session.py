"""Tests for staging intermediate results and running actions concurrently."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from mastwatch.session import shared_folder, stage_to_parquet, run_concurrently


def test_staged_files_are_written_to_the_shared_folder(spark):
    folder = shared_folder(spark).uri.removeprefix("file:")
    assert all(folder in file for file in stage_to_parquet(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
