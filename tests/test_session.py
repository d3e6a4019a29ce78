"""Tests for scratch storage and concurrent job execution."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from vaultwright.session import (
    checkpoint,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(conf={})
    session.sparkContext = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "numbers")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_job])
    assert completed


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def list_data_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    existing_df = materialize(spark.range(3), "earlier")
    files_before = list_data_files()
    with scratch_scope(spark):
        with scratch_scope(spark):
            [intermediate_df] = run_concurrently(
                spark, [lambda: materialize(existing_df, "passing")]
            )
            result_df = materialize(checkpoint(intermediate_df), "result", keep=True)
        assert {path.parent.name[:6] for path in list_data_files() - files_before} == {
            "result"
        }
        assert result_df.count() == 3
    assert list_data_files() == files_before
