"""Tests comparing satellite end-date repair and compaction with Python reference implementations."""

from __future__ import annotations

from itertools import groupby, pairwise

import pytest
from pyspark.sql import Row

from tests.support import to_multiset
from vaultwright.history.jobs import sat_compaction, sat_end_date_repair
from vaultwright.plans.retail import SATELLITES


def with_end_date(version: Row, end_date) -> tuple:
    return tuple({**version.asDict(), "load_end_date": end_date}.values())


def repaired(history: list[Row]) -> list[tuple]:
    closed_versions = [
        with_end_date(version, successor.load_date)
        for version, successor in pairwise(history)
    ]
    return [*closed_versions, history[-1]]


def compacted(history: list[Row]) -> list[tuple]:
    runs = [
        list(run) for _, run in groupby(history, key=lambda version: version.hash_diff)
    ]
    return [with_end_date(run[0], run[-1].load_end_date) for run in runs]


@pytest.mark.parametrize(
    "job, mend", [(sat_end_date_repair, repaired), (sat_compaction, compacted)]
)
def test_satellite_maintenance_matches_reference_and_is_idempotent(
    spark, messy_folder, messy_vault, target, job, mend
):
    job(spark, messy_folder, target.root)
    for satellite in SATELLITES:
        versions = sorted(set(messy_vault.stored(satellite).collect()))
        histories = [
            list(history) for _, history in groupby(versions, key=lambda row: row[0])
        ]
        expected = [version for history in histories for version in mend(history)]
        assert to_multiset(target.read(satellite.name)) == to_multiset(expected)
    assert job(spark, target.root).isEmpty()
