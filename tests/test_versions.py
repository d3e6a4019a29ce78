"""Table-driven tests for the SCD Type 2 merge. Timestamps are given as days of a single month."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import pytest

from tests.support import create_df
from vaultwright.operators.versions import merge_versions


class MergeCase(NamedTuple):
    stored: list[tuple[int, int | None, str]]
    observed: list[tuple[int, str]]
    merged: list[tuple[int, int | None, str, str]]


# Versions are (start, end, hash_diff). Among same-day incoming rows, the first takes precedence.
CASES = {
    "a new key": MergeCase([], [(1, "a")], [(1, None, "a", "insert")]),
    "no change": MergeCase([(1, None, "a")], [(2, "a")], [(1, None, "a", "keep")]),
    "a change": MergeCase(
        [(1, None, "a")], [(2, "b")], [(1, 2, "a", "close"), (2, None, "b", "insert")]
    ),
    "a change back": MergeCase(
        [],
        [(1, "a"), (2, "b"), (3, "b"), (4, "a")],
        [(1, 2, "a", "insert"), (2, 4, "b", "insert"), (4, None, "a", "insert")],
    ),
    "a late change": MergeCase(
        [(1, 5, "a"), (5, None, "c")],
        [(3, "b")],
        [(1, 3, "a", "close"), (3, 5, "b", "insert"), (5, None, "c", "keep")],
    ),
    "before the first version": MergeCase(
        [(5, None, "a")], [(2, "a")], [(2, 5, "a", "insert"), (5, None, "a", "keep")]
    ),
    "on a stored load date": MergeCase(
        [(1, None, "a")], [(1, "b")], [(1, None, "a", "keep")]
    ),
    "competing observations": MergeCase(
        [], [(1, "z"), (1, "a")], [(1, None, "z", "insert")]
    ),
    "stored faults and copies": MergeCase(
        [(1, None, "a"), (1, None, "a"), (2, 3, "a")],
        [(9, "a")],
        [(1, None, "a", "keep"), (2, 3, "a", "keep")],
    ),
}


def merge_all_cases(spark, **options) -> dict[str, list[tuple]]:
    def to_datetime(day: int | None) -> datetime | None:
        return day and datetime(2024, 1, day)

    stored_rows = []
    incoming_rows = []
    results = {name: [] for name in CASES}
    for name, case in CASES.items():
        stored_rows += [
            (name, to_datetime(start), hash_diff, to_datetime(end))
            for start, end, hash_diff in case.stored
        ]
        incoming_rows += [
            (name, to_datetime(day), hash_diff, rank)
            for rank, (day, hash_diff) in enumerate(case.observed)
        ]
    base_schema = "key string, load_date timestamp_ntz, hash_diff string"
    versions_df = merge_versions(
        create_df(spark, f"{base_schema}, load_end_date timestamp_ntz", stored_rows),
        create_df(spark, f"{base_schema}, precedence int", incoming_rows),
        "key",
        **options,
    )
    select_exprs = [
        "key",
        "day(load_date)",
        "day(load_end_date)",
        "hash_diff",
        "action",
    ]
    for key, *version in sorted(versions_df.selectExpr(*select_exprs).collect()):
        results[key].append(tuple(version))
    return results


@pytest.fixture(scope="module")
def merged(spark):
    return merge_all_cases(spark)


@pytest.mark.parametrize("name", CASES)
def test_merge_returns_expected_versions(merged, name):
    assert merged[name] == CASES[name].merged


def test_end_date_repair_also_applies_to_stored_versions(spark):
    repaired = merge_all_cases(spark, mend_end_dates=True)
    assert repaired["stored faults and copies"] == [
        (1, 2, "a", "keep"),
        (2, None, "a", "keep"),
    ]
