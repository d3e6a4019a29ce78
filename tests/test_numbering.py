"""Tests for gapless row numbering."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import NO_COALESCING, to_multiset, create_df
from vaultwright.operators.numbering import number_rows, number_rows_by_content
from vaultwright.session import materialize, settings

TEXTS = [None, "", " a", "B", "a", "é", "\uffff", "📦"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return test rows, half of which are duplicates of a single row."""
    rng = random.Random(0)
    return [(rng.choice(TEXTS), rng.choice([None, 9, 10])) for _ in range(400)] + [
        ("a", 9)
    ] * 400


def stored(spark, rows, files):
    return materialize(
        create_df(spark, "text string, code int", rows).repartition(files), "rows"
    )


def test_assigns_unique_consecutive_row_ids(spark, rows):
    numbered_df = number_rows(stored(spark, rows, files=5))
    assert sorted(row.row_id for row in numbered_df.collect()) == list(
        range(1, len(rows) + 1)
    )
    assert to_multiset(numbered_df.drop("row_id")) == to_multiset(rows)


@pytest.mark.parametrize("files", [1, 5])
def test_numbering_by_content_sorts_by_code_point_with_nulls_last(spark, rows, files):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows_by_content(stored(spark, rows, files))
    assert to_multiset(numbered_df) == to_multiset(
        (row_id, *row) for row_id, row in enumerate(sorted_rows, start=1)
    )


def test_large_duplicate_group_is_numbered_across_multiple_tasks(spark, rows):
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows_by_content(stored(spark, rows, files=1))
    assert (
        max(to_multiset(numbered_df.select(F.input_file_name())).values())
        < len(rows) / 4
    )


def test_empty_partitions_leave_no_gaps(spark):
    sparse_df = spark.range(0, 60, numPartitions=6).filter(
        "id BETWEEN 12 AND 14 OR id > 57"
    )
    assert to_multiset(number_rows(sparse_df)) == to_multiset(
        enumerate([12, 13, 14, 58, 59], start=1)
    )
