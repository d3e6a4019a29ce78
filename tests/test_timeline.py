"""Tests for per-key window functions, with and without range slicing, against a Python reference."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    NO_BROADCAST,
    to_multiset,
    create_df,
    max_partition_share,
    plan_of,
)
from vaultwright.operators.timeline import (
    SlicedTimeline,
    Timeline,
    following,
    previous,
    running_count,
    running_max,
    running_min,
)
from vaultwright.session import settings

HISTORY_LENGTHS = {"long": 900, "medium": 30, "pair": 2, "single": 1}


def generate_histories() -> dict[str, list[int]]:
    rng = random.Random(0)
    return {
        key: [rng.randint(-999, 999) for _ in range(size)]
        for key, size in HISTORY_LENGTHS.items()
    }


def create_history_df(spark):
    rows = [
        (key, *entry)
        for key, values in generate_histories().items()
        for entry in enumerate(values)
    ]
    return create_df(
        spark,
        "key string, time int, value int",
        random.Random(1).sample(rows, len(rows)),
    )


def test_window_functions_span_full_key_history(spark, either_plan):
    df = create_history_df(spark)
    result_df = Timeline.of(df, ["key"], "time").add(
        df,
        before=previous("value"),
        after=following("value"),
        least=running_min("value"),
        greatest=running_max("value"),
        number=running_count(),
    )
    expected = []
    for key, values in generate_histories().items():
        padded = [None, *values, None]
        for time, value in enumerate(values):
            neighbors = (padded[time], padded[time + 2])
            frame = values[: time + 1]
            expected.append(
                (key, time, value, *neighbors, min(frame), max(frame), len(frame))
            )
    assert to_multiset(result_df) == to_multiset(expected)


def test_long_history_is_split_across_partitions(spark, large_plans):
    df = create_history_df(spark)
    numbered_df = Timeline.of(df, ["key"], "time").add(df, number=running_count())
    assert max_partition_share(numbered_df.filter("number > 0")) < 1 / 3


@pytest.mark.parametrize(
    "key, time", [("0", "id % 3"), ("id", "id")], ids=["few times", "no hot key"]
)
def test_short_histories_are_not_sliced_regardless_of_row_count(
    spark, large_plans, key, time
):
    df = spark.range(100_000).selectExpr(f"{key} AS key", f"{time} AS time")
    assert not isinstance(Timeline.of(df, ["key"], "time"), SlicedTimeline)


@pytest.mark.parametrize(
    "key, shuffles", [("id DIV 4", 1), ("greatest(id, 10000) DIV 4", 2)]
)
def test_deduplication_shares_window_shuffle_unless_keys_are_skewed(
    spark, key, shuffles
):
    df = spark.range(30_000).selectExpr(f"{key} AS key", "id % 2 AS time")
    with settings(spark, NO_BROADCAST):
        timeline = Timeline.of(df, ["key"], "time")
        numbered_df = timeline.add(timeline.distinct(df), number=running_count())
        assert plan_of(numbered_df).count("hashpartitioning") == shuffles
    assert to_multiset(numbered_df) == to_multiset(
        (key, time, time + 1) for key, time in set(df.collect())
    )
