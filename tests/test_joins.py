"""Tests for DataFrame size checks and skew-aware joins."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    to_multiset,
    create_df,
    max_partition_share,
    plan_of,
)
from vaultwright.operators import joins, skew
from vaultwright.operators.joins import (
    LOOKUP_JOIN_TYPES,
    lookup_join,
    filter_by_keys,
    anti_join,
)
from vaultwright.operators.sizing import is_small, repartition_if_small, stored_bytes
from vaultwright.session import materialize, settings


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: a third of the keys are 7, a sixth are null, the rest are uniform."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END")
    return materialize(spark.range(30_000).withColumn("key", key), "facts")


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        (7, "first"),
        (7, "second"),
        (None, "none"),
        *[(key, "x") for key in range(100, 900)],
    ]
    return create_df(spark, "key bigint, value string", rows)


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_standard_join(facts, lookup, how, either_plan):
    assert to_multiset(lookup_join(facts, lookup, "key", how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("sample_bytes", [skew.SAMPLE_BYTES, 10_000])
def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, facts, lookup, monkeypatch, sample_bytes
):
    monkeypatch.setattr(skew, "SAMPLE_BYTES", sample_bytes)
    with settings(spark, NO_BROADCAST):
        assert max_partition_share(facts.join(lookup, "key", "left")) > 0.5
        assert max_partition_share(lookup_join(facts, lookup, "key", "left")) < 0.25


def test_lookup_is_broadcast_only_within_threshold(spark, facts):
    key_counts_df = facts.groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(lookup_join(facts, key_counts_df, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "Broadcast" not in plan_of(lookup_join(facts, key_counts_df, "key"))


def test_uniform_keys_are_not_salted(spark, facts):
    with settings(spark, NO_BROADCAST):
        assert "_salt" not in plan_of(lookup_join(facts, facts.select("id"), "id"))


def test_lookup_join_rejects_right_join(facts, lookup):
    with pytest.raises(ValueError, match="right"):
        lookup_join(facts, lookup, "key", "right")


def test_dataframe_of_unknown_size_is_treated_as_large(spark):
    unknown_size_df = spark.sparkContext.emptyRDD().toDF("id int")
    assert stored_bytes(unknown_size_df) == math.inf
    assert not is_small(unknown_size_df)
    assert repartition_if_small(unknown_size_df) is unknown_size_df


@pytest.mark.parametrize("threshold", ["-1", "20kb", "10mb"])
def test_anti_join_excludes_existing_keys_at_any_broadcast_threshold(
    spark, facts, threshold
):
    incoming_df = create_df(
        spark, "key bigint, value string", [(7, "hot"), (8, "known"), (5000, "new")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unmatched_df = anti_join(incoming_df, facts, ["key"])
        assert to_multiset(unmatched_df) == to_multiset([(5000, "new")])
        assert ("In(key, [" in plan_of(unmatched_df)) == (threshold == "20kb")


def test_short_key_list_is_pushed_down_to_scan(spark, facts):
    [filtered_df] = filter_by_keys(
        [facts], create_df(spark, "key bigint", [(5,), (8,), (5,)]), "key"
    )
    assert "In(key, [5,8])" in plan_of(filtered_df)
    assert "Exchange" not in plan_of(filtered_df)


def test_timestamp_keys_are_not_shifted_by_time_zone(spark, either_plan):
    timestamps = [(datetime(2022, 3, 13, hour, 30),) for hour in range(8)]
    df, keys_df = (
        create_df(spark, "at timestamp_ntz", rows)
        for rows in (timestamps, timestamps[1:4])
    )
    [filtered_df] = filter_by_keys([df], keys_df, "at")
    assert to_multiset(filtered_df) == to_multiset(timestamps[1:4])


@pytest.mark.parametrize("n_keys", [joins.MAX_FILTER_KEYS, joins.MAX_FILTER_KEYS + 1])
def test_key_filter_preserves_duplicates_regardless_of_key_count(
    spark, n_keys, either_plan
):
    df = create_df(
        spark, "value string, id bigint", [("copy", 1)] * 3 + [("x", 2), ("y", -1)]
    )
    [filtered_df] = filter_by_keys([df], spark.range(n_keys), "id")
    assert to_multiset(filtered_df) == to_multiset([("copy", 1)] * 3 + [("x", 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_side_hot_key_is_distributed_across_partitions(
    spark, facts, lookup, how
):
    small_df, skewed_df = lookup, facts
    with settings(spark, NO_BROADCAST):
        joined_df = lookup_join(
            small_df, skewed_df, "key", how, lookup_profile=skewed_df
        )
        assert to_multiset(joined_df) == to_multiset(
            small_df.join(skewed_df, "key", how)
        )
        assert (
            max_partition_share(joined_df)
            < 0.25
            < 0.5
            < max_partition_share(small_df.join(skewed_df, "key", how))
        )
