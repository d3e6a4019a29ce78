"""Tests for atomic, idempotent writes to warehouse tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    crash_before_writing,
    create_df,
    md5_key,
    count_scanned_rows,
    get_shuffle_columns,
)
from vaultwright.sources import warehouse
from vaultwright.sources.warehouse import Warehouse


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key string, value int", values)


def test_creates_empty_table_with_declared_schema(target, rows):
    target.create("facts", rows().schema)
    assert target.read("facts").dtypes == rows().dtypes
    assert target.read("facts").isEmpty()


def test_appends_accumulate_until_table_is_replaced(spark, target, rows):
    target.append("facts", rows(("a", 1)))
    target.append("facts", rows(("a", 1), ("b", 2)))
    snapshot_df = target.read("facts")
    target.replace("facts", rows(("c", 3)))
    assert to_multiset(Warehouse(spark, target.root).read("facts")) == to_multiset(
        [("c", 3)]
    )
    assert to_multiset(snapshot_df) == to_multiset([("a", 1), ("a", 1), ("b", 2)])


def test_upsert_replaces_all_rows_for_matching_keys_only(target, rows, either_plan):
    target.upsert("facts", rows(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    target.upsert("facts", rows(("a", 3), ("b", 2), ("d", 1)))
    target.upsert("facts", rows(("b", 3), ("b", 4)))
    target.append("facts", rows(("a", 4)))
    expected = [("a", 3), ("a", 4), ("b", 3), ("b", 4), ("c", 1), ("d", 1)]
    assert to_multiset(target.read("facts")) == to_multiset(expected)
    keys_df = rows(("a", 0), ("c", 0)).select("key")
    assert to_multiset(target.read("facts", for_keys=keys_df)) == to_multiset(
        [("a", 3), ("a", 4), ("c", 1)]
    )


def test_upserts_over_limit_are_compacted_into_one_directory(target, rows, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_UPSERTS", 2)
    for value in range(4):
        target.upsert("facts", rows(("shared", value), (f"own {value}", value)))
    assert len(target.writes("facts")) - len(target.unused_folders("facts")) == 1
    assert to_multiset(target.read("facts")) == to_multiset(
        [("shared", 3), *[(f"own {n}", n) for n in range(4)]]
    )


def test_append_is_idempotent_per_step(target, rows):
    target.append("facts", rows(("a", 1)), "2024-01-08")
    assert to_multiset(
        target.append("facts", rows(("b", 2)), "2024-01-08")
    ) == to_multiset([("a", 1)])
    assert to_multiset(target.read("facts")) == to_multiset([("a", 1)])
    assert target.has_step("facts", "2024-01-08") and not target.has_step(
        "facts", "2024"
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, target, rows):
    target.replace("facts", rows(("a", 1)))
    failing_df = spark.range(1).select(
        F.lit("b"), F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        target.replace("facts", failing_df.toDF("key", "value"), "second")
    assert to_multiset(target.read("facts")) == to_multiset([("a", 1)])
    target.replace("facts", rows(("b", 2)), "second")
    assert to_multiset(target.read("facts")) == to_multiset([("b", 2)])


def test_ignores_files_from_uncommitted_write(target, rows):
    target.append("facts", rows(("a", 1)))
    uncommitted_path = f"{target.root}/facts/000002-append-0123456789ab-second"
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(("b", 2)).write.options(**no_success_marker).parquet(uncommitted_path)
    target.append("facts", rows(("b", 2)), "second")
    assert to_multiset(target.read("facts")) == to_multiset([("a", 1), ("b", 2)])
    assert [Path(path).name for path in target.unused_folders("facts")] == [
        Path(uncommitted_path).name
    ]


def test_multi_table_replace_is_atomic(target, rows):
    target.replace_together({"one": rows(("old", 1)), "other": rows(("old", 2))})
    new_tables = {"one": rows(("new", 1)), "other": rows(("new", 2))}
    with crash_before_writing("other"):
        target.replace_together(new_tables)
    assert [target.read(table).first().key for table in new_tables] == ["old", "old"]
    target.replace_together(new_tables)
    assert [to_multiset(target.read(table)) for table in new_tables] == [
        to_multiset(new_tables[table]) for table in new_tables
    ]


def test_tag_column_is_returned_by_write_but_excluded_from_table(target, rows):
    tagged_df = rows(("a", 1)).withColumn("action", F.lit("insert"))
    assert to_multiset(target.append("facts", tagged_df, tag="action")) == to_multiset(
        [("a", 1, "insert")]
    )
    assert to_multiset(target.read("facts")) == to_multiset([("a", 1)])


def test_rejects_schema_mismatch(target, rows):
    target.create("facts", rows().schema)
    with pytest.raises(ValueError, match="declared as"):
        target.append("facts", rows(("a", 1)).withColumn("value", F.lit("text")))


@pytest.mark.parametrize("step", ["../outside", "two words", "any*"])
def test_rejects_step_names_with_unsafe_path_characters(target, rows, step):
    with pytest.raises(ValueError, match="must consist of"):
        target.append("facts", rows(("a", 1)), step)


def test_small_upserts_are_compacted_without_rewriting_table(
    spark, target, rows, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_UPSERTS", 2)
    target.replace(
        "facts", spark.range(5_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    )
    for value in range(1, 6):
        target.upsert("facts", rows((md5_key(0), value), (md5_key(value), value)))
    assert [write.mode for write in target.live_writes("facts")] == ["replace", "fold"]
    values = sorted(row.value for row in target.read("facts").collect())
    assert values == [0] * 4_994 + [1, 2, 3, 4, 5, 5]


def test_history_upsert_replaces_from_load_date_and_stores_open_rows_separately(
    spark, target
):
    def create_versions_df(*intervals):
        records = [
            (key, *(year and datetime(year, 1, 1) for year in years))
            for key, *years in intervals
        ]
        schema = "key string, load_date timestamp_ntz, load_end_date timestamp_ntz"
        return create_df(spark, schema, records)

    target.upsert(
        "sat",
        create_versions_df(("a", 2020, 2021), ("a", 2021, None), ("b", 2020, None)),
    )
    target.upsert("sat", create_versions_df(("a", 2021, 2023), ("a", 2023, None)))
    target.upsert(
        "sat",
        create_versions_df(("a", 2021, 2022), ("a", 2022, None), ("b", 2020, 2021)),
    )
    open_versions = [("a", 2022, None)]
    closed_versions = [("a", 2020, 2021), ("a", 2021, 2022), ("b", 2020, 2021)]
    assert to_multiset(target.read("sat")) == to_multiset(
        create_versions_df(*closed_versions, *open_versions)
    )
    assert to_multiset(target.read("sat", open_only=True)) == to_multiset(
        create_versions_df(*open_versions)
    )


def test_lookup_by_id_skips_row_groups(spark, target):
    target.append(
        "hub", spark.range(0, 8_000, 1, 8).selectExpr("md5(string(id)) AS order_id")
    )
    assert (
        count_scanned_rows(target.read("hub").filter(F.col("order_id") == md5_key(7)))
        == 1_000
    )


def test_read_shuffles_all_upsert_keys_once(target, rows):
    for value, keys in enumerate(["abc", "ab", "bd"]):
        target.upsert("facts", rows(*((key, value) for key in keys)))
    assert len(get_shuffle_columns(target.read("facts"))) == 1
    assert to_multiset(target.read("facts")) == to_multiset(
        [("a", 1), ("b", 2), ("c", 0), ("d", 2)]
    )
