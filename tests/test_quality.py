"""Tests for the output tables and parameters of data quality checks."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import actions, to_multiset, plan_of
from vaultwright.loads.jobs import feed_vault_initial_load
from vaultwright.loads.merge import merge_into
from vaultwright.plans.retail import FEED_PLAN, HUB_ORDER, TABLES
from vaultwright.quality import jobs
from vaultwright.quality.audit import AuditError
from vaultwright.quality.constraints import FOREIGN_KEYS
from vaultwright.sources.staging import read_feed


def test_validation_splits_feed_into_valid_and_quarantined_rows(
    spark, messy_folder, messy_feed, target
):
    jobs.feed_validation(spark, messy_folder, target.root)
    invalid_df = target.read("faulty_order_feed").drop("faults")
    assert to_multiset(read_feed(spark, target.root)) + to_multiset(
        invalid_df
    ) == to_multiset(set(messy_feed.collect()))


def test_valid_rows_pass_revalidation(spark, sample_folder, target):
    jobs.feed_validation(spark, sample_folder, target.root)
    assert not read_feed(spark, target.root).isEmpty()
    assert jobs.feed_validation(spark, target.root).isEmpty()


def test_domain_check_accepts_custom_allowed_values(spark, messy_folder, messy_rows):
    violations_df = jobs.dq_stage_domains(
        spark, messy_folder, {"state": ["OHIO ", "Oak|Ohio", "it's"]}
    )
    assert to_multiset(violations_df) == to_multiset(
        (
            table,
            "state",
            state,
            sum(row["state"] == state for row in messy_rows[table]),
            suggestion,
        )
        for table in ("sales_extract", "order_feed")
        for state, suggestion in [("Ohio", "OHIO "), ("Utah", None)]
    )


def test_duplicate_keys_are_saved_for_review(spark, messy_folder, messy_rows, target):
    jobs.dq_primary_keys(spark, messy_folder, target.root)
    key_counts = Counter(
        (
            table.name,
            row[table.key],
            row["load_date"] if "load_date" in table.primary_key else None,
        )
        for table in TABLES
        for row in messy_rows[table.name]
    )
    expected = [(*key, count) for key, count in key_counts.items() if count > 1]
    assert to_multiset(target.read("duplicate_keys")) == to_multiset(expected)


def test_full_orphan_rows_are_saved_for_review(spark, messy_folder, messy_rows, target):
    jobs.dq_foreign_keys(spark, messy_folder, target.root)
    expected_orphans = [
        (child.name, row[parent.key], row[child.key], row["record_source"])
        for child, parent in FOREIGN_KEYS
        for row in messy_rows[child.name]
        if all(
            row[parent.key] != parent_row[parent.key]
            for parent_row in messy_rows[parent.name]
        )
    ]
    actual_orphans = []
    for row in target.read("orphan_rows").collect():
        record = json.loads(row.orphan_row)
        child_key = next(iter(record.values()))
        orphan = (
            row.child_table,
            row.missing_key,
            child_key,
            record.get("record_source"),
        )
        actual_orphans += [orphan] * row.copies
    assert expected_orphans
    assert to_multiset(actual_orphans) == to_multiset(expected_orphans)


def test_strict_audit_raises_on_invalid_vault_and_saves_reports(
    spark, messy_folder, target
):
    with pytest.raises(AuditError, match="validity_periods"):
        jobs.dq_vault_audit(spark, messy_folder, target.root, strict=True)
    assert to_multiset(target.read("audit_validity_periods")) == to_multiset(
        jobs.dq_intervals(spark, messy_folder)
    )


def test_audit_of_loaded_messy_feed_reports_only_source_data_issues(
    spark, messy_folder, target
):
    feed_vault_initial_load(spark, messy_folder, target.root)
    findings = dict(jobs.dq_vault_audit(spark, target.root).collect())
    assert set(filter(findings.get, findings)) == {
        "changed_relationships",
        "value_limits",
    }
    assert jobs.dq_view_losses(spark, target.root).isEmpty()


def test_strict_audit_accepts_valid_vault_and_rejects_overlong_key(
    spark, messy_feed, target
):
    valid_df = messy_feed.filter(
        "length(concat(order_id, customer_id, product_id)) < 50"
    )
    truncated_columns = {
        name: F.left(name, F.lit(20))
        for name, dtype in valid_df.dtypes
        if dtype == "string"
    }
    valid_df = valid_df.withColumns({**truncated_columns, "discount": F.lit("0.1")})
    merge_into(target, valid_df, FEED_PLAN)
    findings = dict(jobs.dq_vault_audit(spark, target.root, strict=True).collect())
    assert [name for name in findings if findings[name]] == ["changed_relationships"]

    merge_into(
        target,
        valid_df.withColumn("order_id", F.lit("x" * 51)),
        FEED_PLAN.into(HUB_ORDER),
    )
    with pytest.raises(AuditError, match="{'value_limits': 1}"):
        jobs.dq_vault_audit(spark, target.root, strict=True)


def test_foreign_key_check_aggregates_only_orphan_rows(
    spark, messy_folder, large_plans
):
    with actions(spark) as executed_dfs:
        jobs.dq_foreign_keys(spark, messy_folder)
    plans = "".join(map(plan_of, executed_dfs))
    assert "SortMergeJoin LeftSemi" in plans
    assert not re.search(r"Keys \[\d+\]: .*record_source", plans)


def test_key_repair_preserves_all_rows_and_is_idempotent(
    spark, messy_folder, messy_vault, target
):
    jobs.vault_key_repair(spark, messy_folder, target.root)
    for table in TABLES:
        key_columns = [vault_table.key for vault_table in (table, *table.parents)]
        quarantined_df = target.read(f"set_aside_{table.name}").drop("action")
        assert set(quarantined_df.collect()) <= set(messy_vault.stored(table).collect())
        combined_df = target.read(table.name).union(quarantined_df)
        assert to_multiset(combined_df.drop(*key_columns)) == to_multiset(
            messy_vault.rows(table).drop(*key_columns)
        )
    assert jobs.vault_key_repair(spark, target.root).isEmpty()
