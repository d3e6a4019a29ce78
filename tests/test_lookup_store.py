"""Tests that the lookup store contains the full vault and scans only a fraction per request."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_COALESCING,
    to_multiset,
    read_all_files,
    md5_key,
    count_scanned_rows,
)
from vaultwright.plans.retail import TABLES
from vaultwright.reports import jobs
from vaultwright.session import settings
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


@pytest.fixture(scope="module")
def store(spark, sample_folder) -> Warehouse:
    warehouse = Warehouse.at(spark)
    with settings(spark, NO_COALESCING):
        jobs.vault_lookup_store(spark, sample_folder, warehouse.root)
    return warehouse


def test_every_distinct_row_is_stored(spark, sample_folder, store):
    vault = Vault.from_folder(spark, sample_folder)
    for table in TABLES:
        assert to_multiset(store.read(table.name)) == to_multiset(
            set(vault.stored(table).collect())
        )


@pytest.mark.parametrize(
    ("table", "column", "value"),
    [
        ("hub_order", "order_id", "SO-000000001"),
        ("hub_order", "hub_order_id", md5_key("SO-000000001")),
        ("link_order_product", "hub_order_id", md5_key("SO-000000001")),
        (
            "link_order_product_by_hub_product",
            "hub_product_id",
            md5_key("PR-000000001"),
        ),
        (
            "link_order_customer_by_hub_customer",
            "hub_customer_id",
            md5_key("CU-000000001"),
        ),
    ],
)
def test_lookup_skips_unrelated_data(store, table, column, value):
    df = store.read(table)
    assert 0 < count_scanned_rows(df.filter(F.col(column) == value)) < 0.3 * df.count()


def test_order_lookup_skips_row_groups_in_store(spark, sample_folder, store):
    baseline_df, store_df = (
        jobs.order_lookup(spark, folder) for folder in (sample_folder, store.root)
    )
    assert to_multiset(store_df) == to_multiset(baseline_df)
    assert count_scanned_rows(store_df) < 0.5 * count_scanned_rows(baseline_df)


def test_subsequent_requests_are_read_only_and_prune_closed_versions(
    spark, sample_folder, store
):
    files_before = read_all_files(store.root)
    requests = {"order": ["SO-000000002", "unknown"]}
    result_df = jobs.vault_lookup_store(spark, sample_folder, store.root, requests)
    assert {row.business_key for row in result_df.collect()} == {"SO-000000002"}
    assert not any("is_open=false" in path for path in result_df.inputFiles())
    assert read_all_files(store.root) == files_before
    with pytest.raises(ValueError, match="no kind of key"):
        jobs.vault_lookup_store(spark, sample_folder, store.root, {"supplier": ["S-1"]})


def test_store_refreshes_when_source_vault_changes(
    spark, empty_folder, messy_folder, target
):
    assert jobs.vault_lookup_store(spark, empty_folder, target.root).isEmpty()
    assert not jobs.vault_lookup_store(spark, messy_folder, target.root).isEmpty()
