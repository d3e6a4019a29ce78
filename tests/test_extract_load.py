"""Tests for the tables that the extract load writes to its target."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import to_multiset, crash_before_writing
from vaultwright.loads import extract
from vaultwright.loads.jobs import (
    extract_hub_product,
    extract_link_order_product,
    extract_sat_order_product,
    extract_vault_load,
)
from vaultwright.loads.merge import LoadCheckError
from vaultwright.plans.retail import HUB_PRODUCT, TABLES
from vaultwright.quality.jobs import dq_vault_audit
from vaultwright.reports.jobs import order_lookup
from vaultwright.sources.staging import read_extract
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

LOAD_DATE = datetime(2022, 3, 13, 2, 30)
KEY_PARTS = {
    "customer_id": ("segment", "country", "city", "state"),
    "order_id": ("ship_mode", "city"),
    "product_id": ("category", "sub_category"),
}


@pytest.fixture(scope="module")
def loaded(spark, messy_folder) -> Warehouse:
    warehouse = Warehouse.at(spark)
    extract_vault_load(spark, messy_folder, warehouse.root, LOAD_DATE, "till")
    return warehouse


def test_all_rows_have_given_load_date_and_record_source(loaded):
    metadata_df = Vault.from_warehouse(loaded).stacked(
        TABLES, "load_date", "record_source"
    )
    assert set(to_multiset(metadata_df.drop("hash_key"))) == {
        (table.name, LOAD_DATE, "till") for table in TABLES
    }


def test_loaded_vault_satisfies_constraints(spark, loaded, target):
    findings = dict(dq_vault_audit(spark, loaded.root, target.root).collect())
    checks_with_findings = {name for name in findings if findings[name]}
    assert checks_with_findings == {
        "changed_relationships",
        "stored_hashes",
        "value_limits",
    }

    # Expected findings: customers in the same city share order keys, and the extract load
    # computes hash diffs with a different rule.
    [(rule,)] = to_multiset(target.read("audit_changed_relationships").select("rule"))
    assert rule == "order_with_several_customers"
    assert (
        target.read("audit_stored_hashes")
        .filter("table_name NOT LIKE 'sat%'")
        .isEmpty()
    )


def test_quarantine_lists_missing_keys_for_each_row(loaded, messy_rows):
    missing_keys = [
        ",".join(key for key, parts in KEY_PARTS.items() if None in map(row.get, parts))
        for row in messy_rows["sales_extract"]
    ]
    quarantine_df = loaded.read("quarantine_sales_extract").select("faulty_columns")
    assert to_multiset(quarantine_df) == to_multiset(
        (keys,) for keys in missing_keys if keys
    )


def test_unparseable_measures_are_logged(loaded, messy_rows):
    logged_df = loaded.read("unreadable_sales_extract").filter(
        "faulty_columns LIKE '%discount%'"
    )
    discounts = [(row["discount"],) for row in messy_rows["sales_extract"]]
    unparseable = [("9.99995",), ("20%",)]
    assert to_multiset(logged_df.select("discount")) == to_multiset(
        row for row in discounts if row in unparseable
    )


def test_order_lookup_by_derived_business_key(spark, loaded):
    lines = order_lookup(spark, loaded.root, "Drone|Ash|1234").collect()
    assert {line.ship_mode for line in lines} == {"Drone"}
    assert [line.row_id for line in lines] == sorted({line.row_id for line in lines})


def test_reload_is_idempotent_regardless_of_row_order(spark, loaded, messy_folder):
    initial_report = to_multiset(loaded.read("load_report"))
    reordered_df = read_extract(spark, messy_folder).repartition(3)
    assert (
        to_multiset(extract.load_vault(reordered_df, loaded, LOAD_DATE, "till"))
        == initial_report
    )


def test_missing_line_items_fail_reconciliation(spark, messy_folder, monkeypatch):
    number_rows = extract.number_rows
    monkeypatch.setattr(
        extract, "number_rows", lambda df: number_rows(df).filter("row_id > 9")
    )
    with pytest.raises(LoadCheckError, match="link_order_product"):
        extract_vault_load(spark, messy_folder)


def test_link_is_not_committed_when_satellite_write_fails(spark, messy_folder, target):
    with crash_before_writing("sat_order_product"):
        extract_sat_order_product(spark, messy_folder, target.root)
    assert target.read("link_order_product").isEmpty()


def test_rejects_renumbering_line_items_without_reloading_satellite(
    spark, loaded, messy_folder
):
    with pytest.raises(ValueError, match="sat_order_product must be loaded too"):
        extract_link_order_product(spark, messy_folder, loaded.root)


def test_rejects_overwriting_vault_from_another_source(
    spark, messy_folder, messy_vault, target
):
    target.replace(HUB_PRODUCT.name, messy_vault.rows(HUB_PRODUCT))
    with pytest.raises(ValueError, match="another source"):
        extract_hub_product(spark, messy_folder, target.root)
