"""Tests for a vault deployed to the catalog and queried through SQL."""

from __future__ import annotations

import pytest

from tests import messy_tables
from tests.support import (
    NO_BROADCAST,
    actions,
    as_if_large,
    assert_matches_sql,
    to_multiset,
    read_all_files,
    max_partition_share,
    plan_of,
    get_shuffle_columns,
)
from vaultwright.loads import deploy, deployed
from vaultwright.loads.deployed import merge_into_schema
from vaultwright.loads.jobs import deployed_vault_load, feed_vault_merge, vault_deploy
from vaultwright.loads.sql import VAULT_DEPLOY
from vaultwright.plans.retail import FEED_PLAN, LINK_ORDER_PRODUCT, TABLES
from vaultwright.reports import sql
from vaultwright.session import settings
from vaultwright.sources.warehouse import Warehouse

VIEWS = {
    "v_current_customers": sql.CURRENT_CUSTOMERS,
    "v_current_products": sql.CURRENT_PRODUCTS,
    "v_current_orders": sql.CURRENT_ORDERS,
    "v_order_details": sql.ORDER_DETAILS,
}


@pytest.fixture(scope="module", autouse=True)
def location(spark, messy_folder, tmp_path_factory) -> str:
    """Deploy schema `dv` with multiple buckets and hot-key salting."""
    folder = str(tmp_path_factory.mktemp("deployed") / "team's vault")
    with pytest.MonkeyPatch.context() as patch, as_if_large(spark):
        patch.setattr(deploy, "BYTES_PER_BUCKET", 4_000)
        vault_deploy(spark, messy_folder, folder, "dv")
    return folder


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_deployed_tables_contain_deduplicated_rows(spark, messy_vault, table):
    assert to_multiset(spark.table(f"dv.{table.name}")) == to_multiset(
        set(messy_vault.stored(table).collect())
    )


@pytest.mark.parametrize("view", VIEWS)
def test_views_return_current_state(spark, messy_folder, view):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(spark.table(f"dv.{view}"), VIEWS[view], messy_folder)


def test_hub_satellite_join_avoids_shuffle(spark):
    with settings(spark, NO_BROADCAST):
        assert "Exchange" not in plan_of(spark.table("dv.v_current_customers"))


def test_sql_hash_function_matches_hub_key(spark):
    result_df = spark.sql("""
        SELECT order_id FROM dv.hub_order WHERE hub_order_id = dv.generate_hash_key(' so-000000000')
    """)
    assert to_multiset(result_df) == to_multiset([("SO-000000000",)])


def test_redeploy_overwrites_rows(spark, messy_folder, empty_folder, location):
    for folder in (empty_folder, messy_folder):
        assert_matches_sql(
            vault_deploy(spark, folder, location, "dv"), VAULT_DEPLOY, folder
        )
        assert_matches_sql(
            spark.table("dv.v_current_products"), sql.CURRENT_PRODUCTS, folder
        )


def test_rejects_invalid_schema_name(spark, messy_folder):
    with pytest.raises(ValueError, match="schema name"):
        vault_deploy(spark, messy_folder, schema="two words")


def test_hot_customer_key_does_not_skew_partitions(spark, tmp_path):
    metadata = {"load_date": messy_tables.TIMESTAMPS[0], "hash_diff": ""}
    orders = [{"hub_order_id": f"o{n}", **metadata} for n in range(9_000)]
    customers = [{"hub_customer_id": f"c{n}", **metadata} for n in range(9_000)]
    links = [
        {"link_order_customer_id": f"l{n}", **order, **customers[n if n % 3 else 0]}
        for n, order in enumerate(orders)
    ]
    tables = {"link_order_customer": links, "hub_order": orders, "sat_order": orders}
    tables |= {"hub_customer": customers, "sat_customer": customers}
    with settings(spark, NO_BROADCAST):
        vault_deploy(
            spark, messy_tables.write_data_folder(tmp_path, tables), schema="skewed"
        )
        view_df = spark.table("skewed.v_current_orders")
        assert view_df.count() == 9_000 and max_partition_share(view_df) < 0.2


def test_incremental_loads_accumulate_in_deployed_tables(
    spark, messy_folder, messy_feed, target, tmp_path
):
    folder = str(tmp_path / "deployed")
    vault_deploy(spark, messy_folder, folder, "loaded")
    deployed_files = read_all_files(folder)
    earlier_batch_df = messy_feed.filter("year(load_date) < 2024")
    merge_into_schema("loaded", earlier_batch_df, FEED_PLAN, Warehouse(spark, folder))

    feed_vault_merge(spark, messy_folder, target.root, verify=False)
    for _ in range(2):
        deployed_vault_load(spark, messy_folder, schema="loaded")
        for table in TABLES:
            assert to_multiset(spark.table(f"loaded.{table.name}")) == to_multiset(
                target.read(table.name)
            )
    for log_table in (FEED_PLAN.quarantine_table, FEED_PLAN.unreadable_table):
        assert to_multiset(Warehouse(spark, folder).read(log_table)) == to_multiset(
            target.read(log_table)
        )
    assert deployed_files.items() <= read_all_files(folder).items()
    redeploy_report_df = vault_deploy(spark, messy_folder, folder, "loaded")
    assert_matches_sql(redeploy_report_df, VAULT_DEPLOY, messy_folder)


def test_large_bucketed_load_uses_single_shuffle(
    spark, messy_folder, target, monkeypatch
):
    feed_vault_merge(spark, messy_folder, target.root, verify=False)
    monkeypatch.setattr(deploy, "BYTES_PER_BUCKET", 8_000)
    monkeypatch.setattr(deployed, "stored_bytes", lambda df: 0)
    with settings(spark, NO_BROADCAST), actions(spark) as executed_dfs:
        deployed_vault_load(spark, messy_folder, schema="bulk")
    written_dfs = [
        df for df in executed_dfs if df.columns == LINK_ORDER_PRODUCT.columns
    ]
    assert [len(get_shuffle_columns(df)) for df in written_dfs] == [1, 1]
    for table in TABLES:
        assert to_multiset(spark.table(f"bulk.{table.name}")) == to_multiset(
            target.read(table.name)
        )
