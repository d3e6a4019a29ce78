"""Tests for the tables that a feed merge writes to its target."""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

import pytest

from tests import messy_tables
from tests.support import (
    NO_BROADCAST,
    actions,
    assert_matches_sql,
    to_multiset,
    read_all_files,
    create_df,
    md5_key,
    filter_by_input_path,
    get_shuffle_columns,
)
from vaultwright.loads import sql
from vaultwright.loads.backfill import backfill
from vaultwright.loads.extensions import integrate_sources
from vaultwright.loads.jobs import (
    feed_run_load,
    feed_vault_initial_load,
    feed_vault_merge,
    hub_merge,
    sat_order_customer_periods_load,
)
from vaultwright.loads.merge import (
    LoadCheckError,
    append_delta,
    merge_into,
    require_nothing_to_merge,
)
from vaultwright.loads.stage import Stage
from vaultwright.plans.retail import (
    FEED_PLAN,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUBS,
    LINKS,
    SAT_CUSTOMER,
    SAT_ORDER,
    SAT_PRODUCT,
    SATELLITES,
    TABLES,
)
from vaultwright.session import settings
from vaultwright.sources.staging import read_feed
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

OUTPUT_TABLES = [
    *(table.name for table in TABLES),
    "quarantine_order_feed",
    "unreadable_order_feed",
]


def merged_satellite_sql(satellite) -> str:
    history_sql = sql.merged_history(
        satellite.key, satellite.attribute_names, satellite.name
    )
    return f"SELECT {sql.VERSION_COLUMNS} FROM {history_sql}"


@pytest.fixture(scope="module")
def merged(spark, messy_folder) -> Warehouse:
    warehouse = Warehouse.at(spark)
    feed_vault_merge(spark, messy_folder, warehouse.root)
    return warehouse


@pytest.mark.parametrize("table", HUBS + LINKS, ids=lambda table: table.name)
def test_merge_preserves_existing_rows_and_keeps_keys_unique(
    merged, messy_vault, table
):
    merged_rows = merged.read(table.name).collect()
    assert set(messy_vault.stored(table).collect()) < set(merged_rows)
    assert len({row[table.key] for row in merged_rows}) == len(merged_rows)


@pytest.mark.parametrize("satellite", SATELLITES, ids=lambda table: table.name)
def test_satellites_contain_full_merged_history(merged, messy_folder, satellite):
    assert_matches_sql(
        merged.read(satellite.name), merged_satellite_sql(satellite), messy_folder
    )


def test_rows_with_null_business_keys_are_quarantined_unchanged(merged, messy_feed):
    null_key_df = messy_feed.filter("concat(order_id, customer_id, product_id) IS NULL")
    assert to_multiset(
        merged.read("quarantine_order_feed").drop("faulty_columns")
    ) == to_multiset(null_key_df)


def test_merge_is_idempotent_and_leaves_inputs_unchanged(spark, merged, messy_folder):
    def take_snapshot() -> list:
        return [
            read_all_files(messy_folder),
            *(to_multiset(merged.read(name)) for name in OUTPUT_TABLES),
        ]

    before = take_snapshot()
    report_df = feed_vault_merge(spark, messy_folder, merged.root, verify=False)
    assert to_multiset(report_df) == to_multiset((table.name, 0, 0) for table in TABLES)
    assert take_snapshot() == before


def test_supports_in_place_merge(spark, merged, messy_rows, tmp_path):
    folder = messy_tables.write_data_folder(tmp_path, messy_rows)
    hub_merge(spark, folder, folder)
    in_place_df = Vault.from_folder(spark, folder).stored(HUB_ORDER)
    assert to_multiset(in_place_df) == to_multiset(merged.read(HUB_ORDER.name))


def test_materialized_stage_produces_same_tables(
    spark, merged, messy_folder, target, large_plans
):
    feed_vault_merge(spark, messy_folder, target.root, verify=False)
    for name in OUTPUT_TABLES:
        assert to_multiset(target.read(name)) == to_multiset(merged.read(name))


def test_incremental_merges_match_single_merge(merged, messy_feed, messy_vault, target):
    plan = FEED_PLAN.into(SAT_ORDER, HUB_ORDER)
    for batch_filter in ("year(load_date) < 2024", "year(load_date) >= 2024"):
        merge_into(target, messy_feed.filter(batch_filter), plan, messy_vault)
    for table in plan.tables:
        assert to_multiset(target.read(table.name)) == to_multiset(
            merged.read(table.name)
        )


@pytest.mark.parametrize("table", [HUB_ORDER, SAT_ORDER], ids=lambda table: table.name)
def test_idempotency_check_detects_unmerged_rows(messy_vault, messy_feed, table):
    with pytest.raises(LoadCheckError, match=table.name):
        require_nothing_to_merge(messy_vault, Stage(messy_feed, FEED_PLAN.into(table)))


def test_backfill_produces_same_versions_as_single_merge(spark, sample_folder, target):
    feed_df = read_feed(spark, sample_folder)
    vault = Vault.from_folder(spark, sample_folder)
    rewritten_df = backfill(feed_df, vault, target, SAT_PRODUCT)
    satellite_df = target.read(SAT_PRODUCT.name)
    assert 0 < rewritten_df.count() < satellite_df.count()
    backfill_sql = f"(SELECT * EXCLUDE (origin) FROM ({sql.SAT_PRODUCT_BACKFILL}))"
    unaffected_sql = f"FROM ({merged_satellite_sql(SAT_PRODUCT)}) ANTI JOIN {backfill_sql} USING (hub_product_id)"
    assert_matches_sql(
        satellite_df, f"{backfill_sql} UNION ALL {unaffected_sql}", sample_folder
    )


@pytest.fixture(scope="module")
def deliveries(spark, sample_folder) -> list:
    feed_df = read_feed(spark, sample_folder)
    return [
        feed_df.filter(f"arrived_at {operator} '2024-07-01'")
        for operator in ("<", ">=")
    ]


def test_second_backfill_preserves_earlier_versions(
    spark, sample_folder, deliveries, target
):
    def backfill_and_read_versions(feed_df):
        backfill(feed_df, Vault.from_folder(spark, sample_folder), target, SAT_PRODUCT)
        return to_multiset(target.read(SAT_PRODUCT.name).drop("load_end_date"))

    first, second, replayed = map(
        backfill_and_read_versions, [*deliveries, deliveries[1]]
    )
    assert first < second == replayed


def test_deltas_accumulate_and_replayed_batch_adds_no_rows(
    spark, sample_folder, deliveries, target
):
    def load_delta(feed_df):
        stage = Stage(feed_df, FEED_PLAN.into(SAT_CUSTOMER))
        vault = Vault.from_folder(spark, sample_folder)
        return to_multiset(append_delta(target, stage, SAT_CUSTOMER, vault))

    first, second, replayed = map(load_delta, [*deliveries, deliveries[1]])
    assert first and second and not replayed
    assert to_multiset(target.read("sat_customer_delta")) == first + second


@pytest.mark.parametrize(
    "job",
    [feed_vault_initial_load, feed_vault_merge, partial(feed_run_load, run="first")],
)
def test_vault_load_scans_feed_at_most_twice(spark, messy_folder, large_plans, job):
    with actions(spark) as executed_dfs:
        job(spark, messy_folder).collect()
    assert len(filter_by_input_path(executed_dfs, "order_feed.parquet")) in (1, 2)


def test_periods_load_quarantines_rows_with_null_link_keys(
    spark, messy_folder, messy_feed, target
):
    sat_order_customer_periods_load(spark, messy_folder, target.root)
    null_key_df = messy_feed.filter("order_id IS NULL OR customer_id IS NULL")
    assert to_multiset(
        target.read("quarantine_order_feed").drop("faulty_columns")
    ) == to_multiset(null_key_df)


def test_hub_row_uses_earliest_arriving_source(spark, target):
    schema = (
        "customer_id string, load_date timestamp_ntz, arrived_at timestamp_ntz,"
        " record_source string"
    )
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    late_df = create_df(
        spark,
        schema,
        [("CU-1", january, march, "edi"), (None, january, january, "edi")],
    )
    on_time_df = create_df(spark, schema, [("cu-1 ", february, february, "shop")])
    assert to_multiset(
        integrate_sources([late_df, on_time_df], target, HUB_CUSTOMER)
    ) == to_multiset(
        [(md5_key("CU-1"), "cu-1 ", february, "shop", "edi,shop", february)]
    )


def test_bulk_merge_produces_same_tables(
    spark, merged, messy_folder, target, bulk_plans
):
    feed_vault_merge(spark, messy_folder, target.root)
    for name in OUTPUT_TABLES:
        assert to_multiset(target.read(name)) == to_multiset(merged.read(name))


def test_large_idempotency_check_counts_missing_rows_with_one_shuffle_per_table(
    spark, merged, messy_vault, messy_feed
):
    plan = FEED_PLAN.into(HUB_ORDER, SAT_ORDER)
    with settings(spark, NO_BROADCAST), actions(spark) as executed_dfs:
        with pytest.raises(LoadCheckError) as exc_info:
            require_nothing_to_merge(messy_vault, Stage(messy_feed, plan))
        all_shuffles = get_shuffle_columns(executed_dfs[-1].select("*"))
    shuffles = [columns for columns in all_shuffles if "count" not in columns]
    assert len(shuffles) == len(plan.tables)
    assert not any(columns & {"hash_key", *SAT_ORDER.hashes} for columns in shuffles)
    for table in plan.tables:
        missing_count = (
            merged.read(table.name).count() - messy_vault.rows(table).count()
        )
        assert re.search(rf"'{table.name}': {missing_count}\b", str(exc_info.value))
