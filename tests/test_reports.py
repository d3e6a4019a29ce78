"""Report tests beyond the SQL comparisons: sort order, parameters, publishing and query plans."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest

from tests.support import (
    NO_BROADCAST,
    actions,
    assert_matches_sql,
    to_multiset,
    plan_of,
    filter_by_input_path,
)
from vaultwright.history import jobs as history
from vaultwright.plans.retail import TABLES
from vaultwright.reports import jobs, sql
from vaultwright.reports.dashboard import PANELS
from vaultwright.session import settings


def test_categories_are_sorted_by_profit_descending(spark, messy_folder):
    profits = [
        row.total_profit
        for row in jobs.sales_by_category(spark, messy_folder).collect()
    ]
    assert profits == sorted(
        profits, key=lambda profit: (profit is None, profit), reverse=True
    )


def test_order_lines_are_sorted_by_row_id(spark, sample_folder):
    row_ids = [row.row_id for row in jobs.order_lookup(spark, sample_folder).collect()]
    assert len(row_ids) > 1
    assert row_ids == sorted(row_ids, key=lambda row_id: (row_id is None, row_id))


def test_product_versions_are_sorted_by_valid_from(spark, sample_folder):
    start_dates = [
        row.valid_from
        for row in history.product_history(spark, sample_folder).collect()
    ]
    assert len(start_dates) > 1
    assert start_dates == sorted(start_dates)


@pytest.mark.parametrize(
    "job, key",
    [
        (jobs.customer_lookup, "cu-000000000"),
        (jobs.order_lookup, "SO-000000000 "),
        (history.product_history, "it's unknown"),
    ],
)
def test_lookup_requires_exact_key_match(spark, messy_folder, job, key):
    assert job(spark, messy_folder, key).isEmpty()


def test_rejects_timezone_aware_timestamp(spark, messy_folder):
    with pytest.raises(ValueError, match="no time zone"):
        history.customers_as_of(spark, messy_folder, datetime(2023, 1, 1, tzinfo=UTC))


def test_dashboard_panel_totals_match_order_details(spark, messy_folder):
    [totals] = (
        jobs.order_details(spark, messy_folder)
        .selectExpr("count(*)", "sum(sales)")
        .collect()
    )
    panels = jobs.sales_dashboard(spark, messy_folder).groupBy("panel")
    assert to_multiset(panels.sum("positions", "total_sales")) == to_multiset(
        (panel, *totals) for panel in PANELS
    )


def test_republishing_replaces_all_four_views(
    spark, sample_folder, messy_folder, target
):
    for folder in (sample_folder, messy_folder):
        jobs.business_views_publish(spark, folder, target.root)
    for view in (
        "current_customers",
        "current_products",
        "current_orders",
        "order_details",
    ):
        assert_matches_sql(
            target.read(f"v_{view}"), getattr(sql, view.upper()), messy_folder
        )


def test_category_report_pushes_down_open_version_filter_and_prunes_columns(
    spark, sample_folder
):
    plan = plan_of(jobs.sales_by_category(spark, sample_folder))
    assert len(re.findall(r"PushedFilters: .*IsNull\(load_end_date\)", plan)) == 3
    assert not re.search(
        r"ReadSchema: .*(product_name|hash_diff|record_source|discount)", plan
    )


def test_lookup_pushes_hash_key_filter_to_every_scan(spark, sample_folder):
    plan = plan_of(jobs.order_lookup(spark, sample_folder))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert len(pushed_filters) == 6
    assert all(
        re.search(r"(EqualTo|In)\(\w+_id", scan_filters)
        for scan_filters in pushed_filters
    )


def test_top_products_applies_partial_limit_before_shuffle(spark, sample_folder):
    assert "row_number(), 3, Partial" in plan_of(
        jobs.top_products(spark, sample_folder, 3)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.order_details,
        jobs.sales_by_region_segment,
        history.order_customer_point_in_time,
    ],
)
def test_large_tables_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, sample_folder, job
):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian|Python", plan_of(job(spark, sample_folder))
        )


def test_category_report_probes_each_table_at_most_once(spark, sample_folder):
    with settings(spark, NO_BROADCAST), actions(spark) as probes:
        jobs.sales_by_category(spark, sample_folder)
    assert (
        max(
            len(filter_by_input_path(probes, f"/{table.name}.parquet"))
            for table in TABLES
        )
        == 1
    )
