"""Tests for views, reports and audits on a small vault with hand-computed expected results.

The hash keys are placeholders rather than real hashes. Ann has moved from West to East with both
versions left open, order o2 is linked to two customers at once, and order line x3 references a
product with no hub row.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests import messy_tables
from tests.support import to_multiset
from vaultwright.history import jobs as history
from vaultwright.quality import jobs as quality
from vaultwright.reports import jobs as reports

JAN, FEB, MAR, APR = (datetime(2023, month, 1) for month in range(1, 5))
TENTH = Decimal("0.1")

TABLES = {
    "hub_customer": [("ann", "CU-1", JAN, "pos"), ("bob", "CU-2", JAN, None)],
    "hub_product": [("desk", "PR-1", JAN, "pos"), ("twin", " pr-1", FEB, "web")],
    "hub_order": [*[("o1", "SO-1", JAN, "pos")] * 2, ("o2", "SO-2", FEB, "web")],
    "link_order_customer": [
        ("a1", "ann", "o1", JAN, "pos"),
        ("b2", "bob", "o2", FEB, "web"),
        ("c2", "cy", "o2", FEB, "pos"),
    ],
    "link_order_product": [
        ("x1", "o1", "desk", 1, JAN, "pos"),
        ("x2", "o2", "desk", 2, FEB, "web"),
        ("x3", "o2", "lamp", None, FEB, "pos"),
    ],
    "sat_customer": [
        ("ann", JAN, None, "", "Ann", "Consumer", "pos"),
        ("bob", JAN, FEB, "", "Bob", "Consumer", "pos"),
        ("bob", MAR, None, "", "Bob", "Corporate", "pos"),
    ],
    "sat_customer_location": [
        ("ann", JAN, None, "", "US", "West", "Utah", "Oak", "84", "pos"),
        ("ann", MAR, None, "", "US", "East", "Ohio", "Ash", None, "pos"),
        ("bob", JAN, FEB, "", "US", "South", "Texas", "Elm", "75", "pos"),
    ],
    "sat_product": [
        ("desk", JAN, None, "", "Desk", "Furniture", "Tables", "pos"),
        ("lamp", JAN, None, "", "Lamp", None, "Lights", "pos"),
    ],
    "sat_order": [
        ("o1", JAN, None, "", "Same Day", "pos"),
        ("o2", FEB, None, "", None, "pos"),
    ],
    "sat_order_product": [
        ("x1", JAN, FEB, "", 90, 1, TENTH, 9, "pos"),
        ("x1", FEB, None, "", 100, 1, TENTH, 10, "web"),
        ("x2", FEB, None, "", 20, 2, None, None, "web"),
        ("x3", FEB, None, "", 5, 3, TENTH, -1, "pos"),
    ],
}

LOAD_DATES = "hub_load_date timestamp_ntz, sat_load_date timestamp_ntz"
TOTALS = "total_sales decimal(38,2), total_profit decimal(38,2)"
EXPECTED = {
    reports.current_customers: (
        "hub_customer_id string, customer_id string, customer_name string, segment string,"
        "country string, region string, state string, city string, postal_code string,"
        f"{LOAD_DATES}",
        ("ann", "CU-1", "Ann", "Consumer", "US", "West", "Utah", "Oak", "84", JAN, JAN),
        ("ann", "CU-1", "Ann", "Consumer", "US", "East", "Ohio", "Ash", None, JAN, JAN),
        ("bob", "CU-2", "Bob", "Corporate", None, None, None, None, None, JAN, MAR),
    ),
    reports.current_products: (
        "hub_product_id string, product_id string, product_name string, category string,"
        f"sub_category string, {LOAD_DATES}",
        ("desk", "PR-1", "Desk", "Furniture", "Tables", JAN, JAN),
    ),
    reports.current_orders: (
        "hub_order_id string, order_id string, ship_mode string, customer_id string,"
        f"customer_name string, segment string, {LOAD_DATES}",
        ("o1", "SO-1", "Same Day", "CU-1", "Ann", "Consumer", JAN, JAN),
        ("o2", "SO-2", None, "CU-2", "Bob", "Corporate", FEB, FEB),
    ),
    reports.order_details: (
        "order_id string, ship_mode string, product_id string, product_name string,"
        "category string, sub_category string, quantity int, sales decimal(15,2),"
        "discount decimal(5,4), profit decimal(15,2), row_id bigint",
        (
            "SO-1",
            "Same Day",
            "PR-1",
            "Desk",
            "Furniture",
            "Tables",
            1,
            100,
            TENTH,
            10,
            1,
        ),
        ("SO-2", None, "PR-1", "Desk", "Furniture", "Tables", 2, 20, None, None, 2),
    ),
    reports.sales_by_category: (
        f"category string, sub_category string, {TOTALS}, total_quantity bigint",
        ("Furniture", "Tables", 120, 10, 3),
    ),
    reports.sales_fact_mart: (
        "link_order_product_id string, row_id bigint, order_id string, product_id string,"
        "customer_id string, ship_mode string, category string, sub_category string,"
        "segment string, region string, state string, sales decimal(15,2), quantity int,"
        "discount decimal(5,4), profit decimal(15,2)",
        ("x1", 1, "SO-1", "PR-1", "CU-1", "Same Day", "Furniture", "Tables")
        + ("Consumer", "East", "Ohio", 100, 1, TENTH, 10),
        ("x2", 2, "SO-2", "PR-1", "CU-2", None, "Furniture", "Tables")
        + ("Corporate", None, None, 20, 2, None, None),
        ("x3", None, "SO-2", None, "CU-2", None, None, "Lights")
        + ("Corporate", None, None, 5, 3, TENTH, -1),
    ),
    quality.dq_hub_business_keys: (
        "table_name string, business_key string, hash_keys bigint, least_hash string,"
        "greatest_hash string",
        ("hub_product", "PR-1", 2, "desk", "twin"),
    ),
    quality.dq_link_uniqueness: (
        "rule string, subject string, found bigint, first_load timestamp_ntz,"
        "last_load timestamp_ntz",
        ("order_with_several_customers", "o2", 2, FEB, FEB),
    ),
    quality.dq_one_current: (
        "table_name string, hash_key string, problem string, open_versions bigint,"
        "versions bigint, last_load timestamp_ntz",
        ("sat_customer_location", "ann", "several_open", 2, 2, MAR),
        ("sat_customer_location", "bob", "none_open", 0, 1, JAN),
    ),
    quality.dq_intervals: (
        "table_name string, hash_key string, load_date timestamp_ntz,"
        "load_end_date timestamp_ntz, next_load_date timestamp_ntz, problem string",
        ("sat_customer", "bob", JAN, FEB, MAR, "gap"),
        ("sat_customer_location", "ann", JAN, None, MAR, "overlap"),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        name: [
            dict(zip(messy_tables.SCHEMAS[name].names, row, strict=True))
            for row in rows
        ]
        for name, rows in TABLES.items()
    }
    return messy_tables.write_data_folder(tmp_path_factory.mktemp("small"), tables)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_rows(spark, folder, job):
    (expected_schema, *expected_rows), result_df = EXPECTED[job], job(spark, folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert to_multiset(result_df) == to_multiset(expected_rows)


def test_region_segment_cube_includes_all_subtotals(spark, folder):
    cube_df = reports.sales_by_region_segment(spark, folder)
    assert to_multiset(
        cube_df.select("level", "region", "segment", "total_sales", "total_profit")
    ) == to_multiset(
        [
            ("region_segment", "East", "Consumer", 100, 10),
            ("region_segment", None, "Corporate", 25, -1),
            ("region", "East", None, 100, 10),
            ("region", None, None, 25, -1),
            ("segment", None, "Consumer", 100, 10),
            ("segment", None, "Corporate", 25, -1),
            ("total", None, None, 125, 9),
        ]
    )


def test_dashboard_attributes_sales_to_latest_customer_region(spark, folder):
    regions_df = reports.sales_dashboard(spark, folder).filter("panel = 'region'")
    assert to_multiset(regions_df.select("label", "total_sales")) == to_multiset(
        [("East", 100), (None, 20)]
    )


def test_audits_count_duplicate_keys_nulls_and_orphans(spark, folder):
    duplicates_df = quality.dq_primary_keys(spark, folder).filter("surplus_rows > 0")
    assert to_multiset(duplicates_df) == to_multiset([("hub_order", 3, 1, 1)])
    nulls_df = quality.dq_not_null(spark, folder).filter("null_rows > 0")
    assert to_multiset(nulls_df) == to_multiset(
        [
            ("hub_customer", "record_source", 2, 1),
            ("link_order_product", "row_id", 3, 1),
        ]
    )
    assert to_multiset(
        quality.dq_foreign_keys(spark, folder).filter("orphan_rows > 0")
    ) == to_multiset(
        [
            ("link_order_customer", "hub_customer_id", "hub_customer", 3, 1, 1),
            ("link_order_product", "hub_product_id", "hub_product", 3, 1, 1),
            ("sat_product", "hub_product_id", "hub_product", 2, 1, 1),
        ]
    )


def test_rollback_restores_versions_and_archives_rows_without_creating_orphans(
    spark, folder, target
):
    def run_rollback():
        return to_multiset(
            history.vault_load_rollback(spark, folder, target.root, "web", FEB, MAR)
        )

    referenced_hub_row = ("hub_order", "o2", FEB, "keep", None)
    assert run_rollback() == to_multiset(
        [
            ("sat_order_product", "x1", JAN, "restore", None),
            ("sat_order_product", "x1", FEB, "remove", None),
            ("sat_order_product", "x2", FEB, "remove", None),
            ("link_order_product", "x2", FEB, "remove", None),
            ("link_order_customer", "b2", FEB, "remove", None),
            ("hub_product", "twin", FEB, "remove", None),
            referenced_hub_row,
        ]
    )
    assert run_rollback() == to_multiset([referenced_hub_row])
    satellite_rows = TABLES["sat_order_product"]
    restored_row = ("x1", JAN, None, *satellite_rows[0][3:])
    assert to_multiset(target.read("sat_order_product")) == to_multiset(
        [restored_row, satellite_rows[3]]
    )
    assert to_multiset(target.read("removed_sat_order_product")) == to_multiset(
        satellite_rows[1:3]
    )
    assert to_multiset(target.read("hub_product")) == to_multiset(
        TABLES["hub_product"][:1]
    )


def test_change_export_writes_separate_table_per_period(spark, folder, target):
    def export_changes(from_timestamp: datetime, to_timestamp: datetime):
        changes_df = history.position_change_export(
            spark, folder, target.root, from_timestamp, to_timestamp
        )
        return to_multiset(
            changes_df.select(
                "link_order_product_id", "change", "segment", "region", "sales"
            )
        )

    assert export_changes(FEB, APR) == to_multiset(
        [
            ("x1", "update", "Consumer", "East", 100),
            ("x2", "update", "Corporate", None, 20),
            ("x3", "update", "Corporate", None, 5),
        ]
    )
    assert export_changes(FEB, JAN) == to_multiset(
        [
            ("x1", "update", "Consumer", "West", 90),
            ("x2", "delete", None, None, 20),
            ("x3", "delete", None, None, 5),
        ]
    )
    assert (
        target.read("position_changes_2023-02-01T000000_2023-04-01T000000").count() == 3
    )
