"""Tests comparing approximate reports with exact counts and ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import to_multiset, run_sql
from vaultwright.plans.retail import LINK_ORDER_PRODUCT, SAT_ORDER_PRODUCT, SAT_PRODUCT
from vaultwright.reports import sql
from vaultwright.reports.jobs import approx_category_orders, approx_sales_quantiles
from vaultwright.reports.sales import QUANTILES, compute_sales_quantiles
from vaultwright.reports.trends import estimate_distinct_counts
from vaultwright.vault import Vault

parametrize_folders = pytest.mark.parametrize(
    "tables", ["sample_folder", "messy_folder", "empty_folder"]
)


def assert_ranks_are_close(estimates, sorted_values: list) -> None:
    assert estimates.positions == len(sorted_values)
    tolerance = 0.005 * len(sorted_values) + 1
    for name, quantile in QUANTILES.items():
        estimate = estimates[name]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "an estimate must be one of the values"
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


@parametrize_folders
def test_small_distinct_counts_are_exact(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, exact_counts = run_sql(sql.EXACT_CATEGORY_REACH, folder)
    assert to_multiset(approx_category_orders(spark, folder)) == to_multiset(
        exact_counts
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(240_000).selectExpr(
        "'Furniture' AS category",
        "make_date(2024, 1 + id % 2, 9) AS order_date",
        "concat('SO-', id) AS order_id",
        "concat('CU-', id DIV 4) AS customer_id",
    )
    estimates = estimate_distinct_counts(feed_df).drop("staged_rows").collect()
    assert len(estimates) == 3
    for row in estimates:
        assert row.approx_orders == pytest.approx(
            120_000 if row.order_month else 240_000, rel=0.03
        )
        assert row.approx_customers == pytest.approx(60_000, rel=0.03)
    duplicated_df = feed_df.union(feed_df.filter("order_id LIKE '%7'")).repartition(3)
    assert to_multiset(
        estimate_distinct_counts(duplicated_df).drop("staged_rows")
    ) == to_multiset(estimates)


@parametrize_folders
def test_quantile_ranks_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sales_by_group = defaultdict(list)
    sales_sql = f"{sql.CLASSIFIED_POSITIONS} WHERE sales IS NOT NULL ORDER BY sales"
    for category, sub_category, sales, *_ in run_sql(sales_sql, folder)[1]:
        sales_by_group[category, sub_category].append(sales)
    estimates = approx_sales_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        sales_by_group.keys()
    )
    for row in estimates:
        assert_ranks_are_close(row, sales_by_group[row[:2]])


def test_quantile_ranks_are_within_tolerance_when_group_exceeds_sketch_size(spark):
    df = spark.range(150_000).selectExpr(
        "id AS link_order_product_id",
        "1 AS hub_product_id",
        "TIMESTAMP_NTZ '2024-01-01' AS load_date",
        "NULL AS load_end_date",
        "CAST(id * id AS DECIMAL(15,2)) AS sales",
        *[f"'any' AS {name}" for name in SAT_PRODUCT.attribute_names],
        *[f"0 AS {name}" for name in ("quantity", "discount", "profit")],
    )
    table_columns = {
        LINK_ORDER_PRODUCT: df.columns[:2],
        SAT_ORDER_PRODUCT: ["*"],
        SAT_PRODUCT: ["*"],
    }
    [estimates] = compute_sales_quantiles(
        Vault(spark, lambda table: df.select(table_columns[table]))
    ).collect()
    assert_ranks_are_close(estimates, [n * n for n in range(150_000)])
