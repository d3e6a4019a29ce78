"""Job entry points that run the views and reports on a data folder or a load's target folder.

Jobs that publish a table write to `target`, which defaults to a new folder in shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.reports import lookup_store, sales, trends, views
from vaultwright.reports.dashboard import dashboard_panels
from vaultwright.reports.positions import build_fact_table
from vaultwright.sources.staging import read_feed
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

EXAMPLE_REQUESTS = {
    "customer": ["CU-000000000", "CU-000000001"],
    "product": ["PR-000000000", "PR-000000001"],
    "order": ["SO-000000000"],
}


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer with their current name, segment and location."""
    return views.current_customers(Vault.from_folder(spark, folder))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product with its current name, category and sub-category."""
    return views.current_products(Vault.from_folder(spark, folder))


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its ship mode and its customer's current name and segment."""
    return views.current_orders(Vault.from_folder(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order position with its current product attributes and measures."""
    return views.order_details(Vault.from_folder(spark, folder))


def customer_lookup(
    spark: SparkSession, folder: str, customer_id: str = "CU-000000000"
) -> DataFrame:
    """Fetch one customer's current record by business key."""
    return views.find_customer(Vault.from_folder(spark, folder), customer_id)


def order_lookup(
    spark: SparkSession, folder: str, order_id: str = "SO-000000000"
) -> DataFrame:
    """Fetch one order's current positions by business key, sorted by `row_id`."""
    return views.find_order(Vault.from_folder(spark, folder), order_id)


def vault_lookup_store(
    spark: SparkSession,
    folder: str,
    target: str = "",
    requests: lookup_store.Requests = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Query the lookup store for the positions of the requested customers, products and orders.

    The store is written to the target on first use and rebuilt only when the vault's files change.
    """
    store = Warehouse.at(spark, target)
    lookup_store.refresh_store(Vault.from_folder(spark, folder), store)
    return lookup_store.trace_positions(store, requests)


def business_views_publish(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Refresh the four current-state views as tables for reporting tools and count their rows."""
    return views.publish_views(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target)
    )


def sales_fact_mart(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Publish the vault as a denormalized fact table with exactly one row per order position."""
    facts = build_fact_table(Vault.from_folder(spark, folder))
    return Warehouse.at(spark, target).replace("sales_facts", facts)


def sales_dashboard(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Publish the metrics for every panel of the sales dashboard."""
    panels = dashboard_panels(Vault.from_folder(spark, folder))
    return Warehouse.at(spark, target).replace("sales_dashboard", panels)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales, profit and quantity by current sub-category, sorted by descending profit."""
    return sales.summarize_by_category(Vault.from_folder(spark, folder))


def category_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales, profit and the exact number of orders per current category."""
    return sales.summarize_category_orders(Vault.from_folder(spark, folder))


def sales_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales and profit by customer region and segment, with subtotals and a grand total."""
    return sales.summarize_by_region_and_segment(Vault.from_folder(spark, folder))


def top_products(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Rank the most profitable products in each current category."""
    return sales.top_products(Vault.from_folder(spark, folder), count)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that are bought together in at least two orders."""
    return sales.find_product_pairs(Vault.from_folder(spark, folder))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of position sales in each current sub-category."""
    return sales.compute_sales_quantiles(Vault.from_folder(spark, folder))


def discount_margin_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress margin on discount per sub-category and report the break-even discount."""
    return sales.fit_discount_margin(Vault.from_folder(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report corrected sales per category and order month, with previous month and year to date."""
    return trends.compute_monthly_sales(read_feed(spark, folder))


def approx_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and customers per category and month, and over all months."""
    return trends.estimate_distinct_counts(read_feed(spark, folder))
