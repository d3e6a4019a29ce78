"""The four current-state views, and business key lookups on them.

The views do not correct vault inconsistencies: a missing hub row or open version drops a row, and
multiple open versions cause join fan-out. `quality.constraints.check_view_cardinality` reports
each such case, while `reports.positions` always returns exactly one row per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.frames import union_all
from vaultwright.plans.model import Satellite
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_CUSTOMER_LOCATION,
    SAT_ORDER,
    SAT_ORDER_PRODUCT,
    SAT_PRODUCT,
)
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

CUSTOMER_TABLES = (HUB_CUSTOMER, SAT_CUSTOMER, SAT_CUSTOMER_LOCATION)
ORDER_TABLES = (HUB_ORDER, SAT_ORDER, LINK_ORDER_CUSTOMER, HUB_CUSTOMER, SAT_CUSTOMER)
ORDER_DETAIL_TABLES = (
    HUB_ORDER,
    SAT_ORDER,
    LINK_ORDER_PRODUCT,
    HUB_PRODUCT,
    SAT_PRODUCT,
    SAT_ORDER_PRODUCT,
)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment")
LOCATION = ("country", "region", "state", "city", "postal_code")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")
ORDER = ("order_id", "ship_mode")
MEASURE_COLUMNS = ("quantity", "sales", "discount", "profit")
LOAD_DATE_COLUMNS = ("hub_load_date", "sat_load_date")


def current_customers(vault: Vault) -> DataFrame:
    """Return each customer with their current name, segment and, if available, location."""
    key = HUB_CUSTOMER.key
    locations = vault.open_versions(SAT_CUSTOMER_LOCATION).select(key, *LOCATION)
    customers = _join_current_satellite_to_hub(vault, SAT_CUSTOMER)
    joined = vault.join(
        SAT_CUSTOMER, customers, locations, key, "left", SAT_CUSTOMER_LOCATION
    )
    return joined.select(key, *CUSTOMER_COLUMNS, *LOCATION, *LOAD_DATE_COLUMNS)


def current_products(vault: Vault) -> DataFrame:
    """Return each product with its current name, category and sub-category."""
    return _join_current_satellite_to_hub(vault, SAT_PRODUCT).select(
        HUB_PRODUCT.key, *PRODUCT_COLUMNS, *LOAD_DATE_COLUMNS
    )


def current_orders(vault: Vault) -> DataFrame:
    """Return each order with its ship mode, once per customer it has ever been linked to."""
    link = LINK_ORDER_CUSTOMER
    orders = _join_current_satellite_to_hub(vault, SAT_ORDER).select(
        HUB_ORDER.key, *ORDER, *LOAD_DATE_COLUMNS
    )
    customers = _join_current_satellite_to_hub(vault, SAT_CUSTOMER).select(
        HUB_CUSTOMER.key, *CUSTOMER_COLUMNS
    )
    joined = vault.join(
        link, vault.keys(link), orders, HUB_ORDER.key, versions_of=SAT_ORDER
    )
    joined = vault.join(
        link, joined, customers, HUB_CUSTOMER.key, versions_of=SAT_CUSTOMER
    )
    return joined.select(HUB_ORDER.key, *ORDER, *CUSTOMER_COLUMNS, *LOAD_DATE_COLUMNS)


def order_details(vault: Vault) -> DataFrame:
    """Return each order position with its current product attributes and measures."""
    return join_products(vault, build_order_lines(vault)).select(
        *ORDER, *PRODUCT_COLUMNS, *MEASURE_COLUMNS, "row_id"
    )


def build_order_lines(vault: Vault) -> DataFrame:
    """Return the order details with their hash keys, before the product join."""
    link = LINK_ORDER_PRODUCT
    satellite = SAT_ORDER_PRODUCT
    lines = vault.join(
        satellite, vault.open_versions(satellite), vault.keys(link), link.key
    )
    orders = _join_current_satellite_to_hub(vault, SAT_ORDER).select(
        HUB_ORDER.key, *ORDER
    )
    return vault.join(link, lines, orders, HUB_ORDER.key, versions_of=SAT_ORDER)


def join_products(vault: Vault, lines: DataFrame) -> DataFrame:
    """Join current product attributes to the output of `build_order_lines`."""
    products = current_products(vault)
    return vault.join(
        LINK_ORDER_PRODUCT, lines, products, HUB_PRODUCT.key, versions_of=SAT_PRODUCT
    )


def find_customer(vault: Vault, customer_id: str) -> DataFrame:
    """Return one customer's rows from the current-customers view."""
    vault = vault.with_business_key(HUB_CUSTOMER, customer_id)
    vault = vault.following(
        HUB_CUSTOMER, HUB_CUSTOMER.key, SAT_CUSTOMER, SAT_CUSTOMER_LOCATION
    )
    return current_customers(vault)


def find_order(vault: Vault, order_id: str) -> DataFrame:
    """Return one order's rows from the order-details view, sorted by `row_id`."""
    vault = (
        vault.with_business_key(HUB_ORDER, order_id)
        .following(HUB_ORDER, HUB_ORDER.key, SAT_ORDER, LINK_ORDER_PRODUCT)
        .following(LINK_ORDER_PRODUCT, LINK_ORDER_PRODUCT.key, SAT_ORDER_PRODUCT)
        .following(LINK_ORDER_PRODUCT, HUB_PRODUCT.key, HUB_PRODUCT, SAT_PRODUCT)
    )
    return order_details(vault).orderBy(F.asc_nulls_last("row_id"))


def publish_views(vault: Vault, target: Warehouse) -> DataFrame:
    """Replace the published tables of all four views together and return their row counts."""
    published = target.replace_together(
        {
            "v_current_customers": current_customers(vault),
            "v_current_products": current_products(vault),
            "v_current_orders": current_orders(vault),
            "v_order_details": order_details(vault),
        }
    )
    return union_all(
        df.agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count"))
        for name, df in published.items()
    )


def _join_current_satellite_to_hub(vault: Vault, satellite: Satellite) -> DataFrame:
    """Return a satellite's open versions with the hub's business key and both load dates."""
    hub = satellite.parent
    hub_keys = vault.keys(hub, "load_date").withColumnRenamed(
        "load_date", "hub_load_date"
    )
    versions = vault.open_versions(satellite).withColumn(
        "sat_load_date", F.col("load_date")
    )
    return vault.join(satellite, versions, hub_keys, hub.key)
