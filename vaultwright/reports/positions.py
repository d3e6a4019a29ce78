"""Order positions (line items), with exactly one row each even if the vault is inconsistent.

A position is a link row with a current version of its measures. If several versions are open, the
latest is current. If an order has several customers, the most recently linked one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import broadcast_if_small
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
from vaultwright.vault import Vault


def positions(vault: Vault) -> DataFrame:
    """Return each position's link row joined to its current measures."""
    measures = broadcast_if_small(vault.current_versions(SAT_ORDER_PRODUCT))
    return vault.rows(LINK_ORDER_PRODUCT).join(measures, LINK_ORDER_PRODUCT.key)


def get_positions_with_products(vault: Vault) -> DataFrame:
    """Join positions to their product's current version, dropping positions with no match."""
    products = vault.current_versions(SAT_PRODUCT)
    return vault.join(LINK_ORDER_PRODUCT, positions(vault), products, HUB_PRODUCT.key)


def get_latest_order_customers(vault: Vault) -> DataFrame:
    """Return each order's most recently linked customer, breaking ties by lowest hash key."""
    return vault.current_values(HUB_ORDER, {LINK_ORDER_CUSTOMER: [HUB_CUSTOMER.key]})


def join_order_customers(vault: Vault, customers: DataFrame) -> DataFrame:
    """Join each order's latest customer to `customers`, which must be unique on the join key."""
    links = vault.stored(LINK_ORDER_CUSTOMER)
    return lookup_join(
        get_latest_order_customers(vault), customers, HUB_CUSTOMER.key, profile=links
    )


def build_fact_table(vault: Vault) -> DataFrame:
    """Denormalize the vault to one row per position, with nulls for missing attributes."""
    orders = vault.current_values(
        HUB_ORDER, {HUB_ORDER: ["order_id"], SAT_ORDER: ["ship_mode"]}
    )
    customers = vault.current_values(
        HUB_CUSTOMER,
        {
            HUB_CUSTOMER: ["customer_id"],
            SAT_CUSTOMER: ["segment"],
            SAT_CUSTOMER_LOCATION: ["region", "state"],
        },
    )
    products = vault.current_values(
        HUB_PRODUCT,
        {HUB_PRODUCT: ["product_id"], SAT_PRODUCT: ["category", "sub_category"]},
    )
    orders = orders.join(join_order_customers(vault, customers), HUB_ORDER.key, "full")

    link = LINK_ORDER_PRODUCT
    facts = vault.join(link, positions(vault), orders, HUB_ORDER.key, "left")
    facts = vault.join(link, facts, products, HUB_PRODUCT.key, "left")
    id_columns = ("row_id", "order_id", "product_id", "customer_id")
    attributes = ("ship_mode", "category", "sub_category", "segment", "region", "state")
    return facts.select(
        link.key, *id_columns, *attributes, *SAT_ORDER_PRODUCT.attribute_names
    )
