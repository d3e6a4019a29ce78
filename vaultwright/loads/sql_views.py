"""Spark SQL equivalents of `reports.views` for deployed tables, which contain no duplicates."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vaultwright.operators.sizing import is_small
from vaultwright.operators.skew import find_hot_keys
from vaultwright.plans.model import Hub, Link
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
)
from vaultwright.vault import Vault


def create_views(spark: SparkSession, schema: str) -> None:
    """Create the four reporting views, salting hub keys that are hot in the links at creation time."""
    vault = Vault.from_catalog(spark, schema)

    def build_current_query(entity: str, attributes: str) -> str:
        return f"""
            SELECT hub_{entity}_id, {entity}_id, {attributes},
                   hub.load_date AS hub_load_date, version.load_date AS sat_load_date
            FROM (SELECT * FROM {schema}.sat_{entity} WHERE load_end_date IS NULL) AS version
            JOIN {schema}.hub_{entity} AS hub USING (hub_{entity}_id)
        """

    customers_sql = build_current_query("customer", "customer_name, segment")
    products_sql = build_current_query(
        "product", "product_name, category, sub_category"
    )
    orders_sql = build_current_query("order", "ship_mode")
    views = {
        "v_current_customers": f"""
            SELECT hub_customer_id, customer_id, customer_name, segment,
                   country, region, state, city, postal_code, hub_load_date, sat_load_date
            FROM ({customers_sql})
            LEFT JOIN (SELECT * FROM {schema}.sat_customer_location WHERE load_end_date IS NULL)
                USING (hub_customer_id)
        """,
        "v_current_products": products_sql,
        "v_current_orders": f"""
            SELECT link.hub_order_id, order_id, ship_mode, customer_id, customer_name, segment,
                   hub_order.hub_load_date, hub_order.sat_load_date
            FROM {schema}.link_order_customer AS link
            {_build_join_clause(vault, LINK_ORDER_CUSTOMER, HUB_ORDER, orders_sql)}
            {_build_join_clause(vault, LINK_ORDER_CUSTOMER, HUB_CUSTOMER, customers_sql)}
        """,
        "v_order_details": f"""
            SELECT order_id, ship_mode, product_id, product_name, category, sub_category,
                   quantity, sales, discount, profit, row_id
            FROM {schema}.link_order_product AS link
            JOIN (SELECT * FROM {schema}.sat_order_product WHERE load_end_date IS NULL)
                USING (link_order_product_id)
            {_build_join_clause(vault, LINK_ORDER_PRODUCT, HUB_ORDER, orders_sql)}
            {_build_join_clause(vault, LINK_ORDER_PRODUCT, HUB_PRODUCT, products_sql)}
        """,
    }
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {query}")


def _build_join_clause(vault: Vault, link: Link, hub: Hub, lookup_sql: str) -> str:
    """Build the clause that joins `lookup_sql` to the table aliased as `link` on the hub key."""
    link_df = vault.stored(link)
    join_condition = f"{hub.name}.{hub.key} = link.{hub.key}"
    if is_small(link_df) or not (hot_keys := find_hot_keys(link_df, [hub.key])):
        return f"JOIN ({lookup_sql}) AS {hub.name} ON {join_condition}"
    return f"""
        JOIN (
            SELECT *, explode(sequence(0, {hot_keys.salts_sql("lookup")} - 1)) AS salt
            FROM ({lookup_sql}) AS lookup
        ) AS {hub.name}
        ON {join_condition} AND {hub.name}.salt = pmod(hash(link.{link.key}), {hot_keys.salts_sql("link")})
    """
