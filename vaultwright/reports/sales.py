"""Sales reports on the vault's current state.

Where possible, positions are pre-aggregated by product or customer before attributes are joined,
so that best-selling products and large accounts do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.numbers import partial_sums, final_sums
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.pairs import frequent_pairs
from vaultwright.operators.sizing import broadcast_if_small
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_CUSTOMER_LOCATION,
    SAT_PRODUCT,
)
from vaultwright.reports import views
from vaultwright.reports.positions import (
    get_positions_with_products,
    get_latest_order_customers,
    positions,
)
from vaultwright.vault import Vault

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
SLOPE_TOLERANCE = 1e-6

# Aggregation levels of the region/segment cube, indexed by grouping ID.
CUBE_LEVELS = ["region_segment", "region", "segment", "total"]


def summarize_by_category(vault: Vault) -> DataFrame:
    """Aggregate the order-details view by sub-category, sorted by descending profit."""
    key = HUB_PRODUCT.key
    products = views.current_products(vault)
    product_totals = (
        views.build_order_lines(vault)
        .groupBy(key)
        .agg(*partial_sums("sales", "profit", "quantity"))
    )
    return aggregate_category_totals(
        lookup_join(products, product_totals, key, profile=vault.stored(SAT_PRODUCT))
    )


def aggregate_category_totals(details: DataFrame) -> DataFrame:
    """Sum raw or pre-aggregated order details by sub-category, sorted by descending profit."""
    return (
        details.groupBy("category", "sub_category")
        .agg(*final_sums("sales", "profit", "quantity"))
        .orderBy(F.desc_nulls_first("total_profit"))
    )


def summarize_category_orders(vault: Vault) -> DataFrame:
    """Aggregate the order-details view to sales, profit and exact order count per category."""
    return (
        views.order_details(vault)
        .groupBy("category")
        .agg(
            *final_sums("sales", "profit"),
            F.count_distinct("order_id").alias("num_orders"),
        )
    )


def summarize_by_region_and_segment(vault: Vault) -> DataFrame:
    """Aggregate positions, customers, sales and profit by region and segment, with subtotals."""
    customers = vault.current_values(
        HUB_CUSTOMER, {SAT_CUSTOMER_LOCATION: ["region"], SAT_CUSTOMER: ["segment"]}
    )
    customer_totals = (
        positions(vault)
        .groupBy(HUB_ORDER.key)
        .agg(F.count("*").alias("positions"), *partial_sums("sales", "profit"))
        .join(
            broadcast_if_small(get_latest_order_customers(vault)), HUB_ORDER.key, "left"
        )
        .groupBy(HUB_CUSTOMER.key)
        .agg(*partial_sums("positions", "sales", "profit"))
    )
    cube_df = (
        customer_totals.join(broadcast_if_small(customers), HUB_CUSTOMER.key, "left")
        .cube("region", "segment")
        .agg(
            F.get(F.lit(CUBE_LEVELS), F.grouping_id().cast("int")).alias("level"),
            *partial_sums("positions"),
            F.count(HUB_CUSTOMER.key).alias("customers"),
            *final_sums("sales", "profit"),
        )
    )
    return cube_df.select(
        "level",
        "region",
        "segment",
        "positions",
        "customers",
        "total_sales",
        "total_profit",
    )


def top_products(vault: Vault, top_n: int) -> DataFrame:
    """Return the `top_n` most profitable products in each current category.

    Spark applies the rank limit in every task before the shuffle, so even a large category only
    shuffles each partition's top rows for the final ranking.
    """
    key = HUB_PRODUCT.key
    rank_window = Window.partitionBy("category").orderBy(F.desc("total_profit"), key)
    product_columns = (key, "product_id", "product_name")
    return (
        positions(vault)
        .groupBy(key)
        .agg(*final_sums("sales", "profit"))
        .filter(F.isnotnull("total_profit"))
        .join(vault.rows(HUB_PRODUCT), key)
        .join(vault.current_versions(SAT_PRODUCT), key)
        .withColumn("position_no", F.row_number().over(rank_window))
        .filter(F.col("position_no") <= top_n)
        .select(
            "category", "position_no", *product_columns, "total_sales", "total_profit"
        )
    )


def find_product_pairs(vault: Vault) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    baskets = vault.stored(LINK_ORDER_PRODUCT).select(HUB_ORDER.key, HUB_PRODUCT.key)
    pairs = frequent_pairs(baskets.toDF("basket", "item"))
    return pairs.toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift"
    )


def compute_sales_quantiles(vault: Vault) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of position sales per sub-category.

    Each is an actual sales value with a relative rank error of at most `1 / QUANTILE_ACCURACY`.
    """
    quantiles = F.percentile_approx(
        "sales", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_positions_with_products(vault)
        .filter(F.isnotnull("sales"))
        .groupBy("category", "sub_category")
        .agg(F.count("*").alias("positions"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def fit_discount_margin(vault: Vault) -> DataFrame:
    """Regress margin on discount (OLS) per sub-category and derive the break-even discount."""
    margin = F.col("profit").cast("double") / F.col("sales").cast("double")
    discounts_vary = F.min("discount") < F.max("discount")
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        get_positions_with_products(vault)
        .filter("sales > 0 AND discount IS NOT NULL AND profit IS NOT NULL")
        .groupBy("category", "sub_category")
        .agg(
            F.count("*").alias("positions"),
            F.when(discounts_vary, F.regr_intercept(margin, "discount")).alias(
                "intercept"
            ),
            F.when(discounts_vary, F.regr_slope(margin, "discount")).alias("slope"),
        )
        .withColumn(
            "break_even_discount", F.when(slope < -SLOPE_TOLERANCE, -intercept / slope)
        )
    )
