"""Sales dashboard aggregates, as a single table with one row per panel and bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import stack
from vaultwright.functions.numbers import partial_sums, final_sums
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_CUSTOMER_LOCATION,
)
from vaultwright.reports import views
from vaultwright.reports.positions import join_order_customers
from vaultwright.vault import Vault

# Panel name -> (optional parent column that groups the bars, column that labels them).
PANELS = {
    "total": (None, None),
    "category": (None, "category"),
    "sub_category": ("category", "sub_category"),
    "region": (None, "region"),
    "state": ("region", "state"),
    "segment": (None, "segment"),
    "ship_mode": (None, "ship_mode"),
    "discount_band": (None, "discount_band"),
}


def dashboard_panels(vault: Vault) -> DataFrame:
    """Aggregate positions, sales, profit, quantity, margin and loss-making positions per panel.

    Each row of the order-details view is counted once per panel, using the latest open segment and
    location of the order's latest customer, so every panel reconciles with the 'total' row. The
    details are pre-aggregated once by all label columns, then rolled up into the panels.
    """
    measures = ("sales", "profit", "quantity")
    pre_aggregated = (
        _order_details_with_customers(vault)
        .withColumn("discount_band", _discount_band())
        .groupBy(*[label for _, label in PANELS.values() if label])
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("profit") < 0).alias("loss_positions"),
            *partial_sums(*measures),
        )
    )
    panel_columns = stack(
        {
            "panel": F.lit(panel),
            "parent": parent or F.lit(None),
            "label": label or F.lit(None),
        }
        for panel, (parent, label) in PANELS.items()
    )
    return (
        pre_aggregated.select("*", panel_columns)
        .groupBy("panel", "parent", "label")
        .agg(*partial_sums("positions", "loss_positions"), *final_sums(*measures))
        .withColumn(
            "margin", F.try_divide(F.col("total_profit").cast("double"), "total_sales")
        )
    )


def _order_details_with_customers(vault: Vault) -> DataFrame:
    columns_by_table = {
        SAT_CUSTOMER: ["segment"],
        SAT_CUSTOMER_LOCATION: ["region", "state"],
    }
    customers = vault.current_values(HUB_CUSTOMER, columns_by_table)
    lines = views.build_order_lines(vault)
    order_customers = join_order_customers(vault, customers)
    lines = vault.join(
        LINK_ORDER_PRODUCT, lines, order_customers, HUB_ORDER.key, "left"
    )
    return views.join_products(vault, lines)


def _discount_band() -> Column:
    percent = F.col("discount") * 100
    return (
        F.when(percent <= 0, "none")
        .when(percent <= 20, "up to 20%")
        .when(percent <= 50, "up to 50%")
        .when(percent > 50, "over 50%")
    )
