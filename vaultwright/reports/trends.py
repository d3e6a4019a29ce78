"""Reports by order month. These read the order feed because the vault stores no order dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.functions.columns import truncate_to_month
from vaultwright.functions.hashing import normalize_text
from vaultwright.functions.numbers import sum_money
from vaultwright.operators.frames import latest_per_key
from vaultwright.sources.staging import measure

# Sketches retain 2**14 hashes. Counts are exact up to that many keys; above it, the standard
# error is 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def compute_monthly_sales(feed: DataFrame) -> DataFrame:
    """Sum sales per category and month, with previous-month and year-to-date totals.

    Only the latest record for each `row_id` is used, so corrections replace earlier values.
    """
    monthly_totals = (
        _with_month_grouping_columns(latest_per_key(feed, "row_id"))
        .groupBy("category", "order_month")
        .agg(
            F.count("*").alias("positions"),
            sum_money(F.zeroifnull(measure("sales"))).alias("total_sales"),
        )
    )
    month_index = 12 * F.year("order_month") + F.month("order_month")
    previous_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    return monthly_totals.select(
        "*",
        F.max("total_sales").over(previous_month_window).alias("previous_month_sales"),
        F.sum("total_sales").over(ytd_window).alias("year_to_date_sales"),
    )


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per category and month, and over all months.

    The all-months rows, whose `order_month` is null, merge the monthly theta sketches instead of
    rescanning the feed. Estimates depend only on the set of keys, not on duplicates or row order.
    """
    monthly_sketches = (
        _with_month_grouping_columns(feed)
        .groupBy("category", "order_month")
        .agg(
            F.count("*").alias("staged_rows"),
            _build_theta_sketch("order_id").alias("orders"),
            _build_theta_sketch("customer_id").alias("customers"),
        )
    )
    grouping_sets = [["category", "order_month"], ["category"]]
    return monthly_sketches.groupingSets(grouping_sets, "category", "order_month").agg(
        F.sum("staged_rows").alias("staged_rows"),
        _estimate_distinct_count("orders").alias("approx_orders"),
        _estimate_distinct_count("customers").alias("approx_customers"),
    )


def _with_month_grouping_columns(feed: DataFrame) -> DataFrame:
    group_columns = {
        "category": normalize_text("category"),
        "order_month": truncate_to_month("order_date"),
    }
    return feed.filter(F.isnotnull("order_date")).withColumns(group_columns)


def _build_theta_sketch(key_column: str) -> Column:
    """Build a theta sketch of the keys, hashing them first because sketches skip empty strings."""
    hashed_key = F.when(F.isnotnull(key_column), F.xxhash64(normalize_text(key_column)))
    return F.theta_sketch_agg(hashed_key, SKETCH_LG_NOM_ENTRIES)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_union_agg(sketch_column, SKETCH_LG_NOM_ENTRIES)
    )
