"""Point-in-time queries over the vault. See `operators.validity` for version selection rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import stack, timestamp_ntz_literal
from vaultwright.functions.numbers import partial_sums, final_sums
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import history_join
from vaultwright.operators.timeline import Timeline, following
from vaultwright.operators.validity import Histories
from vaultwright.plans.model import Satellite
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_CUSTOMER_LOCATION,
    SAT_ORDER_PRODUCT,
    SAT_PRODUCT,
)
from vaultwright.reports.positions import positions
from vaultwright.vault import Vault

CUSTOMER_ATTRIBUTES = SAT_CUSTOMER.attribute_names
LOCATION_ATTRIBUTES = SAT_CUSTOMER_LOCATION.attribute_names


def customers_as_of(vault: Vault, as_of: datetime) -> DataFrame:
    """Return each customer's name, segment and location as of the given timestamp."""
    key = HUB_CUSTOMER.key
    customers = vault.versions_at(SAT_CUSTOMER, as_of)
    locations = vault.versions_at(SAT_CUSTOMER_LOCATION, as_of)
    return (
        vault.rows(HUB_CUSTOMER)
        .join(customers.withColumnRenamed("load_date", "sat_load_date"), key)
        .join(
            locations.withColumnRenamed("load_date", "location_load_date"), key, "left"
        )
        .select(
            key,
            "customer_id",
            *CUSTOMER_ATTRIBUTES,
            *LOCATION_ATTRIBUTES,
            "sat_load_date",
            "location_load_date",
        )
    )


def category_sales_as_of(vault: Vault, as_of: datetime) -> DataFrame:
    """Sum sales by sub-category, ignoring orders, corrections and reclassifications after `as_of`."""
    link = LINK_ORDER_PRODUCT
    measures = ("sales", "profit", "quantity")
    return (
        vault.stored(link)
        .filter(F.col("load_date") <= timestamp_ntz_literal(as_of))
        .dropDuplicates(link.primary_key)
        .join(vault.versions_at(SAT_ORDER_PRODUCT, as_of), link.key)
        .groupBy(HUB_PRODUCT.key)
        .agg(F.count("*").alias("positions"), *partial_sums(*measures))
        .join(vault.versions_at(SAT_PRODUCT, as_of), HUB_PRODUCT.key)
        .groupBy("category", "sub_category")
        .agg(*partial_sums("positions"), *final_sums(*measures))
    )


def reclassified_sales(vault: Vault) -> DataFrame:
    """Aggregate current sales by product category at the time of sale and current category."""
    key = HUB_PRODUCT.key
    links = vault.stored(LINK_ORDER_PRODUCT)
    sales_per_load = (
        positions(vault)
        .groupBy(key, "load_date")
        .agg(F.count("*").alias("positions"), *partial_sums("sales", "profit"))
    )
    histories = _read_histories(vault, {SAT_PRODUCT: ["category"]})
    sales_with_category = histories.pick(
        histories.attach(sales_per_load, links), "load_date"
    )
    return (
        history_join(
            sales_with_category,
            vault.current_versions(SAT_PRODUCT),
            key,
            "left",
            profile=links,
        )
        .groupBy(
            F.col("sat_product.category").alias("sold_category"),
            F.col("category").alias("current_category"),
        )
        .agg(*partial_sums("positions"), *final_sums("sales", "profit"))
    )


def orders_with_customer_as_of_load(vault: Vault) -> DataFrame:
    """Enrich each order-customer link with customer attributes as of the link's load date."""
    link = LINK_ORDER_CUSTOMER
    location_columns = ("region", "state", "city")
    links = vault.rows(link).select(
        link.key, HUB_ORDER.key, HUB_CUSTOMER.key, "load_date"
    )
    histories = _read_histories(
        vault,
        {SAT_CUSTOMER: CUSTOMER_ATTRIBUTES, SAT_CUSTOMER_LOCATION: location_columns},
    )
    return histories.pick(
        histories.attach(links, vault.stored(link)), "load_date"
    ).select(
        *links.columns,
        *[f"sat_customer.{name}" for name in CUSTOMER_ATTRIBUTES],
        F.col("sat_customer.load_date").alias("customer_load_date"),
        *[f"sat_customer_location.{name}" for name in location_columns],
        F.col("sat_customer_location.load_date").alias("location_load_date"),
    )


def customer_snapshots(vault: Vault, start: datetime, end: datetime) -> DataFrame:
    """Build a monthly customer point-in-time (PIT) table from `start` to `end`, inclusive.

    Each snapshot covers the customers loaded by then, with the load date of the valid version in
    both satellites. An as-of lookup then becomes an equi-join on key and load date.
    """
    months = F.sequence(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(end),
        F.expr("INTERVAL 1 MONTH"),
    )
    customers = vault.rows(HUB_CUSTOMER).select(HUB_CUSTOMER.key, "load_date")
    histories = _read_histories(vault, {SAT_CUSTOMER: [], SAT_CUSTOMER_LOCATION: []})
    snapshots = (
        histories.attach(customers, vault.stored(HUB_CUSTOMER))
        .withColumn("snapshot_at", F.explode(months))
        .filter("snapshot_at >= load_date")
    )
    return histories.pick(snapshots, "snapshot_at").select(
        HUB_CUSTOMER.key,
        "snapshot_at",
        F.col("sat_customer.load_date").alias("customer_load_date"),
        F.col("sat_customer_location.load_date").alias("location_load_date"),
    )


def customer_timeline(vault: Vault) -> DataFrame:
    """Merge both customer satellites into one history, split at every version start and end."""
    key = HUB_CUSTOMER.key
    satellite_columns = {
        SAT_CUSTOMER: CUSTOMER_ATTRIBUTES,
        SAT_CUSTOMER_LOCATION: LOCATION_ATTRIBUTES,
    }
    unpivoted_dates = stack(
        [{"valid_from": "load_date"}, {"valid_from": "load_end_date"}]
    )
    boundaries = union_all(
        vault.stored(sat).select(key, unpivoted_dates) for sat in satellite_columns
    ).dropna()
    periods = Timeline.of(boundaries, [key], "valid_from").add(
        boundaries.distinct(), valid_to=following("valid_from")
    )
    histories = _read_histories(vault, satellite_columns)
    return (
        histories.pick(histories.attach(periods, boundaries), "valid_from")
        .filter("sat_customer IS NOT NULL OR sat_customer_location IS NOT NULL")
        .select(
            *periods.columns,
            *[f"sat_customer.{name}" for name in CUSTOMER_ATTRIBUTES],
            *[f"sat_customer_location.{name}" for name in LOCATION_ATTRIBUTES],
        )
    )


def _read_histories(
    vault: Vault, satellite_columns: Mapping[Satellite, Sequence[str]]
) -> Histories:
    """Read validity periods and selected attributes from satellites with the same parent."""
    [key] = {satellite.key for satellite in satellite_columns}
    versions = {
        satellite.name: vault.stored(satellite).select(
            key, "load_date", "load_end_date", *columns
        )
        for satellite, columns in satellite_columns.items()
    }
    return Histories(key, versions)
