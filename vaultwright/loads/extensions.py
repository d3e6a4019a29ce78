"""Extension tables for the retail model. Extending a vault leaves existing tables unchanged."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from vaultwright.functions.hashing import hash_key, normalize_text
from vaultwright.loads.rejects import build_reject_tables
from vaultwright.loads.tables import candidates
from vaultwright.operators.components import group_by_shared_attributes
from vaultwright.operators.frames import first_per_key, union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import repartition_if_small
from vaultwright.operators.versions import build_versions
from vaultwright.plans.model import Attribute, Hub, Link, Satellite
from vaultwright.plans.retail import (
    FEED_PLAN,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
)
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

SAT_ORDER_DATES = Satellite(
    "sat_order_dates",
    HUB_ORDER,
    (Attribute("order_date", DateType()), Attribute("ship_date", DateType())),
)
LINK_CUSTOMER_PRODUCT = Link("link_customer_product", (HUB_CUSTOMER, HUB_PRODUCT))


def build_customer_product_links(vault: Vault) -> DataFrame:
    """Derive customer-product links by joining the two order links on the order key.

    Each pair's `load_date` is the earliest date on which both links existed for the same order.
    """

    def get_first_load_dates(link: Link, hub: Hub, alias: str) -> DataFrame:
        grouped = vault.stored(link).groupBy(HUB_ORDER.key, hub.key)
        return grouped.agg(F.min("load_date").alias(alias))

    joined_df = lookup_join(
        get_first_load_dates(LINK_ORDER_PRODUCT, HUB_PRODUCT, "product_known"),
        get_first_load_dates(LINK_ORDER_CUSTOMER, HUB_CUSTOMER, "customer_known"),
        HUB_ORDER.key,
        profile=vault.stored(LINK_ORDER_PRODUCT),
        lookup_profile=vault.stored(LINK_ORDER_CUSTOMER),
    )
    hub_keys = (HUB_CUSTOMER.key, HUB_PRODUCT.key)
    return (
        joined_df.groupBy(*hub_keys)
        .agg(F.min(F.greatest("product_known", "customer_known")).alias("load_date"))
        .withColumn(LINK_CUSTOMER_PRODUCT.key, hash_key(*hub_keys))
        .withColumn("record_source", F.lit("derived"))
        .select(*LINK_CUSTOMER_PRODUCT.columns)
    )


def load_order_customer_periods(feed: DataFrame, target: Warehouse) -> DataFrame:
    """Rebuild the effectivity satellite of the order-customer link from the full feed.

    Links are never end-dated, so a reassigned order keeps both of its links. An effectivity period
    ends when the order next arrives with a different customer, and a new one starts if the order
    reverts. Rows with a missing order or customer ID are quarantined and do not close a period.
    """
    link = LINK_ORDER_CUSTOMER
    for reject_table in build_reject_tables(feed, FEED_PLAN.into(link)).items():
        target.append_unseen(*reject_table)
    buyer_sat = Satellite("sat_order_buyer", HUB_ORDER, (HUB_CUSTOMER.business_key,))
    incoming_df = candidates(
        repartition_if_small(feed.filter(F.isnotnull("customer_id"))),
        FEED_PLAN,
        buyer_sat,
    )
    audit_columns = ("load_date", "load_end_date", "record_source")
    periods_df = (
        build_versions(incoming_df, HUB_ORDER.key)
        .withColumn(HUB_CUSTOMER.key, HUB_CUSTOMER.key_from_ids())
        .withColumn(link.key, hash_key(HUB_ORDER.key, HUB_CUSTOMER.key))
        .select(link.key, HUB_ORDER.key, HUB_CUSTOMER.key, *audit_columns)
    )
    return target.replace("sat_order_customer_periods", periods_df)


def customer_same_as(feed: DataFrame) -> DataFrame:
    """Map each customer to a master ID, grouping IDs that ever shared a name and postal code."""
    name = normalize_text("customer_name")
    postal_code = normalize_text("postal_code")
    match_key = F.struct(name.alias("name"), postal_code.alias("postal_code"))
    match_keys_df = feed.filter(F.isnotnull("customer_id")).select(
        HUB_CUSTOMER.key_from_ids().alias("member"),
        F.when((name != "") & (postal_code != ""), match_key).alias("trait"),
    )
    return group_by_shared_attributes(match_keys_df).toDF(
        HUB_CUSTOMER.key, "master_customer_id", "group_size"
    )


def integrate_sources(
    sources: Iterable[DataFrame], target: Warehouse, hub: Hub
) -> DataFrame:
    """Build one hub from any number of source systems, keeping the earliest arrival per key.

    Each source needs the hub's business key, `load_date`, `record_source` and `arrived_at`. Also
    writes `<hub>_sources`, with one row per key and source system that contains it.

    Returns:
        The hub's rows with their comma-separated `sources` and their `last_load_date`.
    """
    sort_columns = ["arrived_at", "load_date", "record_source", hub.business_key.name]
    per_source_df = (
        union_all(source.select(*sort_columns) for source in sources)
        .filter(F.isnotnull(hub.business_key.name))
        .groupBy(hub.key_from_ids().alias(hub.key), "record_source")
        .agg(
            F.min(F.struct(*sort_columns)).alias("first"),
            F.max("load_date").alias("last_load_date"),
        )
        .select(hub.key, "first.*", "last_load_date")
    )
    tracking_df = target.replace(f"{hub.name}_sources", per_source_df)
    earliest_df = first_per_key(tracking_df, [hub.key], sort_columns)
    hub_df = target.replace(hub.name, earliest_df.select(*hub.columns))
    summary_df = tracking_df.groupBy(hub.key).agg(
        F.array_join(F.sort_array(F.collect_list("record_source")), ",").alias(
            "sources"
        ),
        F.max("last_load_date").alias("last_load_date"),
    )
    return hub_df.join(summary_df, hub.key)
