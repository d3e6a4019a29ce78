"""Change data capture (CDC) export for syncing a reporting tool's copy of the order positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.joins import lookup_join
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
from vaultwright.reports.positions import get_latest_order_customers, positions
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

STATE_COLUMNS = (
    *(hub.key for hub in (HUB_ORDER, HUB_PRODUCT, HUB_CUSTOMER)),
    *("ship_mode", "category", "sub_category", "segment", "region"),
    *SAT_ORDER_PRODUCT.attribute_names,
)


def export_changes(
    vault: Vault, target: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Write the positions that differ between two timestamps to a table named after that range.

    The `change` column is 'insert', 'update' or 'delete'. Delete rows contain the old values.
    """
    key = LINK_ORDER_PRODUCT.key
    before = _position_states_as_of(vault, start).toDF(key, "old")
    after = _position_states_as_of(vault, end).toDF(key, "new")
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changes = (
        before.join(after, key, "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            key, change_type.alias("change"), F.coalesce("new", "old").alias("state")
        )
        .select(key, "change", "state.*")
    )
    table_suffix = "_".join(
        timestamp.isoformat().replace(":", "") for timestamp in (start, end)
    )
    return target.replace(f"position_changes_{table_suffix}", changes)


def _position_states_as_of(vault: Vault, as_of: datetime) -> DataFrame:
    """Return each position's key and a struct of `STATE_COLUMNS` as of the given timestamp.

    The before and after snapshots share the links' skew profiles.
    """
    snapshot = vault.as_of(as_of)
    link = LINK_ORDER_PRODUCT
    satellite_columns = {SAT_CUSTOMER: ["segment"], SAT_CUSTOMER_LOCATION: ["region"]}
    order_customers = lookup_join(
        get_latest_order_customers(snapshot),
        snapshot.current_values(HUB_CUSTOMER, satellite_columns),
        HUB_CUSTOMER.key,
        "left",
        profile=vault.stored(LINK_ORDER_CUSTOMER),
    )
    orders = order_customers.join(
        snapshot.current_versions(SAT_ORDER), HUB_ORDER.key, "full"
    )
    rows = vault.join(link, positions(snapshot), orders, HUB_ORDER.key, "left")
    rows = vault.join(
        link, rows, snapshot.current_versions(SAT_PRODUCT), HUB_PRODUCT.key, "left"
    )
    return rows.select(link.key, F.struct(*STATE_COLUMNS))
