"""A copy of the vault optimized for point lookups, as a substitute for database indexes.

Each table is sorted by its lookup column, so readers can skip most files and pages using min/max
statistics. Links are written once per hub. As in every `Warehouse`, other ID columns have Bloom
filters, and open versions are stored separately from closed ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join, filter_by_keys
from vaultwright.operators.sizing import stored_bytes
from vaultwright.plans.model import Hub, Link, Satellite, Table
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    SAT_ORDER,
    SAT_ORDER_PRODUCT,
    SAT_PRODUCT,
    TABLES,
)
from vaultwright.session import materialize
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

Requests = Mapping[str, Sequence[str]]

HUBS_BY_KIND = {"customer": HUB_CUSTOMER, "product": HUB_PRODUCT, "order": HUB_ORDER}
REQUEST_COLUMNS = ("kind", "business_key")
ORIGIN_TABLE = "store_origin"
# Output columns per source table, grouped by the hub or link that provides the join key.
OUTPUT_COLUMNS = {
    HUB_ORDER: {HUB_ORDER: ["order_id"], SAT_ORDER: ["ship_mode"]},
    HUB_PRODUCT: {HUB_PRODUCT: ["product_id"], SAT_PRODUCT: ["product_name"]},
    LINK_ORDER_PRODUCT: {SAT_ORDER_PRODUCT: ["sales", "profit"]},
}


def refresh_store(vault: Vault, store: Warehouse) -> None:
    """Write the deduplicated vault tables to the store, unless the source files are unchanged."""
    inputs = [
        (sorted(df.inputFiles()), stored_bytes(df)) for df in map(vault.stored, TABLES)
    ]
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    if (
        store.writes(ORIGIN_TABLE)
        and store.read(ORIGIN_TABLE).first().files == fingerprint
    ):
        return

    tables = {
        ORIGIN_TABLE: vault.spark.range(1).select(F.lit(fingerprint).alias("files"))
    }
    for table in TABLES:
        store.claim(table.name, "a lookup store")
        sort_keys = {
            table.name: table.business_key.name if isinstance(table, Hub) else table.key
        }
        if isinstance(table, Link):
            sort_keys = {_link_copy_name(table, hub): hub.key for hub in table.hubs}
        for name, sort_key in sort_keys.items():
            # Also sort by primary key so that a hot key is split across range partitions.
            tables[name] = (
                vault.stored(table).distinct().orderBy(sort_key, *table.primary_key)
            )
    store.replace_together(tables)


def trace_positions(store: Warehouse, requests: Requests) -> DataFrame:
    """Return the order positions for the requested customer, product and order business keys.

    Keys must match their hub values exactly. Each position is returned once per requested key,
    with its latest open versions. Values missing from the vault are null.
    """
    if unknown := requests.keys() - HUBS_BY_KIND.keys():
        raise ValueError(
            f"{sorted(unknown)} is no kind of key; there are {list(HUBS_BY_KIND)}"
        )

    def resolve_keys(kind: str) -> DataFrame:
        hub = HUBS_BY_KIND[kind]
        is_requested = F.col(hub.business_key.name).isin(list(requests.get(kind, [])))
        hub_df = store.read(hub.name).filter(is_requested)
        return hub_df.select(F.lit(kind), hub.business_key.name, hub.key).toDF(
            *REQUEST_COLUMNS, hub.key
        )

    customer_orders = _lookup_link_rows(
        store, resolve_keys("customer"), LINK_ORDER_CUSTOMER, HUB_CUSTOMER
    )
    keys_by_hub = {
        HUB_ORDER: union_all([resolve_keys("order"), customer_orders]),
        HUB_PRODUCT: resolve_keys("product"),
    }
    positions = union_all(
        _lookup_link_rows(store, keys_by_hub[hub], LINK_ORDER_PRODUCT, hub)
        for hub in keys_by_hub
    )
    enriched = positions = materialize(
        positions.drop("load_date", "record_source"), "reached"
    )
    for parent, columns_by_table in OUTPUT_COLUMNS.items():
        attributes = _cut_down(store, list(columns_by_table), positions).current_values(
            parent, columns_by_table
        )
        enriched = lookup_join(
            enriched, attributes, parent.key, "left", profile=positions
        )
    attributes = (
        "order_id",
        "product_id",
        "ship_mode",
        "product_name",
        "sales",
        "profit",
    )
    return enriched.select(
        *REQUEST_COLUMNS, LINK_ORDER_PRODUCT.key, "row_id", *attributes
    )


def _link_copy_name(link: Link, hub: Hub) -> str:
    return link.name if hub == link.hubs[0] else f"{link.name}_by_{hub.name}"


def _lookup_link_rows(
    store: Warehouse, keys_df: DataFrame, link: Link, hub: Hub
) -> DataFrame:
    """Return the link rows that match the hub keys resolved for each request."""
    keys_df = materialize(
        keys_df.select(*REQUEST_COLUMNS, hub.key).distinct(), "requests"
    )
    [link_df] = filter_by_keys(
        [store.read(_link_copy_name(link, hub))], keys_df, hub.key
    )
    return lookup_join(link_df, keys_df, hub.key)


def _cut_down(store: Warehouse, tables: Sequence[Table], positions: DataFrame) -> Vault:
    """Return a vault filtered to the hub rows and open versions that `positions` references.

    All `tables` must share the same hash key column.
    """
    dfs = [
        store.read(table.name, open_only=isinstance(table, Satellite))
        for table in tables
    ]
    filtered_by_table = dict(zip(tables, filter_by_keys(dfs, positions, tables[0].key)))
    return Vault(store.spark, filtered_by_table.get, has_copies=False)
