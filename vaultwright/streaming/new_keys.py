"""Emit each business key that is missing from the stored hubs, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultwright.functions.columns import stack
from vaultwright.functions.hashing import normalize_text
from vaultwright.operators.frames import first_per_key
from vaultwright.operators.joins import anti_join
from vaultwright.plans.retail import HUBS
from vaultwright.session import materialize
from vaultwright.sources.warehouse import Warehouse
from vaultwright.streaming.feed import follow
from vaultwright.vault import Vault

NEW_KEYS_TABLE = "new_hub_keys"
KEY_COLUMNS = ["hash_key", "hub"]
LOAD_METADATA_COLUMNS = ["load_date", "record_source"]


def start(
    stream: DataFrame, target: Warehouse, vault: Vault, trigger_interval: str = ""
) -> StreamingQuery:
    """Stream new keys to `NEW_KEYS_TABLE`, each with its earliest load metadata in the batch."""
    business_keys = stack(
        {"hub": F.lit(hub.name), "business_key": normalize_text(hub.business_key.name)}
        for hub in HUBS
    )
    keys_df = stream.select(business_keys, *LOAD_METADATA_COLUMNS).filter(
        F.isnotnull("business_key")
    )
    stored_keys_df = (
        vault.stacked(HUBS).select("hash_key", "table_name").toDF(*KEY_COLUMNS)
    )
    target.create(NEW_KEYS_TABLE, _with_hash_key(keys_df).schema)

    def append_new_keys(batch: DataFrame, warehouse: Warehouse, step: str) -> None:
        grouped_keys = batch.groupBy("hub", "business_key", "record_source")
        hashed_df = _with_hash_key(
            grouped_keys.agg(F.min("load_date").alias("load_date"))
        )
        existing_keys_df = stored_keys_df.union(
            warehouse.read(NEW_KEYS_TABLE).select(*KEY_COLUMNS)
        )
        new_keys_df = anti_join(
            materialize(
                first_per_key(hashed_df, KEY_COLUMNS, LOAD_METADATA_COLUMNS), "keys"
            ),
            existing_keys_df,
            KEY_COLUMNS,
        )
        warehouse.append(NEW_KEYS_TABLE, new_keys_df.select(*hashed_df.columns), step)

    return follow(keys_df, target, NEW_KEYS_TABLE, append_new_keys, trigger_interval)


def _with_hash_key(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(
        "hub",
        F.md5("business_key").alias("hash_key"),
        "business_key",
        *LOAD_METADATA_COLUMNS,
    )
