"""Load a declared model from one or more sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.loads.merge import merge_into
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def load_declared(
    plans: Sequence[LoadPlan],
    read_source: Callable[[str], DataFrame],
    target: Warehouse,
) -> DataFrame:
    """Merge each plan's source in order. A key in multiple sources is attributed to the first.

    Returns:
        `row_count` and `key_count` for each `table_name` and `record_source` that has rows.
    """
    if not plans:
        raise ValueError("the model declares no source")
    for plan in plans:
        merge_into(target, read_source(plan.name), plan)
    tables = dict.fromkeys(table for plan in plans for table in plan.tables)
    return (
        Vault.from_warehouse(target)
        .stacked(tables, "record_source")
        .groupBy("table_name", "record_source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("hash_key").alias("key_count"),
        )
    )
