"""Repair primary, unique and foreign key violations in a stored vault."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of
from vaultwright.functions.hashing import hash_key
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.plans.model import Satellite, Table
from vaultwright.plans.retail import HUBS, LINKS, SATELLITES
from vaultwright.quality import constraints
from vaultwright.quality.audit import AuditError
from vaultwright.session import materialize, run_concurrently, scratch_scope
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def repair_keys(vault: Vault, target: Warehouse) -> DataFrame:
    """Write all ten tables with recomputed hash keys and report the affected rows.

    Hubs are processed first, then links, then satellites, so new parent keys cascade to foreign
    keys. Rows with a missing or quarantined parent are quarantined. Rows that end up with the same
    primary key are deduplicated, keeping the earliest. Quarantined and duplicate rows are appended
    unchanged to `set_aside_<table>`. Attributes and dates are never modified.

    Returns:
        `table_name`, `old_key`, `load_date`, `action` ('quarantine', 'fold' or 'rekey'), `new_key`.

    Raises:
        AuditError: if the written vault still contains duplicate keys or orphan rows.
    """
    spark, classified = vault.spark, {}

    def write_rejected_rows(table: Table) -> None:
        rejected = classified[table].filter("action IN ('quarantine', 'fold')")
        target.append_unseen(
            f"set_aside_{table.name}", rejected.select(*table.columns, "action")
        )

    with scratch_scope(spark):
        for layer in (HUBS, LINKS, SATELLITES):
            jobs = [
                partial(_assign_repair_actions, vault, table, classified)
                for table in layer
            ]
            classified |= dict(zip(layer, run_concurrently(spark, jobs)))
        run_concurrently(
            spark, [partial(write_rejected_rows, table) for table in classified]
        )
        repaired = {
            table.name: _apply_repairs(table, df) for table, df in classified.items()
        }
        report = union_all(
            _build_repair_report(table, df) for table, df in classified.items()
        )
        written = target.replace_together({**repaired, "key_repairs": report})
        _require_valid_keys(target)
    return written["key_repairs"]


def _assign_repair_actions(
    vault: Vault, table: Table, judged: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return a table's distinct rows with `new_<key>` for each hash key and a nullable `action`."""
    df = vault.stored(table).distinct()
    new_key = f"new_{table.key}"
    for parent in table.parents:
        key_mapping = judged[parent].select(parent.key, f"new_{parent.key}")
        df = vault.join(table, df, key_mapping, parent.key, "left")
    if not isinstance(table, Satellite):
        parent_keys = [f"new_{hub.key}" for hub in table.parents]
        has_null_id = any_of(map(F.isnull, table.attribute_names))
        recomputed_key = hash_key(*parent_keys, *table.attribute_names)
        resolved_key = F.when(has_null_id, F.col(table.key)).otherwise(recomputed_key)
        df = df.withColumn(
            new_key, F.when(~any_of(map(F.isnull, parent_keys)), resolved_key)
        )
    df = materialize(df, table.name)

    primary_key = [new_key, *table.primary_key[1:]]
    sort_key = F.struct("load_date", table.key)
    duplicate_keys = (
        df.filter(F.isnotnull(new_key))
        .groupBy(*primary_key)
        .agg(F.min(sort_key).alias("survivor"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    action = (
        F.when(F.isnull(new_key), "quarantine")
        .when(F.col("survivor")[table.key] != F.col(table.key), "fold")
        .when(F.col(new_key) != F.col(table.key), "rekey")
    )
    duplicate_keys = materialize(duplicate_keys, "contested")
    return lookup_join(df, duplicate_keys, primary_key, "left").withColumn(
        "action", action
    )


def _apply_repairs(table: Table, df: DataFrame) -> DataFrame:
    new_keys = {tbl.key: F.col(f"new_{tbl.key}") for tbl in (table, *table.parents)}
    return (
        df.filter("action IS NULL OR action = 'rekey'")
        .withColumns(new_keys)
        .select(*table.columns)
    )


def _build_repair_report(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.filter(F.isnotnull("action"))
        .select(F.lit(table.name), table.key, "load_date", "action", f"new_{table.key}")
        .toDF("table_name", "old_key", "load_date", "action", "new_key")
    )


def _require_valid_keys(target: Warehouse) -> None:
    vault = Vault.from_warehouse(target)
    checks = [
        lambda: constraints.primary_keys(vault, target)
        .filter("surplus_rows > 0")
        .collect(),
        lambda: constraints.foreign_keys(vault, target)
        .filter("orphan_rows > 0")
        .collect(),
    ]
    if any(violations := run_concurrently(target.spark, checks)):
        raise AuditError(f"the repaired vault still has faulty keys: {violations}")
