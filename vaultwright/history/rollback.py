"""Rollback of faulty vault loads from a single record source."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import timestamp_ntz_literal
from vaultwright.history.maintenance import HISTORY_KEY, VERSION_KEY, apply_corrections
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import skew_aware_semi_join
from vaultwright.operators.timeline import Timeline, running_max
from vaultwright.plans.model import Satellite, Table
from vaultwright.plans.retail import HUBS, LINKS, SATELLITES, TABLES
from vaultwright.session import materialize, run_concurrently, scratch_scope
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def roll_back(
    vault: Vault, target: Warehouse, record_source: str, start: datetime, end: datetime
) -> DataFrame:
    """Roll back a record source's loads in `[start, end)` and write the ten resulting tables.

    Rolled-back satellite versions are removed, and the preceding version is extended to cover their
    validity periods. To avoid orphans, a link or hub row is kept if any remaining row references
    it. Removed rows are appended unchanged to the archive table `removed_<table>`.

    Returns:
        The `table_name`, `hash_key`, `load_date` and `action` ('remove', 'keep' or 'restore') of
        each affected row. Restored rows also have a `new_end_date`.
    """
    in_rollback_scope = (
        F.col("record_source").eqNullSafe(record_source)
        & (F.col("load_date") >= timestamp_ntz_literal(start))
        & (F.col("load_date") < timestamp_ntz_literal(end))
    )
    with scratch_scope(vault.spark):
        actions = materialize(
            _plan_version_actions(vault, in_rollback_scope), "actions"
        )
        for parents in (LINKS, HUBS):
            key_actions = _plan_key_actions(vault, parents, in_rollback_scope, actions)
            actions = union_all([actions, materialize(key_actions, "actions")])

        def archive_removed_rows(table: Table) -> None:
            rows = vault.stored(table).filter(in_rollback_scope).distinct()
            removed_rows = rows.join(
                _select_keys_for_action(actions, table, "remove"),
                table.key,
                "left_semi",
            )
            target.append_unseen(f"removed_{table.name}", removed_rows)

        run_concurrently(
            vault.spark, [partial(archive_removed_rows, table) for table in TABLES]
        )
        updated_tables = {
            table.name: _apply_actions(vault, table, actions) for table in TABLES
        }
        return target.replace_together({**updated_tables, "rollback": actions})[
            "rollback"
        ]


def _plan_version_actions(vault: Vault, in_rollback_scope: Column) -> DataFrame:
    """Plan which satellite versions to remove or restore, sorting only the affected histories."""
    versions = vault.stacked(SATELLITES, "load_date", "load_end_date", "record_source")
    affected = skew_aware_semi_join(
        versions, versions.filter(in_rollback_scope), "hash_key"
    )
    affected = materialize(affected.distinct(), "affected")
    last_retained_load_date = running_max(
        F.when(~in_rollback_scope, F.col("load_date"))
    )
    removed_versions = (
        Timeline.of(affected, HISTORY_KEY)
        .add(affected, heir=last_retained_load_date)
        .filter(in_rollback_scope)
    )
    restore_actions = (
        removed_versions.filter(F.isnotnull("heir"))
        .groupBy("table_name", "hash_key", "heir")
        .agg(F.lit("restore"), F.max_by("load_end_date", "load_date"))
        .toDF(*VERSION_KEY, "action", "new_end_date")
    )
    return union_all(
        [
            restore_actions,
            removed_versions.select(*VERSION_KEY, F.lit("remove").alias("action")),
        ]
    )


def _plan_key_actions(
    vault: Vault,
    parents: tuple[Table, ...],
    in_rollback_scope: Column,
    actions: DataFrame,
) -> DataFrame:
    """Plan which parent rows to keep or remove. `actions` must already cover the child tables."""
    references = []
    for child in TABLES:
        retained_rows = vault.stored(child).filter(~in_rollback_scope)
        if child in LINKS:
            rollback_rows = vault.stored(child).filter(in_rollback_scope).distinct()
            retained_rows = retained_rows.union(
                rollback_rows.join(
                    _select_keys_for_action(actions, child, "keep"), child.key
                )
            )
        references += [
            retained_rows.select(F.lit(parent.name), parent.key, F.lit(1)).toDF(
                *VERSION_KEY[:2], "mention"
            )
            for parent in child.parents
            if parent in parents
        ]
    rollback_rows = vault.stacked(parents, "load_date", "record_source").filter(
        in_rollback_scope
    )
    action = F.when(F.count("mention") > 0, "keep").otherwise("remove")
    return (
        union_all([rollback_rows.select(*VERSION_KEY), *references])
        .groupBy("table_name", "hash_key")
        .agg(F.min("load_date").alias("load_date"), action.alias("action"))
        .filter(F.isnotnull("load_date"))
    )


def _select_keys_for_action(actions: DataFrame, table: Table, action: str) -> DataFrame:
    condition = (F.col("table_name") == table.name) & (F.col("action") == action)
    return actions.filter(condition).select(F.col("hash_key").alias(table.key))


def _apply_actions(vault: Vault, table: Table, actions: DataFrame) -> DataFrame:
    if isinstance(table, Satellite):
        return apply_corrections(
            vault, table, actions.withColumn("is_kept", F.col("action") == "restore")
        )
    return (
        vault.stored(table)
        .distinct()
        .join(_select_keys_for_action(actions, table, "remove"), table.key, "anti")
    )
