"""Standard incremental load: merge source rows into vault tables, treating stored data as final.

The merge is idempotent for the same input, so a failed or completed load can safely be rerun. Use
`loads.runs` for sources whose batches can arrive out of order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.loads.stage import Stage
from vaultwright.loads.tables import merged_keys, new_keys, deduplicate_by_key
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import history_join
from vaultwright.operators.skew import may_have_long_histories
from vaultwright.operators.versions import merge_partitioned_versions, merge_versions
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import Hub, Link, Satellite, Table
from vaultwright.session import run_concurrently, scratch_scope
from vaultwright.sources.warehouse import PLAIN_WRITES, Warehouse
from vaultwright.vault import Vault


class LoadCheckError(RuntimeError):
    """Raised when the written tables fail post-load validation."""


def merge_into(
    target: Warehouse,
    source_df: DataFrame,
    plan: LoadPlan,
    stored: Vault | None = None,
    verify: bool = False,
) -> dict[Table, DataFrame]:
    """Load all tables of a plan concurrently and write its reject tables.

    Args:
        target: the warehouse to write to.
        source_df: the source rows.
        plan: the source-to-target mapping.
        stored: a read-only base vault, used only for tables that are not yet in the target.
        verify: whether to check idempotency with `require_nothing_to_merge` after the load.

    Returns:
        The rows written to each table, with an `action` of 'insert', 'close' or 'keep'.
    """
    for satellite in plan.satellites:
        target.claim(satellite.name, PLAIN_WRITES)
    with scratch_scope(target.spark):
        stage = Stage(source_df, plan)
        merge_tasks = [
            partial(merge_table, target, stage, table, stored) for table in plan.tables
        ]
        reject_tasks = [partial(stage.keep_rejects, target.append_unseen)]
        results = dict(
            zip(plan.tables, run_concurrently(target.spark, merge_tasks + reject_tasks))
        )
        if verify:
            require_nothing_to_merge(Vault.from_warehouse(target), stage)
    return results


def merge_table(
    target: Warehouse,
    stage: Stage,
    table: Table,
    stored: Vault | None = None,
    step: str = "",
) -> DataFrame:
    """Merge one table in a single atomic write. Tables are independent and can load in any order.

    The initial load writes the full table. Incremental loads write only new hub and link rows, or
    the histories of the satellite keys present in the source.
    """
    target.create(table.name, table.schema)
    is_initial_load = not target.writes(table.name)
    base_vault = stored if is_initial_load and stored else Vault.from_warehouse(target)
    if is_initial_load and stage.can_gather(base_vault.stored(table), table):
        partitioned_df = stage.gathered(base_vault.without_hot_copies(table), table)
        if isinstance(table, Satellite):
            return target.upsert(
                table.name,
                merge_partitioned_versions(partitioned_df, table.key),
                step,
                tag="action",
            )
        return target.append(
            table.name, deduplicate_by_key(partitioned_df, table), step, tag="action"
        )
    if not isinstance(table, Satellite) and stage.can_gather(
        base_vault.stored(table), table
    ):
        keys_df = find_new_keys_by_repartition(stage, base_vault.stored(table), table)
        return target.append(table.name, keys_df, step, tag="action")

    incoming_df = stage.candidates(table)
    if not isinstance(table, Satellite):
        merge_fn = merged_keys if is_initial_load else new_keys
        keys_df = merge_fn(base_vault.stored(table), incoming_df, table)
        return target.append(table.name, keys_df, step, tag="action")

    if is_initial_load:
        existing_df = base_vault.stored(table)
    else:
        incoming_keys_df = incoming_df.select(table.key).distinct()
        existing_df = target.read(table.name, for_keys=incoming_keys_df)
        existing_df = history_join(
            existing_df, incoming_keys_df, table.key, "left_semi"
        )
    has_source_row_grain = any(attr.name == stage.plan.sequence for attr in table.ids)
    has_short_histories = not (
        stage.has_long_histories or may_have_long_histories(existing_df)
    )
    versions_df = merge_versions(
        existing_df,
        incoming_df,
        table.key,
        few_repeats=has_source_row_grain,
        short_histories=has_short_histories,
    )
    return target.upsert(table.name, versions_df, step, tag="action")


def find_new_keys_by_repartition(
    stage: Stage, stored: DataFrame, table: Hub | Link, num_buckets: int = 1
) -> DataFrame:
    """Return new hub or link rows by repartitioning staged and stored rows by key.

    Equivalent to `new_keys` when `stage.can_gather` is true. Reads only the key column of `stored`.
    """
    partitioned_df = stage.gathered(
        stored.select(table.key), table, buckets=num_buckets
    )
    return deduplicate_by_key(partitioned_df, table).filter("action = 'insert'")


def require_nothing_to_merge(vault: Vault, stage: Stage) -> None:
    """Dry-run a merge using only keys and hash diffs, and raise if it would insert any rows."""
    plan = stage.plan
    incoming_vault = Vault(vault.spark, stage.candidates)
    repartitioned_tables = [
        table for table in plan.tables if stage.can_gather(vault.stored(table), table)
    ]
    satellites = [
        table for table in plan.satellites if table not in repartitioned_tables
    ]
    hubs_and_links = [
        table
        for table in plan.tables
        if table not in (*repartitioned_tables, *satellites)
    ]
    key_columns = ("hash_key", "table_name")
    inserts = [
        _dry_run_repartitioned_merge(vault, stage, table)
        for table in repartitioned_tables
    ]
    if hubs_and_links:
        combined_df = union_all(
            [
                vault.stacked(hubs_and_links, "load_date"),
                incoming_vault.stacked(hubs_and_links),
            ]
        )
        stored_counts_df = combined_df.groupBy(*key_columns).agg(
            F.count("load_date").alias("stored_rows")
        )
        inserts.append(stored_counts_df.filter("stored_rows = 0").select("table_name"))
    if satellites:
        versions_df = merge_versions(
            vault.stacked(satellites, "load_date", "load_end_date", "hash_diff"),
            incoming_vault.stacked(satellites, "load_date", "hash_diff", "precedence"),
            *key_columns,
        )
        inserts.append(versions_df.filter("action = 'insert'").select("table_name"))
    if pending_counts := dict(
        union_all(inserts).groupBy("table_name").count().collect()
    ):
        raise LoadCheckError(
            f"merging {plan.name} again would still insert rows: {pending_counts}"
        )


def _dry_run_repartitioned_merge(vault: Vault, stage: Stage, table: Table) -> DataFrame:
    """Return one `table_name` row for each row that a merge would insert."""
    key = table.key
    existing_df = vault.without_hot_copies(table)
    if isinstance(table, Satellite):
        compare_columns = [*table.primary_key, "hash_diff"]
        versions_df = stage.gathered(
            existing_df.select(*compare_columns),
            table,
            only=[*compare_columns, "precedence"],
        )
        inserts_df = merge_partitioned_versions(
            versions_df, key, mend_end_dates=True
        ).filter("action = 'insert'")
    else:
        keys_df = stage.gathered(existing_df.select(key), table, only=[key, "action"])
        is_new = F.every(F.isnotnull("action")).alias("is_new")
        inserts_df = keys_df.groupBy(key).agg(is_new).filter("is_new")
    return inserts_df.select(F.lit(table.name).alias("table_name"))


def append_delta(
    target: Warehouse, stage: Stage, satellite: Satellite, stored: Vault
) -> DataFrame:
    """Append new versions to `<satellite>_delta` and return them.

    Versions that already exist in that table or in the vault are skipped.
    """
    table_name = f"{satellite.name}_delta"
    existing_dfs = [stored.stored(satellite)]
    if target.exists(table_name):
        existing_dfs.append(target.read(table_name))
    versions_df = merge_versions(
        union_all(existing_dfs), stage.candidates(satellite), satellite.key
    )
    return target.append(
        table_name,
        versions_df.filter("action = 'insert'").drop("load_end_date", "action"),
    )
