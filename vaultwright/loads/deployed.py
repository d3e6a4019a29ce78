"""Merge a source into a deployed vault so that its SQL views reflect the load immediately.

Loads are append-only. Parquet rows cannot be updated, so a version is closed by appending it again
with its end date and a higher `revision`. On its first load, a satellite's table is therefore
renamed to `<satellite>_revisions`, and a view of the latest revisions takes the original name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.loads.deploy import (
    repartition_by_bucket,
    get_bucket_count,
    storage_table,
)
from vaultwright.loads.merge import find_new_keys_by_repartition
from vaultwright.loads.stage import Stage
from vaultwright.loads.tables import new_keys
from vaultwright.operators.joins import history_join
from vaultwright.operators.sizing import stored_bytes
from vaultwright.operators.versions import merge_partitioned_versions, merge_versions
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import Satellite, Table
from vaultwright.session import materialize, run_concurrently, scratch_scope
from vaultwright.sources.warehouse import Warehouse


def merge_into_schema(
    schema: str, rows: DataFrame, plan: LoadPlan, logs: Warehouse
) -> None:
    """Load a plan's deployed tables concurrently, and write its quarantine and log to `logs`.

    As with `loads.merge`, the load is idempotent and safe to retry after a failure.
    """
    spark = logs.spark

    def load_table(table: Table) -> None:
        name, revision_cols = f"{schema}.{table.name}", []
        if isinstance(table, Satellite):
            revision_cols = [
                F.lit(_next_revision(spark, name, table)).alias("revision")
            ]
        backing_table = storage_table(spark, schema, table)
        target_df = spark.table(backing_table)
        buckets = get_bucket_count(spark, schema, table)
        # If the table is larger than the source, a bucketed join is cheaper than reshuffling it.
        if stored_bytes(target_df) <= stored_bytes(stage.rows) and stage.can_gather(
            target_df, table
        ):
            changes_df = _compute_changes_by_repartition(
                spark.table(name), stage, table, buckets
            )
        else:
            changes_df = materialize(
                _compute_changes_by_join(spark.table(name), stage, table), table.name
            )
            changes_df = repartition_by_bucket(changes_df, table, buckets, changes_df)
        changes_df.select(*table.columns, *revision_cols).write.insertInto(
            backing_table
        )

    with scratch_scope(spark):
        stage = Stage(rows, plan)
        loads = [partial(load_table, table) for table in plan.tables]
        run_concurrently(
            spark, [*loads, partial(stage.keep_rejects, logs.append_unseen)]
        )


def schema_folder(spark: SparkSession, schema: str) -> str:
    """Return the storage location of a deployed schema."""
    return dict(spark.sql(f"DESCRIBE SCHEMA {schema}").collect())["Location"]


def _compute_changes_by_join(
    existing_df: DataFrame, stage: Stage, table: Table
) -> DataFrame:
    """Return the rows to insert or close. Existing rows of unaffected keys are not shuffled."""
    key = table.key
    incoming_df = stage.candidates(table)
    if not isinstance(table, Satellite):
        return new_keys(existing_df, incoming_df, table)
    matched_df = history_join(
        existing_df, incoming_df.select(key).distinct(), key, "left_semi"
    )
    return merge_versions(matched_df, incoming_df, key).filter("action != 'keep'")


def _compute_changes_by_repartition(
    existing_df: DataFrame, stage: Stage, table: Table, buckets: int
) -> DataFrame:
    """Return the rows to insert or close, using a single shuffle that also partitions by bucket."""
    if not isinstance(table, Satellite):
        return find_new_keys_by_repartition(stage, existing_df, table, buckets)
    partitioned_df = stage.gathered(existing_df, table, buckets=buckets)
    return merge_partitioned_versions(partitioned_df, table.key).filter(
        "action != 'keep'"
    )


def _next_revision(spark: SparkSession, name: str, satellite: Satellite) -> int:
    """Enable revisions for a satellite and return its next revision number."""
    _enable_revisions(spark, name, satellite)
    [latest] = (
        spark.table(f"{name}_revisions").select(F.zeroifnull(F.max("revision"))).first()
    )
    return latest + 1


def _enable_revisions(spark: SparkSession, name: str, satellite: Satellite) -> None:
    """Replace the table with a latest-revision view. Each step is idempotent and moves no files."""
    revisions = f"{name}_revisions"
    if not spark.catalog.tableExists(revisions):
        spark.sql(f"ALTER TABLE {name} RENAME TO {revisions}")
    if "revision" not in spark.table(revisions).columns:
        spark.sql(f"ALTER TABLE {revisions} ADD COLUMN revision INT")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {name} AS
        SELECT {", ".join(satellite.columns)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {satellite.key}, load_date ORDER BY revision DESC NULLS LAST
            ) AS age
            FROM {revisions}
        )
        WHERE age = 1
    """)
