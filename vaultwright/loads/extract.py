"""Initial load from the flat sales extract.

The extract has no source IDs: business keys are derived from attributes, and line items are
numbered during the load. Those numbers are only valid within one extract, so it is loaded into a
dedicated vault. All tables are committed together, and a reload overwrites them along with the
quarantine table and the error log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of, timestamp_ntz_literal
from vaultwright.functions.hashing import hash_key
from vaultwright.loads.counts import count_rows
from vaultwright.loads.merge import LoadCheckError
from vaultwright.loads.rejects import build_reject_tables
from vaultwright.loads.tables import (
    candidates,
    get_earliest_candidates,
    select_source_values,
    with_hashes,
)
from vaultwright.operators.numbering import number_rows
from vaultwright.operators.sizing import repartition_if_small
from vaultwright.operators.versions import deduplicate_by_load_date
from vaultwright.plans.model import Satellite, Table
from vaultwright.plans.retail import (
    EXTRACT_PLAN,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_PRODUCT,
    SAT_ORDER_PRODUCT,
    SATELLITES,
    TABLES,
)
from vaultwright.session import materialize, run_concurrently
from vaultwright.sources.staging import MEASURE_TYPES
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

BUSINESS_KEYS = {
    "customer_key": HUB_CUSTOMER,
    "product_key": HUB_PRODUCT,
    "order_key": HUB_ORDER,
}
POSITION_TABLES = (LINK_ORDER_PRODUCT, SAT_ORDER_PRODUCT)


def business_keys(extract: DataFrame) -> DataFrame:
    """Return the customer, product and order business keys for each extract row."""
    return extract.select(
        *[
            EXTRACT_PLAN.source(hub.business_key).alias(name)
            for name, hub in BUSINESS_KEYS.items()
        ]
    )


def hashed_business_keys(extract: DataFrame) -> DataFrame:
    """Return the business keys with their hash keys. A missing key gets the hash of null."""
    hash_columns = {hub.key: hash_key(name) for name, hub in BUSINESS_KEYS.items()}
    return business_keys(repartition_if_small(extract)).withColumns(hash_columns)


def load_tables(
    extract: DataFrame,
    target: Warehouse,
    load_date: datetime,
    record_source: str,
    tables: Sequence[Table],
) -> Vault:
    """Load the given tables from an extract, write the reject tables and return the vault.

    Rows are numbered once so that a line item's link and satellite rows share the same key. This
    also makes line items unique, so the two largest tables are written without a shuffle.

    Raises:
        ValueError: if the load would overwrite another source's vault, or leave the line item
            link and satellite out of sync.
    """
    _require_replaceable(target, tables)
    audit_columns = {
        "load_date": timestamp_ntz_literal(load_date),
        "record_source": F.lit(record_source),
    }
    staging_tasks = [
        partial(_numbered, extract, tables),
        partial(_select_descriptive_columns, extract, tables),
    ]
    numbered_df, descriptive_df = run_concurrently(target.spark, staging_tasks)
    numbered_df = numbered_df.withColumns(audit_columns)
    descriptive_df = descriptive_df.withColumns(audit_columns)

    outputs = build_reject_tables(numbered_df, EXTRACT_PLAN.into(*tables))
    for table in tables:
        target.create(table.name, table.schema)
        if table in POSITION_TABLES:
            table_df = candidates(numbered_df, EXTRACT_PLAN, table)
        else:
            table_df = _deduplicate_by_key(descriptive_df, table)
        outputs[table.name] = table_df.to(table.schema.toNullable())
    target.replace_together(outputs)
    return Vault.from_warehouse(target)


def load_vault(
    extract: DataFrame, target: Warehouse, load_date: datetime, record_source: str
) -> DataFrame:
    """Load all ten tables, reconcile them with the extract and return their row counts.

    Raises:
        LoadCheckError: if a staged row is neither loaded as a line item nor quarantined, or a
            satellite's row count differs from its parent's.
    """
    vault = load_tables(extract, target, load_date, record_source, TABLES)
    line_item_ids = [EXTRACT_PLAN.source(attr) for attr in LINK_ORDER_PRODUCT.ids]
    skipped_df = target.read(EXTRACT_PLAN.quarantine_table).filter(
        any_of(map(F.isnull, line_item_ids))
    )
    counts_df = count_rows(vault, TABLES).drop("open_rows")
    report_df, staged_count, skipped_count = run_concurrently(
        target.spark,
        [
            lambda: target.replace("load_report", counts_df),
            extract.count,
            skipped_df.count,
        ],
    )

    actual_counts = dict(report_df.collect())
    expected_counts = {
        satellite.name: actual_counts[satellite.parent.name] for satellite in SATELLITES
    }
    expected_counts[LINK_ORDER_PRODUCT.name] = staged_count - skipped_count
    for table, expected in expected_counts.items():
        if actual_counts[table] != expected:
            raise LoadCheckError(
                f"{table} has {actual_counts[table]} rows, but should have {expected}"
            )
    return report_df


def _numbered(extract: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add a `row_id` column, which is null unless a line item table is being loaded."""
    if set(tables) & set(POSITION_TABLES):
        return number_rows(extract)
    return extract.select(F.lit(None).cast("bigint").alias("row_id"), "*")


def _select_descriptive_columns(
    extract: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Drop the measure columns.

    The result has many duplicates, so it is deduplicated and materialized if several tables use it.
    """
    descriptive_df = extract.drop(*MEASURE_TYPES)
    is_shared = len(set(tables) - set(POSITION_TABLES)) > 1
    return (
        materialize(descriptive_df.distinct(), "descriptions")
        if is_shared
        else descriptive_df
    )


def _deduplicate_by_key(descriptive_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, dropping exact duplicates before hashing.

    Uses a grouped count because Spark would optimize away a plain `distinct` here.
    """
    values_df = select_source_values(descriptive_df, EXTRACT_PLAN, table)
    hashed_df = with_hashes(
        values_df.groupBy(*values_df.columns).count(), table, "count"
    )
    if isinstance(table, Satellite):
        return deduplicate_by_load_date(hashed_df, table.key)
    return get_earliest_candidates(hashed_df, table)


def _require_replaceable(target: Warehouse, tables: Sequence[Table]) -> None:
    is_extract_vault = bool(target.writes(EXTRACT_PLAN.quarantine_table))
    for table in tables:
        if not is_extract_vault and target.writes(table.name):
            raise ValueError(
                f"{table.name} in {target.root} was loaded from another source"
            )
    omitted_tables = [table for table in POSITION_TABLES if table not in tables]
    if len(omitted_tables) == 1 and target.writes(omitted_tables[0].name):
        raise ValueError(
            f"positions get new numbers, so {omitted_tables[0].name} must be loaded too"
        )
