"""Entry points for the history jobs, which read a data folder or the target folder of a load.

Jobs that produce tables write to `target`, defaulting to a new folder in the shared scratch space.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultwright.history import changes, maintenance, point_in_time
from vaultwright.history.position_changes import export_changes
from vaultwright.history.rollback import roll_back
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def product_history(
    spark: SparkSession, folder: str, product_id: str = "PR-000000000"
) -> DataFrame:
    """Return all versions of one product with their validity periods."""
    return changes.product_history(Vault.from_folder(spark, folder), product_id)


def product_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List all product versions and the attributes that changed in each."""
    return changes.product_change_log(Vault.from_folder(spark, folder))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize corrections to loaded sales by first load month and restatement month."""
    return changes.restatements(Vault.from_folder(spark, folder))


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace what each source loaded into each vault table, and when."""
    return changes.lineage(Vault.from_folder(spark, folder))


def customers_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2022, 12, 5, 2)
) -> DataFrame:
    """Reconstruct all customer records as of the given timestamp."""
    return point_in_time.customers_as_of(Vault.from_folder(spark, folder), moment)


def category_sales_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2023, 7, 3, 2)
) -> DataFrame:
    """Reproduce category sales as of the given timestamp."""
    return point_in_time.category_sales_as_of(Vault.from_folder(spark, folder), moment)


def category_sales_reclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much revenue has been reclassified between categories since the time of sale."""
    return point_in_time.reclassified_sales(Vault.from_folder(spark, folder))


def order_customer_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with customer name, segment and location as of the order's load date."""
    return point_in_time.orders_with_customer_as_of_load(
        Vault.from_folder(spark, folder)
    )


def customer_snapshot_index(
    spark: SparkSession,
    folder: str,
    target: str = "",
    first: datetime = datetime(2021, 2, 1),
    last: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write a monthly point-in-time (PIT) table indexing both customer satellites."""
    snapshots = point_in_time.customer_snapshots(
        Vault.from_folder(spark, folder), first, last
    )
    return Warehouse.at(spark, target).replace("pit_customer", snapshots)


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the two customer satellites into one history of non-overlapping periods."""
    return point_in_time.customer_timeline(Vault.from_folder(spark, folder))


def sat_end_date_repair(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Write the satellites with versions end-dated at the next load date, and list the repairs."""
    vault = Vault.from_folder(spark, folder)
    return maintenance.repair_end_dates(vault, Warehouse.at(spark, target))


def sat_compaction(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Write the satellites with consecutive duplicate versions merged, and list the merged runs."""
    return maintenance.compact_satellites(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target)
    )


def position_change_export(
    spark: SparkSession,
    folder: str,
    target: str = "",
    old: datetime = datetime(2023, 7, 3, 2),
    new: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Export the inserts, updates and deletes of order positions between two timestamps."""
    return export_changes(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target), old, new
    )


def vault_load_rollback(
    spark: SparkSession,
    folder: str,
    target: str = "",
    record_source: str = "web_shop",
    start: datetime = datetime(2023, 7, 1),
    end: datetime = datetime(2023, 10, 1),
) -> DataFrame:
    """Roll back a record source's loads within a time range, and list the affected rows.

    If the target already contains a vault, the rollback applies to that vault; the data folder only
    provides the initial state.
    """
    warehouse = Warehouse.at(spark, target)
    vault = Vault.from_folder(spark, folder).continued_in(warehouse)
    return roll_back(vault, warehouse, record_source, start, end)
