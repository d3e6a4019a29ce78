"""Entry points for running data quality checks on a data folder.

Checks that persist their findings write to `target`, or by default to a new folder in the shared
scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.quality import audit, conflicts, constraints, values
from vaultwright.quality.key_repair import repair_keys
from vaultwright.sources.staging import (
    EXTRACT_TABLE,
    FEED_TABLE,
    read_extract,
    read_feed,
)
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def feed_validation(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Split the feed into valid and quarantined rows, and list each invalid row's failed checks."""
    quarantine = values.validate_feed(
        read_feed(spark, folder), Warehouse.at(spark, target)
    )
    return quarantine.select("row_id", "load_date", "record_source", "faults")


def dq_stage_domains(
    spark: SparkSession, folder: str, domains: values.Domains = values.DOMAINS
) -> DataFrame:
    """List staged ship modes, segments, regions and categories that are outside their domains."""
    return values.find_domain_violations(_read_staging_tables(spark, folder), domains)


def dq_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged measures that are missing, malformed, too large or out of range."""
    return values.count_measure_violations(_read_staging_tables(spark, folder))


def dq_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged values and extract keys that are too long for their vault column."""
    return values.count_length_violations(
        read_extract(spark, folder), read_feed(spark, folder)
    )


def dq_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """List hash keys shared by multiple feed IDs, whether spelling variants or true collisions."""
    return conflicts.find_hash_collisions(read_feed(spark, folder))


def extract_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List hash keys with conflicting extract rows that a load would have to resolve."""
    return conflicts.find_key_conflicts(read_extract(spark, folder))


def extract_fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find hash diff collisions that hide measure changes in the extract."""
    return conflicts.find_fingerprint_collisions(read_extract(spark, folder))


def feed_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List customers, products and orders with conflicting attributes on the same load date."""
    return conflicts.find_attribute_conflicts(read_feed(spark, folder))


def feed_vault_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each delivery's order lines that are new, unchanged or changed against the vault."""
    vault = Vault.from_folder(spark, folder)
    return conflicts.reconcile_deliveries(read_feed(spark, folder), vault)


def dq_primary_keys(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Check the ten primary keys and save duplicate keys for review."""
    return constraints.primary_keys(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target)
    )


def dq_foreign_keys(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Check the nine foreign keys and save orphan rows for review."""
    return constraints.foreign_keys(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target)
    )


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every required vault column."""
    return constraints.required_columns(Vault.from_folder(spark, folder))


def dq_hub_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find business keys that map to more than one hash key in a hub."""
    return constraints.hub_business_keys(Vault.from_folder(spark, folder))


def dq_link_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate relationships in the link tables."""
    return constraints.check_link_uniqueness(Vault.from_folder(spark, folder))


def dq_one_current(spark: SparkSession, folder: str) -> DataFrame:
    """Find satellite keys that do not have exactly one open version."""
    return constraints.one_current_version(Vault.from_folder(spark, folder))


def dq_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find validity periods that are empty, overlap or leave a gap."""
    return constraints.validity_periods(Vault.from_folder(spark, folder))


def dq_hash_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored hash keys and hash diffs that do not match their recomputed values."""
    return constraints.stored_hashes(Vault.from_folder(spark, folder))


def dq_view_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report order lines that the order-details view drops or duplicates."""
    return constraints.check_view_cardinality(Vault.from_folder(spark, folder))


def dq_vault_audit(
    spark: SparkSession, folder: str, target: str = "", strict: bool = False
) -> DataFrame:
    """Run all audits on the stored vault and count the findings; if strict, fail on violations."""
    return audit.audit_vault(
        Vault.from_folder(spark, folder), Warehouse.at(spark, target), strict
    )


def vault_key_repair(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Write the vault with hash keys recomputed, duplicates removed and orphans quarantined.

    If the target already contains a vault, it is repaired in place. The data folder only provides
    the initial state.
    """
    warehouse = Warehouse.at(spark, target)
    return repair_keys(
        Vault.from_folder(spark, folder).continued_in(warehouse), warehouse
    )


def _read_staging_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        EXTRACT_TABLE: read_extract(spark, folder),
        FEED_TABLE: read_feed(spark, folder),
    }
