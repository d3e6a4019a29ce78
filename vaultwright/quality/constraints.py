"""Audit a stored vault for constraints that a database would enforce but file storage does not.

Rules are derived from the declared model. Each audit checks all its tables in one query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultwright.functions.columns import ColumnOrName, stack
from vaultwright.functions.hashing import hash_key, normalize_text
from vaultwright.functions.periods import is_open
from vaultwright.history.maintenance import HISTORY_KEY, periods
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import skew_aware_semi_join
from vaultwright.operators.timeline import Timeline
from vaultwright.plans.model import RECORD_SOURCE, Satellite, Table
from vaultwright.plans.retail import (
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    HUBS,
    LINK_ORDER_CUSTOMER,
    LINK_ORDER_PRODUCT,
    LINKS,
    SAT_ORDER,
    SAT_ORDER_PRODUCT,
    SAT_PRODUCT,
    SATELLITES,
    TABLES,
)
from vaultwright.session import materialize
from vaultwright.sources.staging import MEASURE_RANGES
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

FOREIGN_KEYS = tuple((child, parent) for child in TABLES for parent in child.parents)
FOREIGN_KEY_RULE = ("child_table", "column_name", "parent_table")


def primary_keys(vault: Vault, target: Warehouse) -> DataFrame:
    """Count duplicate primary keys per table and write them to `duplicate_keys` for review."""
    keys = union_all(
        [vault.stacked(HUBS + LINKS), vault.stacked(SATELLITES, "load_date")]
    )
    duplicates = (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    row_counts = [
        vault.stored(table)
        .agg(F.lit(table.name), F.count("*"))
        .toDF("table_name", "rows")
        for table in TABLES
    ]
    return (
        union_all([*row_counts, target.replace("duplicate_keys", duplicates)])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("checked"),
            F.count("copies").alias("duplicate_keys"),
            F.zeroifnull(F.sum(F.col("copies") - 1)).alias("surplus_rows"),
        )
    )


def foreign_keys(vault: Vault, target: Warehouse) -> DataFrame:
    """Count orphan rows per foreign key and write them to `orphan_rows` for review.

    Missing keys are detected using only the key columns. Full rows are read only for violated
    constraints, and only the orphan rows are grouped to count duplicates.
    """
    missing = materialize(_find_missing_parents(vault), "missing-parents")
    [violation_mask] = missing.select(F.zeroifnull(F.bit_or("rules"))).first()
    row_counts, orphans = [], []
    for bit, (child, parent) in enumerate(FOREIGN_KEYS):
        rule_cols = [F.lit(child.name), F.lit(parent.key), F.lit(parent.name)]
        child_df = vault.stored(child)
        if violation_mask >> bit & 1:
            orphan_keys = missing.filter(F.getbit("rules", F.lit(bit)) == 1).toDF(
                parent.key, "rules"
            )
            orphan_df = skew_aware_semi_join(child_df, orphan_keys, parent.key)
        else:
            orphan_df = child_df.filter("false")
        violations = orphan_df.select(
            *rule_cols, parent.key, F.to_json(F.struct(*child.columns))
        )
        orphans.append(violations.toDF(*FOREIGN_KEY_RULE, "missing_key", "orphan_row"))
        row_counts.append(
            child_df.agg(*rule_cols, F.count("*")).toDF(*FOREIGN_KEY_RULE, "rows")
        )
    orphan_counts = (
        union_all(orphans)
        .groupBy(*orphans[0].columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        union_all([*row_counts, target.replace("orphan_rows", orphan_counts)])
        .groupBy(*FOREIGN_KEY_RULE)
        .agg(
            F.sum("rows").alias("checked"),
            F.zeroifnull(F.sum("copies")).alias("orphan_rows"),
            F.count_distinct("missing_key").alias("orphan_keys"),
        )
    )


def required_columns(vault: Vault) -> DataFrame:
    """Count nulls in each non-nullable column (all except satellite attributes and end dates)."""

    def count_nulls(table: Table) -> Column:
        return stack(
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(field.name),
                "checked": F.count("*"),
                "null_rows": F.count_if(F.isnull(field.name)),
            }
            for field in table.schema
            if not field.nullable
        )

    return union_all(vault.stored(table).agg(count_nulls(table)) for table in TABLES)


def hub_business_keys(vault: Vault) -> DataFrame:
    """Find business keys that map to more than one hash key in a hub."""
    keys = union_all(
        vault.stored(hub)
        .select(F.lit(hub.name), normalize_text(hub.business_key.name), hub.key)
        .toDF("table_name", "business_key", "hash_key")
        for hub in HUBS
    )
    return (
        keys.filter(F.isnotnull("business_key"))
        .distinct()
        .groupBy("table_name", "business_key")
        .agg(
            F.count("*").alias("hash_keys"),
            F.min("hash_key").alias("least_hash"),
            F.max("hash_key").alias("greatest_hash"),
        )
        .filter("hash_keys > 1")
    )


def check_link_uniqueness(vault: Vault) -> DataFrame:
    """Find duplicate order-customer pairs, duplicate row IDs and orders with multiple customers."""

    def build_rule(name: str, key: ColumnOrName, value: str) -> dict[str, ColumnOrName]:
        return {
            "rule": F.lit(name),
            "subject": key,
            "value": value,
            "loaded": "load_date",
        }

    pair_key = F.concat_ws("|", HUB_ORDER.key, HUB_CUSTOMER.key)
    link_rules = {
        LINK_ORDER_CUSTOMER: [
            build_rule("pair_twice", pair_key, LINK_ORDER_CUSTOMER.key),
            build_rule("order_with_several_customers", HUB_ORDER.key, HUB_CUSTOMER.key),
        ],
        LINK_ORDER_PRODUCT: [
            build_rule(
                "row_id_twice", F.col("row_id").cast("string"), LINK_ORDER_PRODUCT.key
            ),
        ],
    }
    return (
        union_all(
            vault.stored(link).select(stack(rules))
            for link, rules in link_rules.items()
        )
        .filter(F.isnotnull("subject"))
        .groupBy("rule", "subject")
        .agg(
            F.count_distinct("value").alias("found"),
            F.min("loaded").alias("first_load"),
            F.max("loaded").alias("last_load"),
        )
        .filter("found > 1")
    )


def one_current_version(vault: Vault) -> DataFrame:
    """Find satellite keys with no open version, or with several (which duplicates view rows)."""
    problem = F.when(F.col("open_versions") == 0, "none_open").otherwise("several_open")
    versions = vault.stacked(SATELLITES, "load_date", "load_end_date")
    return (
        Timeline.of(versions, HISTORY_KEY)
        .distinct(versions)
        .groupBy("table_name", "hash_key")
        .agg(
            F.count_if(is_open()).alias("open_versions"),
            F.count("*").alias("versions"),
            F.max("load_date").alias("last_load"),
        )
        .filter("open_versions != 1")
        .withColumn("problem", problem)
        .select(
            "table_name",
            "hash_key",
            "problem",
            "open_versions",
            "versions",
            "last_load",
        )
    )


def validity_periods(vault: Vault) -> DataFrame:
    """Find validity periods that are empty, overlap the next period or leave a gap before it."""
    end = F.col("load_end_date")
    next_start = F.col("next_load_date")
    problem = (
        F.when(end <= F.col("load_date"), "empty")
        .when(next_start.isNotNull() & (is_open() | (end > next_start)), "overlap")
        .when(end < next_start, "gap")
    )
    return periods(vault).withColumn("problem", problem).filter(F.isnotnull("problem"))


def stored_hashes(vault: Vault) -> DataFrame:
    """Find rows whose stored hash key or hash diff does not match the recomputed hash.

    Satellites with non-string attributes are skipped because the original hash input is not stored.
    """

    def recompute_hashes(table: Table) -> DataFrame:
        if isinstance(table, Satellite):
            hash_col = "hash_diff"
            inputs = table.attribute_names
        else:
            hash_col = table.key
            inputs = [*(hub.key for hub in table.parents), *table.attribute_names]
        return (
            vault.stored(table)
            .select(
                F.lit(table.name), table.key, "load_date", hash_col, hash_key(*inputs)
            )
            .toDF("table_name", "hash_key", "load_date", "stored_hash", "expected_hash")
        )

    string_satellites = [
        satellite
        for satellite in SATELLITES
        if all(attribute.type == StringType() for attribute in satellite.attributes)
    ]
    hashes = union_all(
        recompute_hashes(table) for table in (*HUBS, *LINKS, *string_satellites)
    )
    return hashes.filter(~F.equal_null("stored_hash", "expected_hash")).distinct()


def value_limits(vault: Vault) -> DataFrame:
    """Count stored values that exceed their column's maximum length or are out of range."""

    def count_violations(table: Table) -> Column:
        conditions = {
            attr.name: F.length(attr.name) > attr.max_length
            for attr in (*table.attributes, RECORD_SOURCE)
            if attr.max_length
        }
        for name in MEASURE_RANGES.keys() & table.attribute_names:
            conditions[name] = ~F.col(name).between(*MEASURE_RANGES[name])
        return stack(
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(name),
                "beyond_limit": F.count_if(condition),
            }
            for name, condition in conditions.items()
        )

    return union_all(
        vault.stored(table).agg(count_violations(table)) for table in TABLES
    )


def check_view_cardinality(vault: Vault) -> DataFrame:
    """Find order lines that the order-details view drops or duplicates, with join match counts."""
    link = LINK_ORDER_PRODUCT
    joined_tables = {
        "order_hubs": HUB_ORDER,
        "product_hubs": HUB_PRODUCT,
        "order_versions": SAT_ORDER,
        "product_versions": SAT_PRODUCT,
        "measure_versions": SAT_ORDER_PRODUCT,
    }
    order_lines = vault.rows(link)
    for key in (link.key, HUB_ORDER.key, HUB_PRODUCT.key):
        tables = {
            name: table for name, table in joined_tables.items() if table.key == key
        }
        order_lines = vault.join(
            link, order_lines, _count_open_rows(vault, key, tables), key, "left"
        )
    return (
        order_lines.select(link.key, "row_id", *joined_tables)
        .fillna(0, subset=list(joined_tables))
        .withColumn("view_rows", F.expr(" * ".join(joined_tables)))
        .filter("view_rows != 1")
    )


def _find_missing_parents(vault: Vault) -> DataFrame:
    """Return each missing parent's `hash_key` with a `rules` bitmask of violated foreign keys."""
    parents = vault.stacked(dict.fromkeys(parent for _, parent in FOREIGN_KEYS))
    references = [
        vault.stored(child)
        .select(F.lit(parent.name), parent.key, F.lit(1 << bit))
        .toDF(*parents.columns, "rule")
        for bit, (child, parent) in enumerate(FOREIGN_KEYS)
    ]
    return (
        union_all([*references, parents.withColumn("is_parent", F.lit(True))])
        .groupBy(*parents.columns)
        .agg(F.count("is_parent").alias("parent_rows"), F.bit_or("rule").alias("rules"))
        .filter("parent_rows = 0")
        .select("hash_key", "rules")
    )


def _count_open_rows(vault: Vault, key: str, tables: dict[str, Table]) -> DataFrame:
    """Count distinct hub rows or open satellite versions per key in each of the given tables."""

    def select_open_rows(name: str, table: Table) -> DataFrame:
        df = vault.stored(table)
        df = df.filter(is_open()) if isinstance(table, Satellite) else df
        return df.select(key, F.col("load_date").alias(name))

    open_rows = union_all(
        select_open_rows(name, table) for name, table in tables.items()
    )
    return (
        open_rows.distinct()
        .groupBy(key)
        .agg(*[F.count(name).alias(name) for name in tables])
    )
