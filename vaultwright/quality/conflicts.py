"""Pre-load checks that compare staged rows with each other and with the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of, stack
from vaultwright.functions.hashing import hash_key, normalize_text
from vaultwright.operators.frames import latest_per_key
from vaultwright.operators.joins import history_join
from vaultwright.plans.retail import (
    EXTRACT_PLAN,
    FEED_PLAN,
    HUB_CUSTOMER,
    HUBS,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER_LOCATION,
    SAT_ORDER_PRODUCT,
    SATELLITES,
)
from vaultwright.sources.staging import MEASURE_TYPES
from vaultwright.vault import Vault


def find_key_conflicts(extract: DataFrame) -> DataFrame:
    """Find extract hash keys with multiple business key spellings or customer regions."""
    keys = {hub: EXTRACT_PLAN.source(hub.business_key) for hub in HUBS}
    rules = [(hub, key, key) for hub, key in keys.items()]
    rules.append((SAT_CUSTOMER_LOCATION, keys[HUB_CUSTOMER], "region"))
    key_variants = stack(
        {"table_name": F.lit(table.name), "key": key, "variant": variant}
        for table, key, variant in rules
    )
    return (
        extract.select(key_variants)
        .filter(F.isnotnull("key"))
        .groupBy("table_name", "key", "variant")
        .count()
        .groupBy("table_name", hash_key("key").alias("hash_key"))
        .agg(
            F.count_distinct(F.struct("variant")).alias("variants"),
            F.sum("count").alias("staged_rows"),
        )
        .filter("variants > 1")
    )


def find_fingerprint_collisions(extract: DataFrame) -> DataFrame:
    """Find extract hash diffs shared by more than one distinct set of measures."""
    undelimited_input = EXTRACT_PLAN.fingerprint_input(SAT_ORDER_PRODUCT)
    delimited_input = FEED_PLAN.fingerprint_input(SAT_ORDER_PRODUCT)
    return (
        extract.groupBy(undelimited_input.alias("text"))
        .agg(
            F.count_distinct(delimited_input).alias("variants"),
            F.count("*").alias("staged_rows"),
            F.count_if(any_of(map(F.isnull, MEASURE_TYPES))).alias("rows_with_null"),
        )
        .filter("variants > 1")
        .select(
            F.md5("text").alias("hash_diff"),
            "variants",
            "staged_rows",
            "rows_with_null",
        )
    )


def find_hash_collisions(feed: DataFrame) -> DataFrame:
    """Find hash keys shared by multiple IDs; `distinct_keys` > 1 indicates a true collision.

    Only normalized IDs are collected per hash key, so spelling variants do not grow the set.
    """
    ids = stack({"hub": F.lit(hub.name), "id": hub.business_key.name} for hub in HUBS)
    return (
        feed.select(ids)
        .distinct()
        .groupBy("hub", hash_key("id").alias("hash_key"))
        .agg(
            F.count("*").alias("spellings"),
            F.size(F.collect_set(F.struct(normalize_text("id"))))
            .cast("bigint")
            .alias("distinct_keys"),
            F.min("id").alias("least_spelling"),
            F.max("id").alias("greatest_spelling"),
        )
        .filter("spellings > 1")
    )


def find_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Find keys with conflicting attributes on one load date, and the row a load would keep."""
    key_variants = stack(
        {
            "table_name": F.lit(satellite.name),
            "key": normalize_text(satellite.parent.business_key.name),
            "variant": FEED_PLAN.fingerprint_input(satellite),
        }
        for satellite in SATELLITES
        if satellite.parent in HUBS
    )
    group_cols = ["table_name", "key", "load_date"]
    grouping_sets = [[*group_cols, "variant"], [*group_cols, "record_source"]]
    counts = (
        feed.drop("order_date", "ship_date", "arrived_at", *MEASURE_TYPES)
        .distinct()
        .select("row_id", "load_date", "record_source", key_variants)
        .filter(F.isnotnull("key"))
        .groupingSets(grouping_sets, *group_cols, "variant", "record_source")
        .agg(F.count("*").alias("rows"), F.max("row_id").alias("last_row_id"))
    )
    is_variant = F.isnotnull("variant")
    staged_rows = F.sum(F.when(is_variant, F.col("rows")))
    winning_variant_rows = F.max_by("rows", F.when(is_variant, F.col("last_row_id")))
    key_stats = counts.groupBy(*group_cols).agg(
        F.count("variant").alias("variants"),
        staged_rows.alias("staged_rows"),
        F.count("record_source").alias("sources"),
        F.max("last_row_id").alias("winning_row_id"),
        (staged_rows - winning_variant_rows).alias("overruled_rows"),
    )
    conflicts = key_stats.filter("variants > 1")
    return conflicts.withColumn("key", F.md5("key")).withColumnRenamed(
        "key", "hash_key"
    )


def reconcile_deliveries(feed: DataFrame, vault: Vault) -> DataFrame:
    """Compare each delivery's order lines with the vault and count them by status."""
    link = LINK_ORDER_PRODUCT
    satellite = SAT_ORDER_PRODUCT
    delivery_cols = ("record_source", "load_date")
    hash_diffs = latest_per_key(vault.stored(satellite), link.key).select(
        link.key, "hash_diff"
    )
    links = vault.rows(link).select(link.key, F.lit(True).alias("is_linked"))
    df = feed.select(
        *delivery_cols, "row_id", "order_id", "product_id", *MEASURE_TYPES
    ).distinct()
    joined = history_join(
        df.withColumn(link.key, link.key_from_ids()),
        links.join(hash_diffs, link.key, "left"),
        link.key,
        "left",
        profile=feed.withColumn(link.key, link.key_from_ids()),
    )
    # Order matters: each row gets the first status whose condition matches.
    statuses = {
        "unkeyed": F.isnull("order_id") | F.isnull("product_id"),
        "absent": F.isnull("is_linked"),
        "undescribed": F.isnull("hash_diff"),
        "unchanged": F.col("hash_diff")
        == F.md5(FEED_PLAN.fingerprint_input(satellite)),
        "changed": F.lit(True),
    }
    status = F.coalesce(
        *[F.when(condition, name) for name, condition in statuses.items()]
    )
    counts = [F.count_if(F.col("class") == name).alias(name) for name in statuses]
    return (
        joined.withColumn("class", status)
        .groupBy(*delivery_cols)
        .agg(F.count("*").alias("staged_rows"), *counts)
    )
