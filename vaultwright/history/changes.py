"""Version history, change log and audit trail queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import (
    truncate_to_month,
    concat_matching_names,
    timestamp_ntz_literal,
)
from vaultwright.functions.hashing import normalize_text
from vaultwright.functions.numbers import sum_money
from vaultwright.functions.periods import END_OF_TIME, is_open
from vaultwright.operators.frames import union_all
from vaultwright.operators.timeline import (
    Timeline,
    previous,
    running_count,
    running_min,
)
from vaultwright.plans.retail import (
    HUB_PRODUCT,
    HUBS,
    LINKS,
    SAT_ORDER_PRODUCT,
    SAT_PRODUCT,
    SATELLITES,
)
from vaultwright.vault import Vault


def product_history(vault: Vault, product_id: str) -> DataFrame:
    """Return all versions of one product with their stored validity periods, oldest first."""
    vault = vault.with_business_key(HUB_PRODUCT, product_id)
    vault = vault.following(HUB_PRODUCT, HUB_PRODUCT.key, SAT_PRODUCT)
    periods = _with_product_id(vault, vault.rows(SAT_PRODUCT)).select(
        "product_id",
        *SAT_PRODUCT.attribute_names,
        F.col("load_date").alias("valid_from"),
        F.coalesce("load_end_date", timestamp_ntz_literal(END_OF_TIME)).alias(
            "valid_to"
        ),
    )
    return periods.orderBy("valid_from")


def product_change_log(vault: Vault) -> DataFrame:
    """Number each product version and list the attributes changed since the previous version."""
    key = SAT_PRODUCT.key
    attributes = SAT_PRODUCT.attribute_names
    versions = vault.timeline(SAT_PRODUCT).add(
        vault.rows(SAT_PRODUCT),
        number=running_count(),
        before=previous(F.struct(*attributes)),
    )
    changed_attributes = concat_matching_names(
        {
            name: ~F.equal_null(normalize_text(name), normalize_text(f"before.{name}"))
            for name in attributes
        }
    )
    return _with_product_id(vault, versions).select(
        key,
        "product_id",
        *attributes,
        "load_date",
        "load_end_date",
        F.col("number").cast("int").alias("version_no"),
        F.when(F.isnotnull("before"), changed_attributes).alias("changed"),
    )


def restatements(vault: Vault) -> DataFrame:
    """Aggregate corrections to loaded measures by first load month and restatement month."""
    satellite = SAT_ORDER_PRODUCT
    measures = F.struct(*satellite.attribute_names)
    versions = vault.timeline(satellite).add(
        vault.rows(satellite),
        before=previous(measures),
        first_load=running_min("load_date"),
    )
    zero = F.lit(0).cast("bigint")

    def compute_delta(measure: str) -> Column:
        return F.coalesce(measure, zero) - F.coalesce(f"before.{measure}", zero)

    first_month = truncate_to_month("first_load").alias("first_month")
    return (
        versions.filter(F.isnotnull("before") & ~F.equal_null("before", measures))
        .groupBy(first_month, truncate_to_month("load_date").alias("restated_month"))
        .agg(
            F.count("*").alias("restatements"),
            F.count_distinct(satellite.key).alias("positions"),
            sum_money(compute_delta("sales")).alias("sales_change"),
            sum_money(compute_delta("profit")).alias("profit_change"),
            F.sum(compute_delta("quantity")).alias("quantity_change"),
        )
    )


def lineage(vault: Vault) -> DataFrame:
    """Count loaded rows, new keys and open rows by table, record source and load date."""
    keys = vault.stacked(HUBS + LINKS, "record_source", "load_date").distinct()
    satellite_rows = vault.stacked(
        SATELLITES, "record_source", "load_date", "load_end_date"
    )
    timeline = Timeline.of(satellite_rows, ["hash_key", "table_name"])
    versions = timeline.add(
        timeline.distinct(satellite_rows), earlier_load=previous("load_date")
    )
    return (
        union_all([keys, versions.withColumn("open", is_open().cast("int"))])
        .groupBy("table_name", "record_source", "load_date")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(F.isnull("earlier_load")).alias("new_keys"),
            F.sum("open").alias("still_open"),
        )
    )


def _with_product_id(vault: Vault, versions: DataFrame) -> DataFrame:
    products = vault.rows(HUB_PRODUCT).select(HUB_PRODUCT.key, "product_id")
    return vault.join(SAT_PRODUCT, versions, products, HUB_PRODUCT.key)
