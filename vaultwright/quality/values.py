"""Value-level checks on staged data: domains, measures and lengths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of, concat_matching_names, stack
from vaultwright.functions.hashing import normalize_text
from vaultwright.functions.numbers import is_well_formed
from vaultwright.loads.extract import BUSINESS_KEYS, business_keys
from vaultwright.operators.frames import union_all
from vaultwright.plans.model import RECORD_SOURCE
from vaultwright.plans.retail import HUBS, TABLES
from vaultwright.sources.staging import (
    EXTRACT_TABLE,
    FEED_TABLE,
    MEASURE_RANGES,
    MEASURE_TYPES,
    has_missing_business_key,
    measure,
)
from vaultwright.sources.warehouse import Warehouse

Domains = Mapping[str, Sequence[str]]

QUARANTINE_TABLE = "faulty_order_feed"

# The documented allowed values for each categorical column.
DOMAINS = {
    "ship_mode": ("Standard Class", "Second Class", "First Class", "Same Day"),
    "segment": ("Consumer", "Corporate", "Home Office"),
    "region": ("West", "East", "Central", "South"),
    "category": ("Furniture", "Office Supplies", "Technology"),
}


def validate_feed(
    feed: DataFrame, target: Warehouse, domains: Domains = DOMAINS
) -> DataFrame:
    """Deduplicate the feed, write valid and invalid rows separately, and return the invalid rows.

    Valid rows replace the target's order feed, so loads can use the target as their data folder.
    Invalid rows are quarantined unchanged, with an added `faults` column listing the failed checks.
    """
    valid, invalid = split_valid_invalid(feed, build_value_checks(domains))
    return target.replace_together({FEED_TABLE: valid, QUARANTINE_TABLE: invalid})[
        QUARANTINE_TABLE
    ]


def build_value_checks(domains: Domains = DOMAINS) -> dict[str, Column]:
    """Build each feed check's failure condition. Domain checks ignore case and outer spaces."""
    return {
        "bad_measure": any_of(map(_is_unparseable, MEASURE_TYPES)),
        "discount_range": _is_out_of_range("discount"),
        "missing_key": has_missing_business_key(),
        "unknown_value": any_of(
            ~F.col(name).isin(*values) & F.isnull(_canonical_domain_value(values, name))
            for name, values in domains.items()
        ),
    }


def has_long_key() -> Column:
    """Return whether any business key in a feed row exceeds its hub's maximum length."""
    return any_of(
        F.length(hub.business_key.name) > hub.business_key.max_length for hub in HUBS
    )


def split_valid_invalid(
    feed: DataFrame, checks: Mapping[str, Column], keep_clean_copies: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into valid rows and invalid rows with their sorted `faults`.

    `keep_clean_copies` skips deduplicating the valid rows, which avoids a shuffle when they are
    deduplicated downstream anyway.
    """
    deduplicated = feed.distinct()
    is_invalid = F.coalesce(any_of(checks.values()), F.lit(False))
    failed_checks = concat_matching_names(dict(sorted(checks.items())))
    valid = (feed if keep_clean_copies else deduplicated).filter(~is_invalid)
    return valid, deduplicated.filter(is_invalid).withColumn("faults", failed_checks)


def find_domain_violations(
    tables: Mapping[str, DataFrame], domains: Domains = DOMAINS
) -> DataFrame:
    """Find values with no exact match in their domain and suggest a correction where possible."""
    invalid_values = stack(
        {
            "column_name": F.lit(name),
            "value": F.when(~F.col(name).isin(*values), F.col(name)),
        }
        for name, values in domains.items()
    )
    suggestions = [
        F.when(F.col("column_name") == name, _canonical_domain_value(values, "value"))
        for name, values in domains.items()
    ]
    dfs = [
        df.select(F.lit(name).alias("table_name"), invalid_values)
        for name, df in tables.items()
    ]
    return (
        union_all(dfs)
        .filter(F.isnotnull("value"))
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("suggestion", F.coalesce(*suggestions))
    )


def count_measure_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, malformed, overflowing and out-of-range values per table and measure."""

    def build_metrics(name: str) -> dict[str, Column]:
        well_formed = is_well_formed(name, MEASURE_TYPES[name])
        return {
            "measure": F.lit(name),
            "checked": F.count("*"),
            "missing": F.count_if(F.isnull(name)),
            "malformed": F.count_if(~well_formed),
            "overflow": F.count_if(well_formed & _is_unparseable(name)),
            "out_of_range": F.count_if(_is_out_of_range(name)),
        }

    metrics = stack(build_metrics(name) for name in MEASURE_TYPES)
    return union_all(
        df.agg(F.lit(name).alias("table_name"), metrics) for name, df in tables.items()
    )


def count_length_violations(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Count values that are too long for their vault column, per feed column and extract key."""

    def build_metrics(table_name: str, limits: Mapping[str, int]) -> Column:
        return stack(
            {
                "table_name": F.lit(table_name),
                "column_name": F.lit(name),
                "max_length": F.lit(limit),
                "checked": F.count(name),
                "too_long": F.count_if(F.length(name) > limit),
                "longest": F.max(F.length(name)),
            }
            for name, limit in limits.items()
        )

    attributes = [
        *(attr for table in TABLES for attr in table.attributes),
        RECORD_SOURCE,
    ]
    feed_limits = {attr.name: attr.max_length for attr in attributes if attr.max_length}
    key_limits = {
        name: hub.business_key.max_length for name, hub in BUSINESS_KEYS.items()
    }
    feed_metrics = feed.agg(build_metrics(FEED_TABLE, feed_limits))
    return feed_metrics.union(
        business_keys(extract).agg(build_metrics(EXTRACT_TABLE, key_limits))
    )


def _is_unparseable(name: str) -> Column:
    return F.isnotnull(name) & F.isnull(measure(name))


def _is_out_of_range(name: str) -> Column:
    return (
        ~measure(name).between(*MEASURE_RANGES[name])
        if name in MEASURE_RANGES
        else F.lit(False)
    )


def _canonical_domain_value(domain: Sequence[str], column: str) -> Column:
    """Return the domain value matching `column`, ignoring case and outer spaces, or null."""
    normalized_domain = F.array(*[normalize_text(F.lit(value)) for value in domain])
    position = F.array_position(normalized_domain, normalize_text(column)).cast("int")
    return F.get(F.lit(list(domain)).cast("array<string>"), position - 1)
