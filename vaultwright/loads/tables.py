"""Transform source rows into rows for a single vault table. This module performs no writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.numbers import try_convert
from vaultwright.operators.frames import first_per_key, union_all
from vaultwright.operators.joins import anti_join
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import (
    LOAD_DATE,
    RECORD_SOURCE,
    Hub,
    Link,
    Satellite,
    Table,
)


def select_source_values(
    source_df: DataFrame, plan: LoadPlan, table: Table
) -> DataFrame:
    """Select a table's inputs under their vault names, dropping rows with a null key or load date."""
    required = [*table.ids, LOAD_DATE]
    attributes = [*required, *table.attributes, RECORD_SOURCE]
    columns = {attr.name: plan.source(attr) for attr in attributes}
    if isinstance(table, Satellite):
        columns["fingerprint_input"] = plan.fingerprint_input(table)
        columns["precedence"] = plan.precedence(table)
    values_df = source_df.select(*columns.values()).toDF(*columns)
    return values_df.dropna(subset=[attr.name for attr in required])


def with_hashes(values_df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Turn `select_source_values` output into candidate rows by adding hashes and casting values."""
    derived_columns = {table.key: table.key_from_ids()}
    if isinstance(table, Satellite):
        derived_columns["hash_diff"] = F.md5("fingerprint_input")
        columns = [
            *(name for name in table.columns if name != "load_end_date"),
            "precedence",
        ]
    else:
        derived_columns.update({hub.key: hub.key_from_ids() for hub in table.parents})
        columns = table.columns
    for attr in (*table.attributes, RECORD_SOURCE):
        source_type = values_df.schema[attr.name].dataType
        if source_type != attr.type:
            derived_columns[attr.name] = try_convert(
                F.col(attr.name), source_type, attr.type
            )
    return values_df.withColumns(derived_columns).select(*columns, *extra_columns)


def candidates(source_df: DataFrame, plan: LoadPlan, table: Table) -> DataFrame:
    """Build candidate rows from all source rows that have the table's key.

    Satellite candidates are observations in the format `merge_versions` expects. Hub business keys
    repeat often, so they are reduced to the earliest occurrence per record source before hashing.
    """
    values_df = select_source_values(source_df, plan, table)
    if isinstance(table, Hub):
        group_columns = [name for name in values_df.columns if name != "load_date"]
        values_df = values_df.groupBy(*group_columns).agg(
            F.min("load_date").alias("load_date")
        )
    return with_hashes(values_df, table)


def candidate_columns(
    source_df: DataFrame, plan: LoadPlan, table: Table
) -> dict[str, Column]:
    """Return the `candidates` columns as expressions over source rows that have the table's key."""
    columns = {
        vault_table.key: plan.key(vault_table)
        for vault_table in (table, *table.parents)
    }
    attributes = [*table.attributes, LOAD_DATE, RECORD_SOURCE]
    for attr, source_field in zip(
        attributes, source_df.select(*map(plan.source, attributes)).schema
    ):
        columns[attr.name] = plan.source(attr)
        if source_field.dataType != attr.type:
            columns[attr.name] = try_convert(
                columns[attr.name], source_field.dataType, attr.type
            )
    if isinstance(table, Satellite):
        columns["hash_diff"] = F.md5(plan.fingerprint_input(table))
        columns["precedence"] = plan.precedence(table)
    return {
        name: columns[name]
        for name in [*table.columns, "precedence"]
        if name in columns
    }


def get_earliest_candidates(sightings: DataFrame, table: Hub | Link) -> DataFrame:
    """Return the earliest candidate per key, breaking ties by record source, then raw business key."""
    return first_per_key(sightings, [table.key], ["load_date", "record_source"])


def new_keys(stored: DataFrame, sightings: DataFrame, table: Hub | Link) -> DataFrame:
    """Return the earliest candidate for each key not in `stored`, with `action` set to 'insert'."""
    new_df = anti_join(get_earliest_candidates(sightings, table), stored, [table.key])
    return new_df.withColumn("action", F.lit("insert"))


def merged_keys(
    stored: DataFrame, sightings: DataFrame, table: Hub | Link
) -> DataFrame:
    """Return the `new_keys` rows plus the deduplicated stored rows, whose `action` is 'keep'."""
    combined_df = union_all([stored, sightings.withColumn("action", F.lit("insert"))])
    return deduplicate_by_key(combined_df, table)


def deduplicate_by_key(df: DataFrame, table: Hub | Link) -> DataFrame:
    """Keep one row per key: the stored row (null `action`) if any, else the earliest candidate."""
    deduped_df = first_per_key(
        df, [table.key], ["action", "load_date", "record_source"]
    )
    return deduped_df.fillna({"action": "keep"})
