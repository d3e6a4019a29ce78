"""Reject tables for source rows with missing keys or unparseable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultwright.functions.columns import any_of, concat_matching_names
from vaultwright.functions.numbers import try_convert
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import LOAD_DATE


def build_reject_tables(source_df: DataFrame, plan: LoadPlan) -> dict[str, DataFrame]:
    """Return the source rows for each reject table, with failed columns in `faulty_columns`.

    A row with a missing key is quarantined. It is skipped by the tables that require that key but
    still loaded into the others. An unparseable value is loaded as null, and its row is logged.
    """
    return {
        name: source_df.filter(any_of(checks.values())).withColumn(
            "faulty_columns", concat_matching_names(checks)
        )
        for name, checks in _checks_by_reject_table(source_df, plan).items()
    }


def find_invalid_rows(source_df: DataFrame, plan: LoadPlan) -> DataFrame:
    """Return the source rows that belong in at least one reject table."""
    check_groups = _checks_by_reject_table(source_df, plan).values()
    return source_df.filter(
        any_of(check for checks in check_groups for check in checks.values())
    )


def _checks_by_reject_table(
    source_df: DataFrame, plan: LoadPlan
) -> dict[str, dict[str, Column]]:
    checks_by_table = {
        plan.quarantine_table: _missing_id_checks(plan),
        plan.unreadable_table: _unparseable_value_checks(source_df, plan),
    }
    return {
        name: dict(sorted(checks.items()))
        for name, checks in checks_by_table.items()
        if checks
    }


def _missing_id_checks(plan: LoadPlan) -> dict[str, Column]:
    required_attributes = {
        LOAD_DATE,
        *(attr for table in plan.tables for attr in table.ids),
    }
    return {attr.name: F.isnull(plan.source(attr)) for attr in required_attributes}


def _unparseable_value_checks(
    source_df: DataFrame, plan: LoadPlan
) -> dict[str, Column]:
    attributes = {attr for table in plan.tables for attr in table.attributes}
    typed_columns = {
        attr: plan.source(attr) for attr in attributes if attr.type != StringType()
    }
    checks = {}
    for (attribute, column), source_field in zip(
        typed_columns.items(), source_df.select(*typed_columns.values()).schema
    ):
        if source_field.dataType != attribute.type:
            converted = try_convert(column, source_field.dataType, attribute.type)
            checks[attribute.name] = F.isnotnull(column) & F.isnull(converted)
    return checks
