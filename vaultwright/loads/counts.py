"""Load metrics, computed from the tables as written."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.periods import is_open
from vaultwright.operators.frames import union_all
from vaultwright.plans.model import Satellite, Table
from vaultwright.vault import Vault


def count_rows(vault: Vault, tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count and, for satellites, the open row count."""
    return union_all(
        vault.stored(table).agg(
            _table_name_column(table),
            F.count("*").alias("row_count"),
            _open_row_count(table),
        )
        for table in tables
    )


def count_actions(merge_results: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the inserted and closed rows for each table written by `merge_into`."""
    action = F.col("action")
    inserted = F.count_if(action == "insert").alias("inserted_rows")
    closed = F.count_if(action == "close").alias("closed_rows")
    return union_all(
        df.agg(_table_name_column(table), inserted, closed)
        for table, df in merge_results.items()
    )


def describe_tables(vault: Vault, tables: Iterable[Table]) -> DataFrame:
    """Return each table's row, distinct key and open row counts, and first and last load date."""
    return union_all(
        vault.stored(table).agg(
            _table_name_column(table),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("key_count"),
            _open_row_count(table),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
        for table in tables
    )


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _open_row_count(table: Table) -> Column:
    count = (
        F.count_if(is_open())
        if isinstance(table, Satellite)
        else F.lit(None).cast("bigint")
    )
    return count.alias("open_rows")
