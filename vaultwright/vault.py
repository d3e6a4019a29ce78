"""Read access to a Data Vault, independent of where its tables are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.functions.columns import timestamp_ntz_literal
from vaultwright.functions.periods import END_OF_TIME, is_open, is_valid_at
from vaultwright.operators.frames import latest_per_key, union_all
from vaultwright.operators.joins import lookup_join, filter_by_keys
from vaultwright.operators.sizing import is_small
from vaultwright.operators.skew import find_hot_keys
from vaultwright.operators.timeline import Timeline
from vaultwright.plans.model import Hub, Link, Satellite, Table
from vaultwright.session import materialize
from vaultwright.sources.staging import read_table
from vaultwright.sources.warehouse import Warehouse


class Vault:
    """A snapshot of a vault. Each table's files are listed once, on first access.

    The files enforce no constraints. Readers assume only that rows with the same primary key are
    exact duplicates; orphans, multiple open versions and overlapping periods are all expected.
    Tables written by this library contain no duplicates, which saves a shuffle per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        has_copies: bool = True,
    ) -> None:
        self.spark = spark
        self._read = cache(read)
        self._has_copies = has_copies
        self._timelines: dict[Satellite, Timeline] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Vault:
        """Open a vault from a folder with one `<table>.parquet` per table, or a load's target."""
        warehouse = Warehouse(spark, folder)
        return cls(spark, lambda table: read_table(warehouse, table.name, table.schema))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Vault:
        """Open a vault written by this library's load jobs."""
        return cls(
            warehouse.spark,
            lambda table: warehouse.read(table.name, table.schema),
            False,
        )

    @classmethod
    def packed_from(cls, warehouse: Warehouse) -> Vault:
        """Like `from_warehouse`, but pack hashes to half size, for joins that output no hashes."""

        def read(table: Table) -> DataFrame:
            return warehouse.read_packed(table.name, table.schema, table.hashes)

        return cls(warehouse.spark, read, False)

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Vault:
        """Open a vault deployed to a schema in the session catalog."""
        return cls(spark, lambda table: spark.table(f"{schema}.{table.name}"), False)

    def continued_in(self, target: Warehouse) -> Vault:
        """Return this vault overlaid with the tables that earlier jobs wrote to `target`."""
        target_vault = Vault.from_warehouse(target)

        def read(table: Table) -> DataFrame:
            return (target_vault if target.writes(table.name) else self).stored(table)

        return Vault(self.spark, read, self._has_copies)

    def as_of(self, timestamp: datetime) -> Vault:
        """Return this vault as of `timestamp`, dropping later rows and nulling later end dates."""

        def read(table: Table) -> DataFrame:
            df = self.stored(table).filter(
                F.col("load_date") <= timestamp_ntz_literal(timestamp)
            )
            if isinstance(table, Satellite):
                end_date = F.col("load_end_date")
                return df.withColumn(
                    "load_end_date",
                    F.when(end_date <= timestamp_ntz_literal(timestamp), end_date),
                )
            return df

        return Vault(self.spark, read, self._has_copies)

    def stored(self, table: Table) -> DataFrame:
        """Return a table's rows as stored, including duplicates."""
        return self._read(table)

    def rows(self, table: Table) -> DataFrame:
        """Return a table's deduplicated rows."""
        return self._each_once(table, self.stored(table))

    def without_hot_copies(self, table: Table) -> DataFrame:
        """Return a table's rows, deduplicating only if a hot key could overload a task."""
        df = self.stored(table)
        return (
            df.distinct() if self._has_copies and find_hot_keys(df, [table.key]) else df
        )

    def keys(self, table: Hub | Link, *extra_columns: str) -> DataFrame:
        """Return the distinct hash keys, IDs and requested audit columns of a hub or link.

        Unlike `rows`, this needs no sort because it deduplicates on every selected column.
        """
        key_columns = [
            name for name in table.columns if name not in ("load_date", "record_source")
        ]
        df = self.stored(table).select(*key_columns, *extra_columns)
        return df.distinct() if self._has_copies else df

    def timeline(self, satellite: Satellite) -> Timeline:
        """Return a satellite's version timeline, cached so its keys are sampled only once."""
        if satellite not in self._timelines:
            self._timelines[satellite] = Timeline.of(
                self.stored(satellite), [satellite.key]
            )
        return self._timelines[satellite]

    def open_versions(self, satellite: Satellite) -> DataFrame:
        """Return the deduplicated versions with no end date. A key can have more than one."""
        return self._each_once(satellite, self.stored(satellite).filter(is_open()))

    def current_versions(self, satellite: Satellite) -> DataFrame:
        """Return the key and attributes of each key's latest open version."""
        latest_df = latest_per_key(
            self.stored(satellite).filter(is_open()), satellite.key
        )
        return latest_df.select(satellite.key, *satellite.attribute_names)

    def versions_at(self, satellite: Satellite, timestamp: datetime) -> DataFrame:
        """Return each key's latest version valid at `timestamp` (key, load date and attributes)."""
        stored_df = self.stored(satellite)
        latest_df = latest_per_key(
            stored_df.filter(is_valid_at(stored_df, timestamp_ntz_literal(timestamp))),
            satellite.key,
        )
        return latest_df.select(*satellite.primary_key, *satellite.attribute_names)

    def current_values(
        self, hub: Hub | Link, columns_by_table: Mapping[Table, Sequence[str]]
    ) -> DataFrame:
        """Return one row per hub key, with the requested columns from tables that share the key.

        Each table contributes its most recently loaded open row, with ties broken by the smallest
        column values. A key is included if any table has such a row. A single aggregation replaces
        a chain of outer joins.
        """
        age = (timestamp_ntz_literal(END_OF_TIME) - F.col("load_date")).alias("age")
        candidate_dfs = []
        for table, columns in columns_by_table.items():
            df = self.stored(table)
            df = df.filter(is_open()) if isinstance(table, Satellite) else df
            candidate_dfs.append(
                df.select(hub.key, F.struct(age, *columns).alias(table.name))
            )
        latest_aggs = [
            F.min(table.name).alias(table.name) for table in columns_by_table
        ]
        value_columns = [
            f"{table.name}.{name}"
            for table, columns in columns_by_table.items()
            for name in columns
        ]
        return (
            union_all(candidate_dfs)
            .groupBy(hub.key)
            .agg(*latest_aggs)
            .select(hub.key, *value_columns)
        )

    def stacked(self, tables: Iterable[Table], *columns: str) -> DataFrame:
        """Union tables as `table_name`, `hash_key` and `columns`, to validate them in one pass."""
        dfs = [
            self.stored(table).select(F.lit(table.name), table.key, *columns)
            for table in tables
        ]
        return union_all(df.toDF("table_name", "hash_key", *columns) for df in dfs)

    def join(
        self,
        source_table: Table,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        how: str = "inner",
        versions_of: Satellite | None = None,
    ) -> DataFrame:
        """Run `lookup_join` on distinct rows of `source_table`, profiling that table for hot keys.

        `versions_of` is the satellite that `lookup_df` comes from, if a key can have many rows.
        """
        return lookup_join(
            df,
            lookup_df,
            on,
            how,
            profile=self.stored(source_table),
            salt_by=source_table.primary_key,
            lookup_profile=versions_of and self.stored(versions_of),
        )

    def with_business_key(self, hub: Hub, business_key: str) -> Vault:
        """Return this vault with `hub` filtered to an exact match on `business_key`."""
        matched_df = self.stored(hub).filter(
            F.col(hub.business_key.name) == business_key
        )
        return self._cut_down({hub: matched_df})

    def following(self, source_table: Table, key: str, *tables: Table) -> Vault:
        """Return this vault with `tables` filtered to the `key` values found in `source_table`."""
        stored_dfs = [self.stored(table) for table in tables]
        return self._cut_down(
            dict(
                zip(tables, filter_by_keys(stored_dfs, self.stored(source_table), key))
            )
        )

    def _cut_down(self, filtered_dfs: Mapping[Table, DataFrame]) -> Vault:
        """Override tables with filtered DataFrames, materializing large ones to avoid rescans."""
        overrides = {
            table: df if is_small(df) else materialize(df, table.name)
            for table, df in filtered_dfs.items()
        }

        def read(table: Table) -> DataFrame:
            return overrides[table] if table in overrides else self.stored(table)

        return Vault(self.spark, read, self._has_copies)

    def _each_once(self, table: Table, df: DataFrame) -> DataFrame:
        if not self._has_copies:
            return df
        if isinstance(table, Satellite):
            return self.timeline(table).distinct(df)
        return df.dropDuplicates(table.primary_key)
