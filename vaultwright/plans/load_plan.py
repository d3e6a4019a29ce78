"""Source-to-target mapping from one source to a set of vault tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultwright.functions.hashing import build_hash_input, hash_key
from vaultwright.plans.model import LOAD_DATE, Attribute, Satellite, Table


@dataclass(frozen=True)
class LoadPlan:
    """A source's mapping onto vault tables. Expressions are Spark SQL over the source's columns.

    Attributes:
        name: the source name, used to name its quarantine, log and staging tables.
        tables: the target tables.
        columns: expressions for vault columns that have no source column of the same name.
        prefer: per satellite, sort expressions that rank rows with the same key and load date,
            in ascending order with nulls last.
        sequence: a non-null integer tiebreaker applied after `prefer`, in descending order.
        fingerprints: per satellite, the inputs to `hash_diff`. Defaults to all attributes in order.
    """

    name: str
    tables: tuple[Table, ...]
    columns: Mapping[str, str] = field(default_factory=dict)
    prefer: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    sequence: str | None = None
    fingerprints: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def satellites(self) -> list[Satellite]:
        """The target tables that are satellites."""
        return [table for table in self.tables if isinstance(table, Satellite)]

    @property
    def quarantine_table(self) -> str:
        """The table name for rows missing a load date or a key required by a target table."""
        return f"quarantine_{self.name}"

    @property
    def unreadable_table(self) -> str:
        """The table name for rows with an unparseable value that is loaded as null."""
        return f"unreadable_{self.name}"

    @property
    def staged_table(self) -> str:
        """The staging table name. It stores every row received if the source is loaded in runs."""
        return f"staged_{self.name}"

    def into(self, *tables: Table) -> LoadPlan:
        """Return a copy of this plan with different target tables."""
        return replace(self, tables=tables)

    def source(self, attribute: Attribute) -> Column:
        """Return an attribute's source expression. An unparseable load date becomes null."""
        value = F.expr(self.columns.get(attribute.name, attribute.name))
        return value.try_cast(LOAD_DATE.type) if attribute == LOAD_DATE else value

    def key(self, table: Table) -> Column:
        """Compute a table's hash key from the raw source IDs."""
        if isinstance(table, Satellite):
            return self.key(table.parent)
        return hash_key(
            *map(self.key, table.parents), *map(self.source, table.attributes)
        )

    def fingerprint_input(self, satellite: Satellite) -> Column:
        """Build a satellite's `hash_diff` input from source values, including unparseable ones."""
        if satellite.name in self.fingerprints:
            return build_hash_input(*map(F.expr, self.fingerprints[satellite.name]))
        return build_hash_input(*map(self.source, satellite.attributes))

    def precedence(self, satellite: Satellite) -> Column:
        """Combine `prefer` and `sequence` into a non-null sort key. Lower values take priority."""
        sort_keys = []
        for value in map(F.expr, self.prefer.get(satellite.name, ())):
            sort_keys += [F.isnull(value), value]
        if self.sequence:
            sort_keys.append(F.bitwise_not(F.expr(self.sequence)))
        return F.struct(*sort_keys) if sort_keys else F.lit(0)
