"""Hub, link and satellite definitions, from which schemas, keys and constraints are derived."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultwright.functions.hashing import hash_key


@dataclass(frozen=True)
class Attribute:
    """A column loaded from a source. `max_length` is audited, but values are never truncated."""

    name: str
    type: DataType = StringType()
    max_length: int | None = None


LOAD_DATE = Attribute("load_date", TimestampNTZType())
LOAD_END_DATE = Attribute("load_end_date", TimestampNTZType())
HASH_DIFF = Attribute("hash_diff")
RECORD_SOURCE = Attribute("record_source", max_length=50)


class Table(ABC):
    """Base class for hubs, links and satellites."""

    name: str
    attributes: tuple[Attribute, ...]
    description: str

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"{self.name} names a column twice: {self.columns}")

    @property
    @abstractmethod
    def parents(self) -> tuple[Table, ...]:
        """The tables whose hash keys this table references."""

    @property
    def key(self) -> str:
        """The name of the hash key, which is always the first column."""
        return f"{self.name}_id"

    @property
    def primary_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [self.key]

    @property
    def hashes(self) -> list[str]:
        """The names of the hash key and hash diff columns."""
        return [self.key, *(parent.key for parent in self.parents)]

    @property
    def attribute_names(self) -> list[str]:
        """The names of the attributes, in table order."""
        return [attribute.name for attribute in self.attributes]

    @property
    def ids(self) -> list[Attribute]:
        """The source attributes required to compute this table's hash key."""
        return [
            *(attr for parent in self.parents for attr in parent.ids),
            *self.attributes,
        ]

    @property
    def schema(self) -> StructType:
        """The table schema. Required columns are marked as non-nullable."""
        keys = [self.key, *sorted(parent.key for parent in self.parents)]
        columns = [*map(Attribute, keys), *self.attributes, LOAD_DATE, RECORD_SOURCE]
        return StructType([StructField(col.name, col.type, False) for col in columns])

    @property
    def columns(self) -> list[str]:
        """The column names, in table order."""
        return self.schema.fieldNames()

    def key_from_ids(self) -> Column:
        """Compute the hash key from a row's `ids` columns. No other table needs to be loaded."""
        return hash_key(
            *[parent.key_from_ids() for parent in self.parents], *self.attribute_names
        )


@dataclass(frozen=True)
class Hub(Table):
    """A table with one row per business key, identified by the key's hash."""

    name: str
    business_key: Attribute
    description: str = ""

    @property
    def parents(self) -> tuple[Table, ...]:
        return ()

    @property
    def attributes(self) -> tuple[Attribute, ...]:
        return (self.business_key,)


@dataclass(frozen=True)
class Link(Table):
    """A table with one row per relationship between hubs. Rows are never end-dated.

    Its key hashes the hub keys in declared order, followed by `attributes`: dependent child keys
    that distinguish multiple relationships between the same hubs, such as order line numbers.
    """

    name: str
    hubs: tuple[Hub, ...]
    attributes: tuple[Attribute, ...] = ()
    description: str = ""

    def __post_init__(self) -> None:
        if len(self.hubs) < 2:
            raise ValueError(f"{self.name} must connect at least two hubs")
        super().__post_init__()

    @property
    def parents(self) -> tuple[Table, ...]:
        return self.hubs


@dataclass(frozen=True)
class Satellite(Table):
    """The attribute history of a hub or link, with one row per parent key and version."""

    name: str
    parent: Hub | Link
    attributes: tuple[Attribute, ...]
    description: str = ""

    def __post_init__(self) -> None:
        if not self.attributes:
            raise ValueError(f"{self.name} must have at least one attribute")
        super().__post_init__()

    @property
    def parents(self) -> tuple[Table, ...]:
        return (self.parent,)

    @property
    def key(self) -> str:
        return self.parent.key

    @property
    def primary_key(self) -> list[str]:
        return [self.key, LOAD_DATE.name]

    @property
    def hashes(self) -> list[str]:
        return [self.key, HASH_DIFF.name]

    @property
    def ids(self) -> list[Attribute]:
        return self.parent.ids

    @property
    def schema(self) -> StructType:
        version_columns = (LOAD_DATE, LOAD_END_DATE, HASH_DIFF)
        columns = (
            Attribute(self.key),
            *version_columns,
            *self.attributes,
            RECORD_SOURCE,
        )
        nullable = (LOAD_END_DATE, *self.attributes)
        return StructType(
            [StructField(col.name, col.type, col in nullable) for col in columns]
        )

    def key_from_ids(self) -> Column:
        return self.parent.key_from_ids()
