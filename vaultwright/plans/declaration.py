"""Parse a vault model and its load plans from TOML. See `assortment.toml` for an example."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping

from pyspark.sql.types import DataType

from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import Attribute, Hub, Link, Satellite, Table

REQUIRED_FIELDS = {
    "hubs": {"business_key"},
    "links": {"hubs"},
    "satellites": {"parent", "attributes"},
    "sources": {"tables"},
}
OPTIONAL_FIELDS = {
    "hubs": {"description"},
    "links": {"description", "attributes"},
    "satellites": {"description"},
    "sources": {"columns", "sequence", "prefer", "fingerprints"},
}


def read_declaration(text: str) -> list[LoadPlan]:
    """Return one load plan per source, in declared order. Parsing types needs an active session.

    Raises:
        ValueError: if a field is unknown or missing, a name is invalid or a table is undeclared.
    """
    config = tomllib.loads(text)
    _validate_fields(config)
    tables = _read_tables(config)
    return [
        _read_plan(name, entry, tables)
        for name, entry in config.get("sources", {}).items()
    ]


def _validate_fields(config: Mapping[str, Mapping[str, Mapping]]) -> None:
    for section, entries in config.items():
        if section not in REQUIRED_FIELDS:
            raise ValueError(
                f"unknown section {section}; expected one of {list(REQUIRED_FIELDS)}"
            )
        for name, entry in entries.items():
            _validate_identifier(name)
            if missing := REQUIRED_FIELDS[section] - set(entry):
                raise ValueError(f"{section}.{name} lacks {sorted(missing)}")
            if (
                unknown := set(entry)
                - REQUIRED_FIELDS[section]
                - OPTIONAL_FIELDS[section]
            ):
                raise ValueError(
                    f"{section}.{name} has unknown fields {sorted(unknown)}"
                )


def _read_tables(config: Mapping[str, Mapping[str, Mapping]]) -> dict[str, Table]:
    tables: dict[str, Table] = {}

    def register(table: Table) -> None:
        if table.name in tables:
            raise ValueError(f"{table.name} is declared twice")
        tables[table.name] = table

    for name, entry in config.get("hubs", {}).items():
        business_key = Attribute(_validate_identifier(entry["business_key"]))
        register(Hub(name, business_key, entry.get("description", "")))
    for name, entry in config.get("links", {}).items():
        hubs = tuple(_resolve_table(tables, hub, Hub) for hub in entry["hubs"])
        register(
            Link(name, hubs, _read_attributes(entry), entry.get("description", ""))
        )
    for name, entry in config.get("satellites", {}).items():
        parent = _resolve_table(tables, entry["parent"], Hub, Link)
        register(
            Satellite(
                name, parent, _read_attributes(entry), entry.get("description", "")
            )
        )
    return tables


def _read_plan(name: str, entry: Mapping, tables: Mapping[str, Table]) -> LoadPlan:
    def read_satellite_exprs(field: str) -> dict[str, tuple[str, ...]]:
        exprs = entry.get(field, {})
        return {
            _resolve_table(tables, table, Satellite).name: tuple(exprs[table])
            for table in exprs
        }

    return LoadPlan(
        name,
        tuple(_resolve_table(tables, table, Table) for table in entry["tables"]),
        columns=entry.get("columns", {}),
        prefer=read_satellite_exprs("prefer"),
        sequence=entry.get("sequence"),
        fingerprints=read_satellite_exprs("fingerprints"),
    )


def _resolve_table(
    tables: Mapping[str, Table], name: str, *table_types: type[Table]
) -> Table:
    if not isinstance(tables.get(name), table_types):
        expected = " or ".join(
            table_type.__name__.lower() for table_type in table_types
        )
        raise ValueError(f"{name} is not a declared {expected}")
    return tables[name]


def _read_attributes(entry: Mapping) -> tuple[Attribute, ...]:
    types = entry.get("attributes", {})
    return tuple(
        Attribute(_validate_identifier(name), DataType.fromDDL(types[name]))
        for name in types
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a lower-case name of letters, digits and underscores"
        )
    return name
