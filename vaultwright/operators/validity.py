"""Point-in-time joins that look up the version of a key valid at a given timestamp.

Stored validity periods may overlap or have gaps. If several versions are valid, the one with the
latest load date is used, so an older open-ended version applies again once a newer one has ended.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import stack, timestamp_ntz_literal
from vaultwright.functions.periods import is_valid_at
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.timeline import Timeline, running_max
from vaultwright.session import materialize

MAX_PACKED_VERSIONS = 200
NEVER = 2**62

PERIOD = ("load_date", "load_end_date")


class Histories:
    """Versions from one or more satellites that share a key, prepared for a point-in-time join.

    The join has two steps: `attach` joins the histories to the facts, and `pick` selects the valid
    versions. In between, a fact can be exploded to many timestamps without another shuffle.

    Histories with at most `MAX_PACKED_VERSIONS` versions are collected into arrays. Longer ones
    are never collected; `pick` resolves them without a per-key cross join of facts and versions.
    """

    def __init__(self, key: str, satellites: Mapping[str, DataFrame]) -> None:
        self._key = key
        self._names = list(satellites)
        self._versions = union_all(
            _pack_versions(rows, key, name) for name, rows in satellites.items()
        )
        self._long_keys = _long_keys(self._versions, key)
        if self._long_keys is not None:
            # Duplicates inflate version counts, but only matter if a history exceeds the limit.
            self._versions = materialize(self._versions.distinct(), "versions")
            self._long_keys = _long_keys(self._versions, key)

    def attach(self, facts: DataFrame, profile: DataFrame | None = None) -> DataFrame:
        """Add one version array per satellite for `pick`. `profile` is passed to `lookup_join`."""
        short_histories = self._versions
        if self._long_keys is not None:
            short_histories = lookup_join(
                short_histories, self._long_keys, self._key, "left_anti"
            )
        version_arrays = [F.collect_set(name).alias(name) for name in self._names]
        histories = short_histories.groupBy(self._key).agg(*version_arrays)
        return lookup_join(facts, histories, self._key, "left", profile=profile)

    def pick(self, facts_with_history: DataFrame, moment: str) -> DataFrame:
        """Replace each version array with the version valid at the row's `moment`, or null."""

        def is_valid(version: Column) -> Column:
            return is_valid_at(version, F.col(moment))

        resolved = facts_with_history.withColumns(
            {name: F.array_max(F.filter(name, is_valid)) for name in self._names}
        )
        if self._long_keys is None:
            return resolved
        return self._fill_in_long_histories(materialize(resolved, "picked"), moment)

    def _fill_in_long_histories(self, facts: DataFrame, moment: str) -> DataFrame:
        key, names = self._key, self._names
        timestamps = (
            facts.select(key, F.col(moment).alias("moment")).dropna().distinct()
        )
        timestamps = lookup_join(
            timestamps, self._long_keys, key, "left_semi", profile=facts
        )
        versions = lookup_join(self._versions, self._long_keys, key, "left_semi")
        valid_versions = _sweep_interval_tree(timestamps, versions, key, names)
        lookup = valid_versions.select(key, "moment", F.struct(*names)).toDF(
            key, moment, "found"
        )
        joined = lookup_join(
            facts, materialize(lookup, "valid-versions"), [key, moment], "left"
        )
        resolved = joined.withColumns(
            {name: F.coalesce(name, f"found.{name}") for name in names}
        )
        return resolved.select(*facts.columns)


def _pack_versions(versions: DataFrame, key: str, name: str) -> DataFrame:
    """Pack each version into a struct with the load date first, so the maximum is the latest."""
    attributes = [column for column in versions.columns if column not in (key, *PERIOD)]
    return versions.select(key, *PERIOD, F.struct(*PERIOD, *attributes).alias(name))


def _long_keys(versions: DataFrame, key: str) -> DataFrame | None:
    keys = (
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > MAX_PACKED_VERSIONS)
        .select(key)
    )
    return None if keys.isEmpty() else materialize(keys, "long-histories")


def _sweep_interval_tree(
    timestamps: DataFrame, versions: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Find each satellite's latest valid version for every distinct key and `moment`.

    The time axis is recursively bisected into cells of 2**level microseconds. Each period spans
    an even cell and the next at exactly one level: the highest bit in which its start and end
    differ (Kriegel, Poetke and Seidl, VLDB 2000). It covers the even cell from its start onward
    and the odd cell up to, but excluding, its end. A running maximum towards the shared boundary
    therefore gives each timestamp's latest valid version per level. The result is the maximum
    across all levels.
    """
    start = F.col("opens")
    end = F.col("closes")
    as_of = F.col("instant")
    periods = versions.withColumns(
        {
            "opens": _to_microseconds("load_date"),
            "closes": F.coalesce(_to_microseconds("load_end_date"), F.lit(NEVER)),
        }
    )
    highest_bit = F.length(F.bin(start.bitwiseXOR(end))) - 1
    periods = periods.filter(start < end).withColumn("level", highest_bit)
    levels = [row.level for row in periods.select("level").distinct().collect()] or [0]

    def cell_id(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("level"))

    endpoints = [
        {"cell": cell_id(start), "place": start},
        {"cell": cell_id(end), "place": 1 - end},
    ]
    sweep_position = F.when(cell_id(as_of) % 2 == 0, as_of).otherwise(-as_of)
    probes = (
        timestamps.withColumn("instant", _to_microseconds("moment"))
        .withColumn("level", F.explode(F.lit(levels)))
        .select(
            key,
            "moment",
            "level",
            cell_id(as_of).alias("cell"),
            sweep_position.alias("place"),
        )
    )
    events = union_all([periods.select(key, *names, "level", stack(endpoints)), probes])

    max_cols = [F.max(name).alias(name) for name in ("moment", *names)]
    positions = materialize(
        events.groupBy(key, "level", "cell", "place").agg(*max_cols), "places"
    )
    latest_per_level = Timeline.of(positions, [key, "level", "cell"], "place").add(
        positions, **{f"best_{name}": running_max(name) for name in names}
    )
    return (
        latest_per_level.filter(F.isnotnull("moment"))
        .groupBy(key, "moment")
        .agg(*[F.max(f"best_{name}").alias(name) for name in names])
    )


def _to_microseconds(moment: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since year 1, regardless of the session time zone."""
    seconds = (F.col(moment) - timestamp_ntz_literal(datetime.min)).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
