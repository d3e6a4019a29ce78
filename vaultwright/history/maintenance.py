"""Satellite repair and compaction. Source files are only read; corrected copies go to a target.

Each job first computes its corrections from only the columns it needs and writes them to an audit
table. It then applies them to all five satellites, which are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.frames import union_all
from vaultwright.operators.timeline import Timeline, following, previous, running_count
from vaultwright.plans.model import Satellite
from vaultwright.plans.retail import SATELLITES
from vaultwright.session import materialize
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

HISTORY_KEY = ("hash_key", "table_name")
VERSION_KEY = ("table_name", "hash_key", "load_date")


def periods(vault: Vault) -> DataFrame:
    """Return each satellite version's stored validity period and its key's `next_load_date`."""
    versions = vault.stacked(SATELLITES, "load_date", "load_end_date")
    timeline = Timeline.of(versions, HISTORY_KEY)
    return timeline.add(
        timeline.distinct(versions), next_load_date=following("load_date")
    )


def apply_corrections(
    vault: Vault, satellite: Satellite, corrections: DataFrame
) -> DataFrame:
    """Apply `new_end_date` to versions where `is_kept` is true and drop those where it is false."""
    end_date = F.when(F.col("is_kept"), F.col("new_end_date")).otherwise(
        F.col("load_end_date")
    )
    satellite_corrections = corrections.filter(
        F.col("table_name") == satellite.name
    ).select(
        F.col("hash_key").alias(satellite.key), "load_date", "is_kept", "new_end_date"
    )
    return (
        vault.rows(satellite)
        .join(satellite_corrections, satellite.primary_key, "left")
        .filter("is_kept IS NOT FALSE")
        .withColumn("load_end_date", end_date)
        .select(*satellite.columns)
    )


def repair_end_dates(vault: Vault, target: Warehouse) -> DataFrame:
    """End-date each superseded version at the next load date, and return the changed versions."""
    needs_repair = F.isnotnull("next_load_date") & ~F.equal_null(
        "load_end_date", "next_load_date"
    )
    invalid_periods = (
        periods(vault)
        .filter(needs_repair)
        .toDF(*VERSION_KEY, "old_end_date", "new_end_date")
    )
    repairs = target.replace("end_date_repairs", invalid_periods)
    _write_corrected(vault, target, repairs.withColumn("is_kept", F.lit(True)))
    return repairs


def compact_satellites(vault: Vault, target: Warehouse) -> DataFrame:
    """Merge each run of consecutive versions with the same `hash_diff`, and return the runs.

    The first version of each run is retained with the end date of the last.
    """
    versions = vault.stacked(SATELLITES, "load_date", "load_end_date", "hash_diff")
    timeline = Timeline.of(versions, HISTORY_KEY)
    repeated_versions = materialize(
        _versions_in_runs(versions, timeline), "repeated-versions"
    )

    run_boundaries = repeated_versions.filter("is_first OR is_last")
    run_length = F.col("last.number") - F.col("number") + 1
    runs = target.replace(
        "compacted_runs",
        timeline.add(
            run_boundaries, last=following(F.struct("load_end_date", "number"))
        )
        .filter("is_first")
        .select(
            *VERSION_KEY,
            "last.load_end_date",
            "hash_diff",
            run_length.alias("versions"),
        ),
    )
    updates = runs.withColumns(
        {"new_end_date": F.col("load_end_date"), "is_kept": F.lit(True)}
    )
    deletes = repeated_versions.filter("NOT is_first").select(
        *VERSION_KEY, F.lit(False).alias("is_kept")
    )
    _write_corrected(vault, target, union_all([updates, deletes]))
    return runs


def _versions_in_runs(versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Return versions with the same `hash_diff` as an adjacent version, flagging run boundaries."""
    with_neighbors = timeline.add(
        timeline.distinct(versions),
        before=previous("hash_diff"),
        after=following("hash_diff"),
        number=running_count(),
    )
    return with_neighbors.filter("hash_diff IN (before, after)").select(
        *versions.columns,
        "number",
        (~F.equal_null("hash_diff", "before")).alias("is_first"),
        (~F.equal_null("hash_diff", "after")).alias("is_last"),
    )


def _write_corrected(vault: Vault, target: Warehouse, corrections: DataFrame) -> None:
    target.replace_together(
        {sat.name: apply_corrections(vault, sat, corrections) for sat in SATELLITES}
    )
