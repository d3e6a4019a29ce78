"""Change detection and end-dating for the SCD Type 2 merge used by every satellite load.

The merge combines stored versions with incoming source records. An incoming record has no
`load_end_date` and a non-null `precedence`, where the lowest value has the highest priority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.frames import first_per_key, union_all
from vaultwright.operators.timeline import Timeline, following, previous


def merge_versions(
    stored: DataFrame,
    incoming: DataFrame,
    *keys: str,
    mend_end_dates: bool = False,
    few_repeats: bool = False,
    short_histories: bool = False,
) -> DataFrame:
    """Merge incoming records, including late-arriving ones, into the stored versions.

    Both inputs are deduplicated by key and load date, and stored versions take priority over
    incoming records. See `chain_versions` for the result and `mend_end_dates`.
    Set `few_repeats` if duplicates are too rare to justify a separate shuffle unless a key is hot.
    Otherwise, set `short_histories` to skip hot key detection when all histories are short.
    """
    records = union_all([stored, incoming])
    if short_histories and not few_repeats:
        timeline = Timeline(keys, "load_date", is_even=False)
    else:
        timeline = Timeline.of(records, keys)
    if few_repeats:
        records = timeline.gathered(records)
    return chain_versions(
        deduplicate_by_load_date(records, *keys), timeline, mend_end_dates
    )


def merge_partitioned_versions(
    records: DataFrame, key: str, mend_end_dates: bool = False
) -> DataFrame:
    """Merge records already partitioned by key, like `merge_versions` but without a shuffle."""
    timeline = Timeline([key], "load_date", is_even=True)
    return chain_versions(
        deduplicate_by_load_date(records, key), timeline, mend_end_dates
    )


def build_versions(incoming: DataFrame, *keys: str) -> DataFrame:
    """Build a version history from incoming records alone."""
    records = incoming.withColumn("load_end_date", F.lit(None).cast("timestamp_ntz"))
    return chain_versions(
        deduplicate_by_load_date(records, *keys), Timeline.of(records, keys)
    ).drop("action")


def deduplicate_by_load_date(records: DataFrame, *keys: str) -> DataFrame:
    """Keep one record per key and load date: the stored version, else the lowest `precedence`."""
    return first_per_key(records, [*keys, "load_date"], ["precedence"])


def chain_versions(
    records: DataFrame, timeline: Timeline, mend_end_dates: bool = False
) -> DataFrame:
    """Convert records that are unique per key and load date into end-dated versions.

    An incoming record is inserted unless its `hash_diff` matches the previous record's. Inserted
    versions, and stored versions directly before them, end at their successor's load date. With
    `mend_end_dates`, all remaining stored versions do too, and the latest version is left open.

    Returns:
        All versions, with an `action` of 'insert', 'close' or 'keep'.
    """
    is_new = F.col("is_new")
    is_superseded = F.col("successor.is_new")
    flagged = records.withColumn("is_new", F.isnotnull("precedence")).drop("precedence")
    with_previous = timeline.add(flagged, previous_diff=previous("hash_diff"))
    versions = with_previous.filter(
        ~(is_new & F.equal_null("hash_diff", "previous_diff"))
    )
    with_successor = timeline.add(
        versions, successor=following(F.struct("load_date", "is_new"))
    )

    end_date = F.col("successor.load_date")
    if not mend_end_dates:
        end_date = F.when(is_new | is_superseded, end_date).otherwise(
            F.col("load_end_date")
        )
    action = F.when(is_new, "insert").when(is_superseded, "close").otherwise("keep")
    merged = with_successor.withColumns({"load_end_date": end_date, "action": action})
    return merged.drop("is_new", "previous_diff", "successor")
