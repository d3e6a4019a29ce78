"""Backfill late-arriving data into a satellite history that already contains newer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.loads.merge import merge_table
from vaultwright.loads.stage import Stage
from vaultwright.loads.tables import candidates
from vaultwright.operators.joins import history_join
from vaultwright.operators.sizing import repartition_if_small
from vaultwright.operators.versions import merge_versions, deduplicate_by_load_date
from vaultwright.plans.model import Satellite
from vaultwright.plans.retail import FEED_PLAN
from vaultwright.session import materialize, run_concurrently
from vaultwright.sources.staging import is_late
from vaultwright.sources.warehouse import PLAIN_WRITES, Warehouse
from vaultwright.vault import Vault


def backfill(
    feed: DataFrame, vault: Vault, target: Warehouse, satellite: Satellite
) -> DataFrame:
    """Merge the on-time feed rows into a satellite, then rewrite the keys with late-arriving rows.

    A late row can supersede an on-time row or turn a previously unchanged one into a new version.
    Its key's history is therefore rebuilt from the stored versions and all the key's feed rows,
    matching the result of a single merge, and end-dated without gaps. No other key is rewritten.

    Stored versions are read from the target if an earlier load has written any there.

    Returns:
        The rewritten histories, with an `origin` of 'stored' or 'feed'.
    """
    target.claim(satellite.name, PLAIN_WRITES)
    vault = vault.continued_in(target)
    key = satellite.key
    baseline_df = vault.rows(satellite)
    on_time_stage = Stage(feed.filter(~is_late()), FEED_PLAN.into(satellite))
    _, incoming_df = run_concurrently(
        target.spark,
        [
            lambda: merge_table(target, on_time_stage, satellite, vault),
            lambda: materialize(
                _observations_of_late_keys(feed, satellite), "late-keys"
            ),
        ],
    )
    late_keys = incoming_df.select(key).distinct()
    existing_df = vault.join(satellite, baseline_df, late_keys, key, "left_semi")
    merged_df = merge_versions(existing_df, incoming_df, key, mend_end_dates=True)
    upserted_df = target.upsert(satellite.name, merged_df, tag="action")
    origin = F.when(F.col("action") == "insert", "feed").otherwise("stored")
    return upserted_df.select(*satellite.columns, origin.alias("origin"))


def _observations_of_late_keys(feed: DataFrame, satellite: Satellite) -> DataFrame:
    key = satellite.key
    late_keys = (
        candidates(feed.filter(is_late()), FEED_PLAN, satellite).select(key).distinct()
    )
    incoming_df = candidates(repartition_if_small(feed), FEED_PLAN, satellite)
    return history_join(
        deduplicate_by_load_date(incoming_df, key),
        late_keys,
        key,
        "left_semi",
        profile=incoming_df,
    )
