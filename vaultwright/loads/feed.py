"""Full-vault loads from the order feed, which provides its own source IDs and audit columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import timestamp_ntz_literal
from vaultwright.loads.counts import count_actions, count_rows
from vaultwright.loads.merge import LoadCheckError, merge_into
from vaultwright.loads.runs import RunLoader
from vaultwright.plans import retail
from vaultwright.plans.model import Table
from vaultwright.plans.retail import FEED_PLAN, HUBS, LINKS, TABLES
from vaultwright.sources.warehouse import Warehouse, TableCommit
from vaultwright.vault import Vault

FINGERPRINT_COLUMNS = {
    "customer_diff": retail.SAT_CUSTOMER,
    "location_diff": retail.SAT_CUSTOMER_LOCATION,
    "product_diff": retail.SAT_PRODUCT,
    "order_diff": retail.SAT_ORDER,
    "position_diff": retail.SAT_ORDER_PRODUCT,
}


def build_hashed_stage(feed: DataFrame) -> DataFrame:
    """Compute all hub keys, link keys and hash diffs for each distinct feed row."""
    hash_keys = [table.key_from_ids().alias(table.key) for table in HUBS + LINKS]
    hash_diffs = [
        F.md5(FEED_PLAN.fingerprint_input(satellite)).alias(name)
        for name, satellite in FINGERPRINT_COLUMNS.items()
    ]
    distinct_df = feed.drop("order_date", "ship_date", "arrived_at").distinct()
    return distinct_df.select(
        "row_id", "load_date", "record_source", *hash_keys, *hash_diffs
    )


def load_vault(feed: DataFrame, target: Warehouse) -> DataFrame:
    """Build a vault with the feed's full history and return row counts for the written tables."""
    merge_into(target, feed, FEED_PLAN)
    return count_rows(Vault.from_warehouse(target), TABLES)


def load_run(feed: DataFrame, target: Warehouse, run: str) -> DataFrame:
    """Load feed rows as one restartable run and return the resulting row counts per table.

    Raises:
        ValueError: if the run name was already used for different input rows.
    """
    loader = RunLoader(target, FEED_PLAN)
    loader.require_own_name(run, feed)
    loader.load(run, feed)
    return count_rows(Vault.from_warehouse(target), TABLES)


def merge_vault(
    feed: DataFrame, stored: Vault, target: Warehouse, verify: bool = True
) -> DataFrame:
    """Merge the feed into a stored vault and count the rows inserted and closed per table.

    The stored vault is not modified. The result is written to the target, which later merges
    update in place. With `verify`, a dry run of a second merge against the written tables must
    produce no inserts.
    """
    return count_actions(merge_into(target, feed, FEED_PLAN, stored, verify))


def simulate_restart(
    feed: DataFrame, target: Warehouse, second_run_from: datetime
) -> Vault:
    """Load the feed in two runs, interrupting, resuming and rerunning the second to test recovery.

    The second run covers rows that arrived at or after `second_run_from` and is interrupted after
    its hubs and links. Each attempt uses a new loader, which relies only on persisted state.

    Raises:
        LoadCheckError: if rerunning the completed run writes to any table.
    """
    is_first_run = F.coalesce(
        F.col("arrived_at") < timestamp_ntz_literal(second_run_from), F.lit(False)
    )
    first_run_df = feed.filter(is_first_run)
    second_run_df = feed.filter(~is_first_run)

    def attempt_load(
        run: str, df: DataFrame, tables: Sequence[Table] = TABLES
    ) -> list[list[TableCommit]]:
        RunLoader(target, FEED_PLAN).load(run, df, only=tables)
        return [target.writes(table.name) for table in TABLES]

    attempt_load("first", first_run_df)
    attempt_load("second", second_run_df, HUBS + LINKS)
    commits_after_resume = attempt_load("second", second_run_df)
    commits_after_rerun = attempt_load("second", second_run_df)
    if commits_after_rerun != commits_after_resume:
        raise LoadCheckError("repeating a finished run changed the vault")
    return Vault.from_warehouse(target)
