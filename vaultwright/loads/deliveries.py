"""End-to-end order feed pipeline: ingest CSV deliveries, validate them and load the vault."""

from __future__ import annotations

from vaultwright.loads.runs import RunLoader
from vaultwright.plans.retail import FEED_PLAN
from vaultwright.quality.values import (
    QUARANTINE_TABLE,
    has_long_key,
    split_valid_invalid,
    build_value_checks,
)
from vaultwright.sources.csv_import import import_deliveries
from vaultwright.sources.staging import FEED_SCHEMA, FEED_TABLE
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault


def load_deliveries(landing_dir: str, target: Warehouse) -> Vault:
    """Stage new deliveries from `landing_dir`, quarantine invalid rows and load the valid ones.

    Each import is a separate loader run, so late-arriving deliveries are merged at the correct
    point in the history, and an interrupted call is resumed by the next one.
    """
    import_deliveries(landing_dir, target)
    loader = RunLoader(target, FEED_PLAN)
    for batch in target.writes(FEED_TABLE):
        run_id = f"import-{batch.number}"
        if not loader.has_finished(run_id):
            batch_df = target.spark.read.schema(FEED_SCHEMA).parquet(batch.path)
            checks = {**build_value_checks(), "long_key": has_long_key()}
            valid_df, invalid_df = split_valid_invalid(
                batch_df, checks, keep_clean_copies=True
            )
            target.append(QUARANTINE_TABLE, invalid_df, run_id)
            loader.load(run_id, valid_df)
    return Vault.from_warehouse(target)
