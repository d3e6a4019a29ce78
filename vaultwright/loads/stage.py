"""Stage source rows so the source is read once for all target tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of
from vaultwright.functions.hashing import build_hash_input
from vaultwright.loads.rejects import find_invalid_rows, build_reject_tables
from vaultwright.loads.tables import candidate_columns, candidates
from vaultwright.operators.frames import first_per_key, union_all
from vaultwright.operators.gather import repartition_with_source
from vaultwright.operators.sizing import is_small, sort_task_count, repartition_if_small
from vaultwright.operators.skew import HotKeys, find_hot_keys, may_have_long_histories
from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import LOAD_DATE, Attribute, Satellite, Table
from vaultwright.session import materialize, run_concurrently
from vaultwright.sources.warehouse import COMPRESSION


class Stage:
    """Source data shared by the target tables of a load plan.

    Rows are materialized to scratch space unless they are already staged, there is only one target
    table, or the source is small enough that rereading it is cheaper. Hashes are not staged because
    they would be several times the size of the source.

    Attributes:
        rows: the source rows.
        has_long_histories: whether the source has enough distinct load dates for a key to stay hot
            after deduplication.
    """

    def __init__(
        self, rows: DataFrame, plan: LoadPlan, is_staged: bool = False
    ) -> None:
        self._is_bulk = (is_staged or len(plan.tables) > 1) and not is_small(rows)
        if self._is_bulk and not is_staged:
            rows = materialize(
                repartition_if_small(rows), "stage", compression=COMPRESSION
            )
        self.plan, self.rows = plan, rows
        load_dates_df = rows.select(plan.source(LOAD_DATE).alias(LOAD_DATE.name))
        self.has_long_histories = bool(plan.satellites) and may_have_long_histories(
            load_dates_df
        )
        self.candidates = cache(self._candidates)
        self._hot = self._find_hot_ids() if self._is_bulk else {}
        self._row_count = rows.count() if self._is_bulk else 0

    def keep_rejects(self, write: Callable[[str, DataFrame], object]) -> None:
        """Write full source rows to each reject table. A bulk stage finds all rejects in one scan."""
        df = self.rows
        if self._is_bulk:
            df = materialize(find_invalid_rows(df, self.plan), "faulty")
        writes = [
            partial(write, *reject_table)
            for reject_table in build_reject_tables(df, self.plan).items()
        ]
        run_concurrently(df.sparkSession, writes)

    def can_gather(self, stored: DataFrame, table: Table) -> bool:
        """Return whether `gathered` applies: this is a bulk stage and no history needs splitting."""
        if not self._is_bulk or not isinstance(table, Satellite):
            return self._is_bulk
        if self.has_long_histories and self._hot[tuple(table.ids)]:
            return False
        return not (
            may_have_long_histories(stored) and find_hot_keys(stored, [table.key])
        )

    def gathered(
        self,
        stored: DataFrame,
        table: Table,
        *,
        only: Sequence[str] = (),
        flags: Sequence[str] = (),
        buckets: int = 1,
    ) -> DataFrame:
        """Union stored and candidate rows and partition them by hash key in one compact shuffle.

        Hub and link candidates have `action` set to 'insert'. Candidates with a hot key are
        deduplicated before repartitioning.

        Args:
            stored: existing rows of the table, without large groups of duplicates.
            table: the target table.
            only: candidate columns to select; all columns by default.
            flags: extra source columns to keep. They are included in the deduplication key.
            buckets: the bucket count to align with, so each partition holds keys from one bucket.
        """
        derived_columns = candidate_columns(self.rows, self.plan, table)
        derived_columns |= {name: F.col(name) for name in flags}
        order_by = ["precedence"]
        if not isinstance(table, Satellite):
            derived_columns["action"], order_by = F.lit("insert"), [
                "load_date",
                "record_source",
            ]
        selected_columns = {
            name: derived_columns[name] for name in only or derived_columns
        }
        num_partitions = sort_task_count(
            [self.rows, stored], multiple_of=buckets, row_count=self._row_count
        )

        source_df = self._identified(table.ids)
        if hot_keys := self._hot[tuple(table.ids)]:
            hot_df = (
                source_df.filter(hot_keys.is_hot())
                .select(*derived_columns.values())
                .toDF(*derived_columns)
            )
            deduped_df = first_per_key(hot_df, [*table.primary_key, *flags], order_by)
            stored = union_all([stored, deduped_df.select(*selected_columns)])
            source_df = source_df.filter(~hot_keys.is_hot())
        return repartition_with_source(
            stored, source_df, selected_columns, table.key, table.hashes, num_partitions
        )

    def _candidates(self, table: Table) -> DataFrame:
        """Build a table's candidate rows with `loads.tables.candidates`."""
        # Multi-table loads already have enough parallelism without repartitioning.
        source_df = (
            repartition_if_small(self.rows) if len(self.plan.tables) == 1 else self.rows
        )
        return candidates(source_df, self.plan, table)

    def _identified(self, ids: Sequence[Attribute]) -> DataFrame:
        """Keep rows with non-null business keys and load date, adding the normalized keys as `_ids`."""
        key_columns = [self.plan.source(attr) for attr in ids]
        is_incomplete = any_of(
            map(F.isnull, [*key_columns, self.plan.source(LOAD_DATE)])
        )
        return self.rows.filter(~is_incomplete).withColumn(
            "_ids", build_hash_input(*key_columns)
        )

    def _find_hot_ids(self) -> dict[tuple[Attribute, ...], HotKeys | None]:
        business_keys = list(
            dict.fromkeys(tuple(table.ids) for table in self.plan.tables)
        )
        sampling_jobs = [
            partial(find_hot_keys, self._identified(ids), ["_ids"])
            for ids in business_keys
        ]
        return dict(
            zip(business_keys, run_concurrently(self.rows.sparkSession, sampling_jobs))
        )
