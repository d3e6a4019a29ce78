"""Skew-aware window functions, partitioned by key and ordered by time.

Rows must be unique per key and time. A plain window per key is used unless a key has a very long
history. In that case, hot keys are split into time slices: one window runs per key and slice, and
a second window over per-slice summaries propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vaultwright.functions.columns import ColumnOrName, array_literal
from vaultwright.operators.sizing import is_small
from vaultwright.operators.skew import (
    HotKeys,
    find_hot_keys,
    may_have_long_histories,
    sample_fraction,
)

MAX_SLICES = 8_192


@dataclass(frozen=True, eq=False)
class Neighbor:
    """A lag (offset -1) or lead (offset 1) window function."""

    value: ColumnOrName
    offset: int

    def over(self, rows: WindowSpec) -> Column:
        """Apply the function over an ordered window."""
        return F.lead(self.value, self.offset).over(rows)

    def summarize(self, time_col: str) -> Column:
        """Aggregate a slice to the boundary value that the adjacent slice needs."""
        return (
            F.max_by(self.value, time_col)
            if self.offset < 0
            else F.min_by(self.value, time_col)
        )

    def carry(self, summary_col: str, window: WindowSpec) -> Column:
        """Return the value carried into a slice from the other slices' summaries."""
        return F.lead(summary_col, self.offset).over(window)

    def combine(self, local_result: Column, carry_col: str) -> Column:
        """Combine the slice-local result and the carried value into the full-history result."""
        return F.coalesce(local_result, carry_col)


@dataclass(frozen=True, eq=False)
class Running:
    """A cumulative aggregate through the current row, with the same interface as `Neighbor`."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, str], Column]

    def over(self, rows: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summarize(self, time_col: str) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary_col: str, window: WindowSpec) -> Column:
        return self.aggregate(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def previous(value: ColumnOrName) -> Neighbor:
    """Lag `value` by one row per key. It must be non-null; wrap nullable values in a struct."""
    return Neighbor(value, -1)


def following(value: ColumnOrName) -> Neighbor:
    """Lead `value` by one row per key. It must be non-null; wrap nullable values in a struct."""
    return Neighbor(value, 1)


def running_min(value: ColumnOrName) -> Running:
    """Return the cumulative minimum of `value` per key."""
    return Running(value, F.min, F.least)


def running_max(value: ColumnOrName) -> Running:
    """Return the cumulative maximum of `value` per key."""
    return Running(value, F.max, F.greatest)


def running_count() -> Running:
    """Return the 1-based row number per key."""
    return Running(
        F.lit(1), F.sum, lambda count, carry_col: count + F.zeroifnull(carry_col)
    )


@dataclass(frozen=True, eq=False)
class Timeline:
    """A window's partition keys and time column. `is_even` means that sampling found no skew."""

    keys: Sequence[str]
    time: str
    is_even: bool

    @staticmethod
    def of(
        rows: DataFrame, keys: Sequence[str], time_col: str = "load_date"
    ) -> Timeline:
        """Build a timeline for `rows` or any subset of them. The input may contain duplicates."""
        if is_small(rows):
            return Timeline(keys, time_col, is_even=False)
        hot_keys = find_hot_keys(rows, keys)
        if hot_keys is None or not may_have_long_histories(rows, time_col):
            return Timeline(keys, time_col, is_even=hot_keys is None)
        num_slices = min(sum(hot_keys.parts.values()), MAX_SLICES)
        slice_index = _slice_index(rows.filter(hot_keys.is_hot()), time_col, num_slices)
        return SlicedTimeline(
            keys, time_col, is_even=False, hot=hot_keys, slice_number=slice_index
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key before deduplication if the keys are evenly distributed.

        This lets deduplication share a shuffle with the window or join that follows. Otherwise
        the rows are returned unchanged, because deduplication must reduce any hot keys first.
        """
        return rows.repartition(*self.keys) if self.is_even else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key and time, assuming that rows sharing both are identical."""
        return self.gathered(rows).dropDuplicates([*self.keys, self.time])

    def add(self, rows: DataFrame, **functions: Neighbor | Running) -> DataFrame:
        """Add one column per window function. Rows must be unique per non-null key and time."""
        window = Window.partitionBy(*self.keys).orderBy(self.time)
        return rows.withColumns(
            {name: func.over(window) for name, func in functions.items()}
        )


@dataclass(frozen=True, eq=False)
class SlicedTimeline(Timeline):
    """A timeline that slices hot keys by time. Only their rows are reread for slice summaries."""

    hot: HotKeys
    slice_number: Column

    def add(self, rows: DataFrame, **functions: Neighbor | Running) -> DataFrame:
        is_hot = self.hot.is_hot()
        slice_keys = [*self.keys, "_slice"]
        sliced = rows.withColumn(
            "_slice", F.when(is_hot, self.slice_number).otherwise(0)
        )
        local_window = Window.partitionBy(*slice_keys).orderBy(self.time)
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")

        local_cols = {}
        summary_cols = []
        carry_cols = []
        result_cols = []
        for name, func in functions.items():
            local_cols[f"_own_{name}"] = func.over(local_window)
            summary_cols.append(func.summarize(self.time).alias(name))
            carry_cols.append(func.carry(name, summary_window).alias(name))
            result_cols.append(func.combine(F.col(f"_own_{name}"), name).alias(name))
        carried = (
            sliced.filter(is_hot)
            .groupBy(*slice_keys)
            .agg(*summary_cols)
            .select(*slice_keys, *carry_cols)
        )
        return (
            sliced.withColumns(local_cols)
            .join(carried, slice_keys, "left")
            .select(*rows.columns, *result_cols)
        )


def _slice_index(rows: DataFrame, time_col: str, num_slices: int) -> Column:
    """Assign rows to time slices of roughly equal row count by binary search over quantiles."""
    probabilities = array_literal(
        [(i + 1) / num_slices for i in range(num_slices)], DoubleType()
    )
    sample = rows.sample(sample_fraction(rows), seed=0)
    [quantiles] = sample.select(
        F.percentile_approx(time_col, probabilities, 10 * num_slices)
    ).first()
    if quantiles is None:
        return F.lit(0)
    bounds = array_literal(quantiles, rows.schema[time_col].dataType)

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, idx + step - 1) < F.col(time_col), idx + step
        ).otherwise(idx)

    steps = [2**bit for bit in reversed(range(num_slices.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
