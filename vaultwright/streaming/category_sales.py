"""Streaming sales totals, where a corrected order line replaces its previous contribution.

A ledger stores each version of an order line that was the latest on arrival, along with the version
it replaced. Totals are updated incrementally from the delta, which avoids a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultwright.functions.hashing import normalize_text
from vaultwright.functions.numbers import MONEY_TOTAL_TYPE
from vaultwright.operators.frames import latest_per_key, union_all
from vaultwright.operators.joins import history_join, filter_by_keys
from vaultwright.operators.sizing import is_small
from vaultwright.sources.staging import MEASURE_TYPES, measure
from vaultwright.sources.warehouse import Warehouse
from vaultwright.streaming.feed import follow

GROUP = StructType(
    [StructField(name, StringType()) for name in ("category", "sub_category")]
)
SUM_TYPES = {
    "sales": MONEY_TOTAL_TYPE,
    "profit": MONEY_TOTAL_TYPE,
    "quantity": LongType(),
}
CONTRIBUTION_SCHEMA = StructType(
    [*GROUP, *(StructField(name, MEASURE_TYPES[name]) for name in SUM_TYPES)]
)

# Each entry stores its row ID range, so a batch can skip row groups of unrelated order lines.
ID_RANGE_BITS = 16
LEDGER_TABLE = "position_ledger"
LEDGER_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("load_date", TimestampNTZType()),
        StructField("figures", CONTRIBUTION_SCHEMA),
        StructField("replaced", CONTRIBUTION_SCHEMA),
        StructField("id_range", LongType()),
    ]
)

# Each sum is paired with a non-null count to distinguish a zero sum from having no values.
COUNTER_TYPES = {
    "positions": LongType(),
    **SUM_TYPES,
    **{f"{name}_values": LongType() for name in SUM_TYPES},
}
TOTALS_TABLE = "category_sales"
TOTALS_SCHEMA = StructType(
    [*GROUP, *(StructField(*counter) for counter in COUNTER_TYPES.items())]
)


def start(
    stream: DataFrame, target: Warehouse, trigger_interval: str = ""
) -> StreamingQuery:
    """Start the query; each micro-batch appends to the ledger and then updates the totals."""
    target.create(LEDGER_TABLE, LEDGER_SCHEMA)
    target.create(TOTALS_TABLE, TOTALS_SCHEMA)
    id_range = F.shiftright("row_id", ID_RANGE_BITS).alias("id_range")
    order_lines_df = stream.select(
        "row_id", "load_date", *CONTRIBUTION_SCHEMA.names, id_range
    )
    return follow(
        order_lines_df, target, TOTALS_TABLE, _process_batch, trigger_interval
    )


def read_totals(target: Warehouse) -> DataFrame:
    """Read the latest line count, sales, profit and quantity per category and sub-category."""
    total_cols = [
        F.when(F.col(f"{name}_values") > 0, F.col(name)).alias(f"total_{name}")
        for name in SUM_TYPES
    ]
    return target.read(TOTALS_TABLE).select(*GROUP.names, "positions", *total_cols)


def _process_batch(batch: DataFrame, target: Warehouse, step: str) -> None:
    entries_df = target.append(
        LEDGER_TABLE, _build_ledger_entries(batch, target.read(LEDGER_TABLE)), step
    )
    delta_dfs = [
        _compute_counter_deltas(entries_df, "figures", 1),
        _compute_counter_deltas(entries_df, "replaced", -1),
    ]
    totals_df = (
        union_all([target.read(TOTALS_TABLE), *delta_dfs])
        .groupBy(*GROUP.names)
        .agg(
            *[
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in COUNTER_TYPES.items()
            ]
        )
    )
    target.replace(TOTALS_TABLE, totals_df.filter("positions > 0"), step)


def _build_ledger_entries(batch: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build entries for order lines that are new or newer than their latest ledger entry."""
    contribution = F.struct(
        *[normalize_text(name).alias(name) for name in GROUP.names],
        *[measure(name).alias(name) for name in SUM_TYPES],
    )
    if not is_small(ledger_df):
        [ledger_df] = filter_by_keys([ledger_df], batch, "id_range")
    history_df = history_join(
        ledger_df, batch.select("row_id").distinct(), "row_id", "left_semi"
    )
    latest_entries_df = latest_per_key(
        history_df.drop("replaced", "id_range"), "row_id"
    )
    return (
        latest_per_key(batch, "row_id")
        .join(
            latest_entries_df.toDF("row_id", "counted_at", "replaced"), "row_id", "left"
        )
        .filter("counted_at IS NULL OR counted_at < load_date")
        .select(
            "row_id", "load_date", contribution.alias("figures"), "replaced", "id_range"
        )
    )


def _compute_counter_deltas(
    entries_df: DataFrame, struct_col: str, sign: int
) -> DataFrame:
    """Compute deltas that add (`sign=1`) or retract (`sign=-1`) the values in `struct_col`."""
    sign_lit = F.lit(sign).cast("bigint")
    return entries_df.filter(F.isnotnull(struct_col)).select(
        *[f"{struct_col}.{name}" for name in GROUP.names],
        sign_lit.alias("positions"),
        *[(sign_lit * F.col(f"{struct_col}.{name}")).alias(name) for name in SUM_TYPES],
        *[
            F.when(F.isnotnull(f"{struct_col}.{name}"), sign_lit).alias(
                f"{name}_values"
            )
            for name in SUM_TYPES
        ],
    )
