"""Monitor deliveries per source and day for volume, duplicates, late rows and missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultwright.functions.numbers import partial_sums
from vaultwright.operators.joins import filter_by_keys
from vaultwright.sources.staging import is_late, has_missing_business_key
from vaultwright.sources.warehouse import Warehouse
from vaultwright.streaming.feed import follow

ROW_KEY_COLUMNS = ["row_id", "load_date"]
DAILY_GROUP_COLUMNS = ["record_source", "arrival_day"]
COUNT_COLUMNS = ["received_rows", "repeated_rows", "late_rows", "unkeyed_rows"]

# One row per batch and distinct feed row, used to detect duplicates in later batches.
RECEIPTS_TABLE = "feed_receipts"

# One row of counts per delivery and arrival day.
MONITOR_TABLE = "delivery_monitor"
MONITOR_SCHEMA = StructType(
    [
        StructField("record_source", StringType()),
        StructField("arrival_day", DateType()),
        StructField("load_date", TimestampNTZType()),
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
    ]
)


def start(
    stream: DataFrame, target: Warehouse, trigger_interval: str = ""
) -> StreamingQuery:
    """Start the query; each micro-batch appends its receipts and then updates the counts."""
    target.create(MONITOR_TABLE, MONITOR_SCHEMA)
    arrivals_df = stream.select(
        *ROW_KEY_COLUMNS,
        "record_source",
        F.to_date("arrived_at").alias("arrival_day"),
        is_late().alias("is_late"),
        has_missing_business_key().alias("is_unkeyed"),
    )
    return follow(arrivals_df, target, MONITOR_TABLE, _process_batch, trigger_interval)


def read_daily_counts(target: Warehouse) -> DataFrame:
    """Read the counts per source and arrival day, as of the last micro-batch."""
    return (
        target.read(MONITOR_TABLE)
        .groupBy(*DAILY_GROUP_COLUMNS)
        .agg(
            *partial_sums(*COUNT_COLUMNS),
            F.count("*").alias("deliveries"),
            F.min("load_date").alias("oldest_load_date"),
        )
    )


def _process_batch(batch: DataFrame, target: Warehouse, step: str) -> None:
    row_count = F.col("copies")
    is_first = F.col("is_first")
    counts_df = target.append(
        RECEIPTS_TABLE, _build_receipts(batch, target), step
    ).select(
        *DAILY_GROUP_COLUMNS,
        "load_date",
        row_count.alias("received_rows"),
        (row_count - is_first.cast("int")).alias("repeated_rows"),
        (is_first & F.col("is_late")).cast("int").alias("late_rows"),
        (is_first & F.col("is_unkeyed")).cast("int").alias("unkeyed_rows"),
    )
    grouped_by_delivery = (
        target.read(MONITOR_TABLE)
        .unionByName(counts_df)
        .groupBy(*DAILY_GROUP_COLUMNS, "load_date")
    )
    target.replace(
        MONITOR_TABLE, grouped_by_delivery.agg(*partial_sums(*COUNT_COLUMNS)), step
    )


def _build_receipts(batch: DataFrame, target: Warehouse) -> DataFrame:
    """Deduplicate the batch and flag first occurrences, checking only the same days' receipts."""
    receipts_df = batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))
    if not target.writes(RECEIPTS_TABLE):
        return receipts_df.withColumn("is_first", F.lit(True))
    [previous_receipts_df] = filter_by_keys(
        [target.read(RECEIPTS_TABLE).filter("is_first")], batch, "arrival_day"
    )
    seen_keys_df = previous_receipts_df.select(
        *ROW_KEY_COLUMNS, F.lit(True).alias("was_seen")
    )
    is_first = F.isnull("was_seen").alias("is_first")
    return receipts_df.join(seen_keys_df, ROW_KEY_COLUMNS, "left").select(
        *receipts_df.columns, is_first
    )
