"""Input size estimates used to choose join strategies and partition counts."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN_SIZE = 2**63 - 1
MIN_BYTES_PER_TASK = 256 * 1024
BYTES_PER_SORT = 32 * 1024 * 1024
ROWS_PER_SORT = 500_000


def stored_bytes(rows: DataFrame) -> float:
    """Return the total size of a DataFrame's source tables in bytes, or infinity if unknown.

    Does not trigger a job. The result is an upper bound for filters, aggregations and one-to-one
    joins, whereas Spark's own estimate for a join is the product of its input sizes.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    total = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return math.inf if total >= UNKNOWN_SIZE else total


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    threshold = _get_bytes_config(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return stored_bytes(rows) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame `is_small`; otherwise the join uses a shuffle."""
    return F.broadcast(rows) if is_small(rows) else rows


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int:
    """Return a partition count for shuffles Spark must not coalesce: one per core if `is_small`."""
    spark = rows.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small(rows)
        else shuffle_partitions(spark)
    )


def sort_task_count(
    inputs: Sequence[DataFrame], multiple_of: int = 1, row_count: int = 0
) -> int:
    """Return a task count that uses all cores and sorts in memory, regardless of shuffle size.

    Pass `row_count` for inputs without hash columns, whose files can compress to almost nothing.
    """
    spark = inputs[0].sparkSession
    size = sum(map(stored_bytes, inputs))
    if math.isinf(size):
        tasks = shuffle_partitions(spark)
    else:
        parallelism = min(
            spark.sparkContext.defaultParallelism, size / MIN_BYTES_PER_TASK
        )
        tasks = max(1, parallelism, size / BYTES_PER_SORT)
    tasks = max(tasks, row_count / ROWS_PER_SORT)
    return multiple_of * math.ceil(tasks / multiple_of)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input smaller than one file split so that hashing uses multiple cores.

    Larger inputs are returned unchanged because they are already scanned in parallel.
    """
    spark = rows.sparkSession
    size = stored_bytes(rows)
    if size > _get_bytes_config(spark, "spark.sql.files.maxPartitionBytes"):
        return rows
    tasks = min(spark.sparkContext.defaultParallelism, int(size // MIN_BYTES_PER_TASK))
    return (
        rows.repartition(tasks)
        if tasks > 2 * max(_count_input_parts(rows), 1)
        else rows
    )


def _count_input_parts(rows: DataFrame) -> int:
    """Count input files, or partitions for a streaming micro-batch, which exposes no file names."""
    is_micro_batch = rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRDD"
    return rows.rdd.getNumPartitions() if is_micro_batch else len(rows.inputFiles())


def _get_bytes_config(spark: SparkSession, config_key: str) -> int:
    raw_value = spark.conf.get(config_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", raw_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
