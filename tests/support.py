"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import hashlib
import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultwright.operators import joins, pairs, skew, validity
from vaultwright.session import settings
from vaultwright.sources.warehouse import Warehouse

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string such as 'id int, name string'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(rows))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with settings(rows.sparkSession, NO_COALESCING):
        partition_sizes = to_multiset(rows.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def read_all_files(folder: str) -> dict[Path, bytes]:
    """Recursively read all files in a folder and return their contents by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def md5_key(*parts: object) -> str:
    """Compute the MD5 hash key of the given values without Spark."""
    tokens = (
        "<NULL>" if part is None else str(part).strip(" ").upper() for part in parts
    )
    return hashlib.md5("^^".join(tokens).encode()).hexdigest()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(
    statement: str, folder: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data folder and return its schema (as Spark `dtypes`) and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result: DataFrame, statement: str, folder: str | Path) -> None:
    """Assert schema and rows match the query, ignoring row order. Only doubles use a tolerance."""
    expected_dtypes, expected = run_sql(statement, folder)
    float_indices = [
        index for index, (_, dtype) in enumerate(result.dtypes) if dtype == "double"
    ]

    def mask_floats(row: tuple) -> tuple:
        return tuple(
            value is None if index in float_indices else value
            for index, value in enumerate(row)
        )

    actual = result.collect()
    actual_keys = to_multiset(map(mask_floats, actual))
    expected_keys = to_multiset(map(mask_floats, expected))
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    expected_by_key = (
        {mask_floats(row): row for row in expected} if float_indices else {}
    )
    for row in actual:
        for index in float_indices:
            if row[index] is not None:
                expected_value = expected_by_key[mask_floats(row)][index]
                assert math.isclose(
                    row[index], expected_value, rel_tol=1e-7, abs_tol=1e-9
                ), (row, expected_value)
    assert result.dtypes == expected_dtypes, set(result.dtypes) ^ set(expected_dtypes)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so small inputs use the query plans for large, skewed data."""
    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST):
        patch.setattr(skew, "HOT_SHARE_OF_A_TASK", 0)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        patch.setattr(skew, "MAX_HOT_KEYS", 12)
        patch.setattr(joins, "MAX_FILTER_KEYS", 2)
        patch.setattr(pairs, "ITEMS_PER_BLOCK", 2)
        patch.setattr(skew, "LONG_HISTORY", 4)
        patch.setattr(validity, "MAX_PACKED_VERSIONS", 3)
        yield


def count_scanned_rows(rows: DataFrame) -> int:
    """Count the rows output by a DataFrame's scans after file, row group and page pruning."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = rows.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "Scan" in s.nodeName()
    )


@contextmanager
def actions(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record the DataFrame of each write, checkpoint, collect, count or isEmpty in the block."""
    df_class, recorded_dfs = type(spark.range(0)), []

    def record_calls(action: Callable) -> Callable:
        def wrapper(rows: DataFrame):
            recorded_dfs.append(rows)
            return action(rows)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_calls(df_class.write.fget)))
        for name in ("checkpoint", "collect", "count", "isEmpty"):
            patch.setattr(df_class, name, record_calls(getattr(df_class, name)))
        yield recorded_dfs


def filter_by_input_path(dfs: Iterable[DataFrame], path_part: str) -> list[DataFrame]:
    """Return the DataFrames with an input file whose path contains `path_part`."""
    return [df for df in dfs if any(path_part in path for path in df.inputFiles())]


@contextmanager
def crash_before_writing(doomed: str) -> Iterator[None]:
    """Raise `SimulatedCrash` on any write to table `doomed` and assert the block fails with it."""
    original_write = Warehouse._write

    def write_or_crash(warehouse: Warehouse, table: str, *args, **kwargs) -> DataFrame:
        if table == doomed:
            raise SimulatedCrash(f"killed before {table}")
        return original_write(warehouse, table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed before"
    ):
        patch.setattr(Warehouse, "_write", write_or_crash)
        yield
