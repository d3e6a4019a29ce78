"""Helpers for running NumPy code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultwright.llm.ragged import lengths_to_bounds, is_run_start
from vaultwright.session import new_scratch_path
from vaultwright.sources.files import Folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

BATCH_BYTES = 2 * 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_path(spark, "library")
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    Folder(spark, folder).write_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as 'id long, name string' to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], output_ddl: str
) -> Callable[..., Column]:
    """Wrap a batch function in an Arrow UDF that returns one struct per input row.

    `func` receives the texts and any additional arguments as Arrow arrays.
    """
    ship_library(spark)
    schema = arrow_schema(output_ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns)) for chunk in _cuts(columns[0])
        )
        structs = [
            pa.record_batch(result).cast(schema).to_struct_array() for result in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(apply, StructType.fromDDL(output_ddl))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Apply `func` to batches with a `text` column, producing any number of rows per batch."""
    ship_library(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(func(batch)).cast(schema)

    return df.mapInArrow(apply, output_ddl)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `BATCH_BYTES` plus one full `text`."""
    return (batch[chunk] for batch in batches for chunk in _cuts(batch["text"]))


def _cuts(texts: pa.Array) -> list[slice]:
    byte_offsets = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(is_run_start(byte_offsets // BATCH_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]
