"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vaultwright.sources.files import Folder

Result = TypeVar("Result")

# Stack of active scratch scopes, innermost last. Each lists the folders to delete on exit.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, which are not required to use it."""
    builder = SparkSession.builder.appName("vaultwright")
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder inside the shared one that `spark.checkpoint.dir` points to.

    Only a local session falls back to a temporary folder: on a cluster, files on one machine
    would be out of the other executors' reach and lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, *, keep: bool = False, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the result a known
    size. Inside a `scratch_scope`, the table is deleted when that scope exits. With `keep=True`,
    it outlives the current scope and is cleaned up by the enclosing scope, if there is one.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    if scopes := _scopes.get()[: -1 if keep else None]:
        scopes[-1].append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame in Spark's row format.

    This is cheaper than `materialize` for array columns, but the result is always read in full.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    checkpointed = rows.checkpoint()
    if scopes := _scopes.get():
        scopes[-1].append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables written inside the block and delete only those on exit."""
    scratch_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), scratch_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in scratch_paths:
            Folder(spark, path).remove()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope with low-resource settings for processing large rows.

    Each step's shuffle files are deleted as soon as its table is written, and Python workers
    receive small Arrow batches.
    """
    with scratch_scope(spark), settings(spark, LOW_RESOURCE_SETTINGS):
        yield


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, wait for all to finish and raise the first failure."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]
