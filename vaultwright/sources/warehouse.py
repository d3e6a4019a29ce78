"""Parquet table storage that failed or retried jobs cannot corrupt.

Plain Parquet supports neither row updates nor atomic table replacement, so files are immutable.
Each write goes to a new numbered subfolder of its table and is committed once Spark has written
the `_SUCCESS` marker:

    sat_order/_schema.json
    sat_order/000001-replace-3f9c0a1e-monday/
    sat_order/000002-upsert-b27d44c0-tuesday/

An optional step name, such as `monday`, makes a write idempotent per table: rerunning the step only
returns the rows originally written. Each table supports a single writer at a time.

The file layout enables data skipping in place of indexes. String IDs in vault tables get Parquet
Bloom filters, and history tables (with a `load_end_date`) are partitioned by `is_open`.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vaultwright.functions.hashing import pack_hash
from vaultwright.functions.periods import is_open
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import stored_bytes
from vaultwright.session import materialize, run_concurrently, new_scratch_path
from vaultwright.sources.files import Folder

MAX_UPSERTS = 16
REWRITE_SHARE = 0.25
VAULT_TABLES = ("hub", "link", "sat")
PLAIN_WRITES = "plain writes"
# Snappy, the default, only compresses repeated sequences, so it cannot shrink hex-encoded hashes.
COMPRESSION = "zstd"


class TableCommit(NamedTuple):
    """Metadata for one committed write, parsed from its subfolder name."""

    number: int
    mode: str
    attempt: str
    step: str
    path: str

    @property
    def is_upsert(self) -> bool:
        """Whether this commit replaces some rows of earlier commits."""
        return self.mode in ("upsert", "fold")


class Warehouse:
    """The tables under `root`. Writes are eager and return their rows, read back from storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Folder(spark, self.root)

    @classmethod
    def at(cls, spark: SparkSession, root: str = "") -> Warehouse:
        """Open the warehouse at `root`, defaulting to an empty one in the shared scratch space."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def exists(self, table: str) -> bool:
        """Return whether a table has been created."""
        return self.files.exists(f"{table}/_schema.json")

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was created with."""
        return StructType.fromJson(
            json.loads(self.files.read_text(f"{table}/_schema.json"))
        )

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table. If it exists, it must have the same columns and types."""
        if not self.exists(table):
            self.files.write_text(f"{table}/_schema.json", schema.json())
        elif (
            existing_schema := self.schema(table).simpleString()
        ) != schema.simpleString():
            raise ValueError(
                f"{table} is declared as {existing_schema}, not {schema.simpleString()}"
            )

    def claim(self, table: str, owner: str) -> None:
        """Reserve a table for one load strategy to prevent conflicting writes from another."""
        if not self.files.exists(f"{table}/_owner"):
            self.files.write_text(
                f"{table}/_owner", PLAIN_WRITES if self.writes(table) else owner
            )
        if (current_owner := self.files.read_text(f"{table}/_owner")) != owner:
            raise ValueError(
                f"{table} is loaded by {current_owner}, so it cannot take {owner}"
            )

    def writes(self, table: str) -> list[TableCommit]:
        """List a table's commits, oldest first. The same commits always yield the same rows."""
        commits = []
        for marker in self.files.matching(f"{table}/[0-9]*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            number, mode, attempt, *step = path.rpartition("/")[2].split("-", 3)
            if mode != "joint" or self.is_marked(f"joint-{attempt}"):
                commits.append(
                    TableCommit(int(number), mode, attempt, "".join(step), path)
                )
        return sorted(commits)

    def has_step(self, table: str, step: str) -> bool:
        """Return whether a step has been committed to a table."""
        return any(commit.step == step for commit in self.writes(table))

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        for_keys: DataFrame | None = None,
        open_only: bool = False,
    ) -> DataFrame:
        """Read the current snapshot of a table.

        Args:
            table: the table name.
            schema: the columns to read; columns missing from the table are null.
            for_keys: the distinct keys to read. Rows for other keys may be omitted, which
                avoids merging upserts across the whole table.
            open_only: read only the open rows of a history table.
        """
        schema = schema or self.schema(table)
        return self._resolved(self.live_writes(table), schema, for_keys, open_only)

    def read_packed(
        self, table: str, schema: StructType, hashes: Sequence[str]
    ) -> DataFrame:
        """Read a table, applying `pack_hash` to the `hashes` columns before any shuffle."""
        return self._resolved(self.live_writes(table), schema, hashes=hashes)

    def read_other_steps(self, table: str, step: str) -> DataFrame:
        """Read an append-only table, excluding the rows written by `step`."""
        other_commits = [
            commit for commit in self.live_writes(table) if commit.step != step
        ]
        return self._scan(other_commits, self.schema(table))

    def read_unresolved(self, table: str, open_only: bool = False) -> DataFrame:
        """Read rows with their `_write` commit numbers, including rows superseded by upserts."""
        return self._numbered(self.live_writes(table), self.schema(table), open_only)

    def append(
        self, table: str, rows: DataFrame, step: str = "", tag: str = ""
    ) -> DataFrame:
        """Append rows to a table.

        `tag` names a partition column that is not in the table schema. It is included in the
        returned rows, so a job can report its changes without recomputing them.
        """
        return self._write(table, rows, "append", step, tag)

    def append_unseen(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a log table, skipping those already written by an earlier job."""
        return self.append(
            table, rows.exceptAll(self.read(table)) if self.exists(table) else rows
        )

    def replace(
        self, table: str, rows: DataFrame, step: str = "", tag: str = ""
    ) -> DataFrame:
        """Replace the table's contents with `rows`."""
        return self._write(table, rows, "replace", step, tag)

    def upsert(
        self, table: str, rows: DataFrame, step: str = "", tag: str = ""
    ) -> DataFrame:
        """Upsert `rows`, using the first column as the key.

        History tables retain a key's rows that were loaded before all of its new rows. Once there
        are more than `MAX_UPSERTS` upsert commits, they are compacted into one. The whole table is
        rewritten only when their size reaches `REWRITE_SHARE` of the base commit.
        """
        written_df = self._write(
            table, rows, "upsert" if self.writes(table) else "replace", step, tag
        )
        base_commit, *delta_commits = self.live_writes(table)
        if len(delta_commits) > MAX_UPSERTS:
            schema = self.schema(table)
            sizes = [
                stored_bytes(self._scan(commits, schema))
                for commits in (delta_commits, [base_commit])
            ]
            if sizes[0] < REWRITE_SHARE * sizes[1] and all(
                commit.is_upsert for commit in delta_commits
            ):
                self._write(table, self._resolved(delta_commits, schema), "fold")
            else:
                self.replace(table, self.read(table))
        return written_df

    def replace_together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and commit them atomically."""
        attempt = _new_attempt_id()
        jobs = [
            partial(self._write, *table, "joint", attempt=attempt)
            for table in tables.items()
        ]
        written_dfs = run_concurrently(self.spark, jobs)
        self.mark(f"joint-{attempt}")
        return dict(zip(tables, written_dfs))

    def mark(self, name: str) -> None:
        """Write a completion marker for a multi-table operation."""
        self.files.write_text(f"_finished/{_validate_name(name)}", "")

    def is_marked(self, name: str) -> bool:
        """Return whether the named completion marker exists."""
        return self.files.exists(f"_finished/{_validate_name(name)}")

    def unused_folders(self, table: str) -> list[str]:
        """List subfolders of superseded and failed writes, for a retention policy to remove."""
        active_paths = {commit.path for commit in self.live_writes(table)}
        return [
            path
            for path in self.files.matching(f"{table}/[0-9]*")
            if path not in active_paths
        ]

    def live_writes(self, table: str) -> list[TableCommit]:
        """List the commits that make up a table's current snapshot."""
        active_commits: list[TableCommit] = []
        for commit in self.writes(table):
            retained_commits = {
                "replace": [],
                "joint": [],
                "fold": active_commits[:1],
            }.get(commit.mode, active_commits)
            active_commits = [*retained_commits, commit]
        return active_commits

    def _resolved(
        self,
        commits: Sequence[TableCommit],
        schema: StructType,
        for_keys: DataFrame | None = None,
        open_only: bool = False,
        hashes: Sequence[str] = (),
    ) -> DataFrame:
        def pack_hash_columns(rows: DataFrame) -> DataFrame:
            return (
                rows.withColumns({name: pack_hash(name) for name in hashes})
                if hashes
                else rows
            )

        upsert_commits = [commit for commit in commits if commit.is_upsert]
        if not upsert_commits:
            return pack_hash_columns(self._scan(commits, schema, open_only))

        key = schema.names[0]
        load_time = F.col("load_date") if _is_history_schema(schema) else F.lit(0)
        rows = pack_hash_columns(self._numbered(commits, schema, open_only))
        upserts_df = pack_hash_columns(self._numbered(upsert_commits, schema))
        if for_keys is not None:
            rows = materialize(lookup_join(rows, for_keys, key, "left_semi"), "wanted")
            upserts_df = lookup_join(upserts_df, for_keys, key, "left_semi")
        commit_cutoffs = F.array(
            *(_replacement_cutoff(commit, load_time) for commit in upsert_commits)
        )
        cutoffs_df = upserts_df.groupBy(key).agg(
            F.array_compact(commit_cutoffs).alias("_cuts")
        )
        is_replaced = F.exists(
            "_cuts",
            lambda cutoff: (cutoff["_write"] > F.col("_write"))
            & (cutoff.since <= load_time),
        )
        rows = lookup_join(rows, cutoffs_df, key, "left")
        return rows.filter(F.isnull("_cuts") | ~is_replaced).select(*schema.names)

    def _numbered(
        self,
        commits: Sequence[TableCommit],
        schema: StructType,
        open_only: bool = False,
    ) -> DataFrame:
        return union_all(
            self._scan([commit], schema, open_only).withColumn(
                "_write", F.lit(commit.number)
            )
            for commit in commits
        )

    def _scan(
        self,
        commits: Sequence[TableCommit],
        schema: StructType,
        open_only: bool = False,
    ) -> DataFrame:
        paths = [commit.path for commit in commits]
        if open_only:
            folders = (Folder(self.spark, path) for path in paths)
            paths = [
                path for folder in folders for path in folder.matching("is_open=true")
            ]
        rows = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return rows if paths else rows.filter("false")

    def _write(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        step: str = "",
        tag: str = "",
        attempt: str = "",
    ) -> DataFrame:
        self.create(
            table, StructType([field for field in rows.schema if field.name != tag])
        )
        commits = self.writes(table)
        path = next(
            (commit.path for commit in commits if step and commit.step == step), None
        )
        if path is None:
            number = commits[-1].number + 1 if commits else 1
            path = (
                f"{self.root}/{table}/{number:06}-{mode}-{attempt or _new_attempt_id()}"
            )
            path += f"-{_validate_name(step)}" if step else ""
            _write_files(
                rows, path, [tag] if tag else [], table.startswith(VAULT_TABLES)
            )
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _is_history_schema(schema: StructType) -> bool:
    return {"load_date", "load_end_date"} <= set(schema.names)


def _replacement_cutoff(commit: TableCommit, load_time: Column) -> Column:
    """Aggregate the cutoff from which a commit replaces a key's rows; null if it lacks the key."""
    is_in_commit = F.col("_write") == commit.number
    cutoff_time = F.min(F.when(is_in_commit, load_time)).alias("since")
    return F.when(
        F.bool_or(is_in_commit),
        F.struct(F.lit(commit.number).alias("_write"), cutoff_time),
    )


def _write_files(
    rows: DataFrame, path: str, partition_cols: list[str], use_bloom_filters: bool
) -> None:
    id_cols = [
        f.name
        for f in rows.schema
        if f.name.endswith("_id") and f.dataType == StringType()
    ]
    enabled_options = [
        "mapreduce.fileoutputcommitter.marksuccessfuljobs",
        "parquet.bloom.filter.adaptive.enabled",
        *(
            f"parquet.bloom.filter.enabled#{name}"
            for name in id_cols
            if use_bloom_filters
        ),
    ]
    if _is_history_schema(rows.schema):
        rows, partition_cols = rows.withColumn("is_open", is_open()), [
            "is_open",
            *partition_cols,
        ]
    writer = rows.write.options(**dict.fromkeys(enabled_options, True))
    writer.parquet(path, partitionBy=partition_cols, compression=COMPRESSION)


def _new_attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name
