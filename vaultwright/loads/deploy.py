"""Deploy a vault to the session catalog so that users and tools can query it with SQL."""

from __future__ import annotations

import math
import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.functions.hashing import create_hash_functions
from vaultwright.loads.sql_views import create_views
from vaultwright.operators.gather import repartition_by_key
from vaultwright.operators.sizing import is_small, shuffle_partitions, stored_bytes
from vaultwright.operators.skew import find_hot_keys, may_have_long_histories
from vaultwright.plans.model import Satellite, Table
from vaultwright.plans.retail import TABLES
from vaultwright.session import run_concurrently
from vaultwright.sources.warehouse import COMPRESSION
from vaultwright.vault import Vault

BYTES_PER_BUCKET = 256 * 1024 * 1024
BYTES_WORTH_A_BUCKET = 1024 * 1024
MAX_BUCKETS = 2**16


def deploy(vault: Vault, schema: str, folder: str) -> Vault:
    """Create the schema, tables, views and hash functions, load them and return the deployed vault.

    Tables are bucketed by hash key, so a hub or link joins its satellites without a shuffle.
    Data is written to new subdirectories of `folder`, and table locations are switched once all ten
    writes complete. Redeploying thus replaces the data, and a failed write leaves the old data.
    """
    if not re.fullmatch(r"\w+", schema):
        raise ValueError(f"{schema!r} is not a schema name")
    spark = vault.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder", {"folder": folder}
    )
    buckets = _choose_bucket_count(
        spark, max(stored_bytes(vault.stored(table)) for table in TABLES)
    )

    def create_and_write_table(table: Table) -> str:
        _create_table(spark, table, schema, folder, buckets)
        return _write_buckets(vault, table, schema, folder)

    locations = run_concurrently(
        spark, [partial(create_and_write_table, table) for table in TABLES]
    )
    for table, location in zip(TABLES, locations):
        name = storage_table(spark, schema, table)
        spark.sql(f"ALTER TABLE {name} SET LOCATION :rows", {"rows": location})

    create_hash_functions(spark, schema)
    create_views(spark, schema)
    return Vault.from_catalog(spark, schema)


def storage_table(spark: SparkSession, schema: str, table: Table) -> str:
    """Return the name of a vault table's backing table, which `loads.deployed` wraps in a view."""
    revisions = f"{schema}.{table.name}_revisions"
    return (
        revisions if spark.catalog.tableExists(revisions) else f"{schema}.{table.name}"
    )


def get_bucket_count(spark: SparkSession, schema: str, table: Table) -> int:
    """Return the number of buckets that a table was created with."""
    name = storage_table(spark, schema, table)
    return int(spark.sql(f"SHOW TBLPROPERTIES {name} (buckets)").first()["value"])


def repartition_by_bucket(
    rows: DataFrame, table: Table, buckets: int, profile: DataFrame
) -> DataFrame:
    """Repartition to one task per bucket. Hot keys are salted across tasks, each adding a file."""
    partition_key = F.hash(table.key).cast("bigint")
    if isinstance(table, Satellite) and may_have_long_histories(profile):
        hot_keys = find_hot_keys(profile, [table.key])
        partition_key = (
            partition_key + hot_keys.salt("load_date") if hot_keys else partition_key
        )
    return rows.repartitionById(
        buckets, F.pmod(partition_key, F.lit(buckets)).cast("int")
    )


def _create_table(
    spark: SparkSession, table: Table, schema: str, folder: str, buckets: int
) -> None:
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {storage_table(spark, schema, table)} ({columns}) USING parquet
        OPTIONS (compression '{COMPRESSION}')
        CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {buckets} BUCKETS
        COMMENT :description LOCATION :location TBLPROPERTIES (buckets = {buckets})
        """,
        {"description": table.description, "location": f"{folder}/{table.name}/empty"},
    )


def _write_buckets(vault: Vault, table: Table, schema: str, folder: str) -> str:
    """Write a table's rows to a new directory and return its path.

    Spark only writes buckets through the catalog, hence the temporary external table. A large
    table without hot keys is deduplicated after the bucketing shuffle.
    """
    buckets = get_bucket_count(vault.spark, schema, table)
    rows = vault.stored(table)
    if is_small(rows) or find_hot_keys(rows, [table.key]):
        rows = repartition_by_bucket(vault.rows(table), table, buckets, rows)
    else:
        rows = repartition_by_key(
            rows, table.key, table.hashes, buckets
        ).dropDuplicates(table.primary_key)
    suffix = uuid.uuid4().hex
    temp_table = f"{schema}.{table.name}_{suffix}"
    location = f"{folder}/{table.name}/rows-{suffix}"
    writer = rows.write.bucketBy(buckets, table.key).sortBy(table.key)
    writer.saveAsTable(
        temp_table, format="parquet", path=location, compression=COMPRESSION
    )
    vault.spark.sql(f"DROP TABLE {temp_table}")
    return location


def _choose_bucket_count(spark: SparkSession, largest_table: float) -> int:
    """Choose a power of two that limits bucket file size and, given enough data, uses all cores."""
    if math.isinf(largest_table):
        return min(shuffle_partitions(spark), MAX_BUCKETS)
    parallelism = min(
        spark.sparkContext.defaultParallelism, largest_table / BYTES_WORTH_A_BUCKET
    )
    target_buckets = max(1, parallelism, largest_table / BYTES_PER_BUCKET)
    return min(2 ** round(math.log2(target_buckets)), MAX_BUCKETS)
