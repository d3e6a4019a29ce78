"""The two staging tables: the flat sales extract and the order feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultwright.functions.numbers import parse_number
from vaultwright.sources.warehouse import Warehouse

EXTRACT_TABLE = "sales_extract"
FEED_TABLE = "order_feed"

# Measures are staged as strings and parsed into these types.
MEASURE_TYPES = {
    "sales": DecimalType(15, 2),
    "quantity": IntegerType(),
    "discount": DecimalType(5, 4),
    "profit": DecimalType(15, 2),
}
# Only the discount is bounded: it is a fraction of the list price.
MEASURE_RANGES = {"discount": (0, 1)}


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# One row per order line, without IDs or dates.
EXTRACT_SCHEMA = StructType(
    [
        *_string_fields("ship_mode", "segment", "country", "city", "state"),
        StructField("postal_code", IntegerType()),
        *_string_fields("region", "category", "sub_category", *MEASURE_TYPES),
    ]
)

# The full order file. A redelivered order line reappears with the same row_id.
ORDER_FILE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        *_string_fields("ship_mode", "customer_id", "customer_name", "segment"),
        *_string_fields("country", "city", "state", "postal_code", "region"),
        *_string_fields(
            "product_id", "category", "sub_category", "product_name", *MEASURE_TYPES
        ),
    ]
)

# Order file rows plus load metadata. Rows with the same row_id and load_date are duplicates.
FEED_SCHEMA = StructType(
    [
        *ORDER_FILE_SCHEMA,
        StructField("load_date", TimestampNTZType()),
        StructField("record_source", StringType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)


def measure(name: str) -> Column:
    """Parse a staged measure into its numeric type, returning null if it is invalid."""
    return parse_number(name, MEASURE_TYPES[name])


def is_late() -> Column:
    """Return whether a feed row arrived more than 24 hours after its `load_date`."""
    return F.expr("(arrived_at > load_date + INTERVAL 24 HOURS) IS TRUE")


def has_missing_business_key() -> Column:
    """Return whether a feed row has a null order, customer or product ID."""
    return F.isnull("order_id") | F.isnull("customer_id") | F.isnull("product_id")


def read_table(
    folder: Warehouse, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a warehouse table from a data folder, falling back to `<name>.parquet`."""
    parquet_name = f"{name}.parquet"
    if folder.writes(name) or (
        folder.exists(name) and not folder.files.exists(parquet_name)
    ):
        return folder.read(name, schema)
    return folder.spark.read.load(f"{folder.root}/{parquet_name}", "parquet", schema)


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales extract from a data folder."""
    return read_table(Warehouse(spark, folder), EXTRACT_TABLE, EXTRACT_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order feed from a data folder."""
    return read_table(Warehouse(spark, folder), FEED_TABLE, FEED_SCHEMA)
