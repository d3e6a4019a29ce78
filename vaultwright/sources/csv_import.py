"""Import the sales extract and the order deliveries from CSV into staging tables.

Files are UTF-8 with a header. Fields are quoted as needed, and embedded quotes are escaped by
doubling. An unquoted empty field is null, whereas a quoted one is an empty string. A header
mismatch or a malformed record fails the import and leaves the staging table unchanged.

Quoted fields may contain line breaks, so files are not splittable: large inputs should be
delivered as multiple files. Compressed files such as `orders.csv.gz` are supported.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vaultwright.functions.columns import timestamp_ntz_literal
from vaultwright.operators.frames import union_all
from vaultwright.operators.sizing import broadcast_if_small
from vaultwright.session import materialize
from vaultwright.sources.files import Folder
from vaultwright.sources.staging import (
    EXTRACT_SCHEMA,
    EXTRACT_TABLE,
    FEED_SCHEMA,
    FEED_TABLE,
    ORDER_FILE_SCHEMA,
)
from vaultwright.sources.warehouse import Warehouse

# Extract file header, in EXTRACT_SCHEMA column order.
EXTRACT_HEADER = (
    "Ship Mode",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Category",
    "Sub-Category",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)

# Order file header, in ORDER_FILE_SCHEMA column order. The schema's field names are also accepted.
ORDER_FILE_HEADER = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}
DELIVERY_METADATA_COLUMNS = ("record_source", "load_date")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def import_extract(folder: str, staging: Warehouse) -> DataFrame:
    """Overwrite the staged extract with the CSV files in a folder and return the table's rows."""
    extract_df = _read_csv_strict(
        staging.spark, folder, _rename_schema_fields(EXTRACT_SCHEMA, EXTRACT_HEADER)
    )
    return staging.replace(EXTRACT_TABLE, extract_df.toDF(*EXTRACT_SCHEMA.names))


def import_deliveries(folder: str, staging: Warehouse) -> DataFrame:
    """Append all new deliveries to the staged feed and return the table's rows.

    A delivery is a complete partition folder `record_source=<source>/load_date=<timestamp>` of
    order files, in Spark's `partitionBy` layout. The source is URL-encoded first, so any name is
    valid on any file system. The arrival time is the latest file modification time (UTC), unless
    the files are in an `arrived_at=<timestamp>` subpartition, which allows later redelivery.

    Imported deliveries are identified from the staging table itself. Only new deliveries are
    collected to the driver, and partition pruning skips the files of the others.
    """
    spark = staging.spark
    input_folder = Folder(staging.spark, folder)
    staging.create(FEED_TABLE, FEED_SCHEMA)
    if input_folder.exists(".") and not input_folder.matching("[^_.]*"):
        return staging.read(FEED_TABLE)
    partition_cols = [
        *DELIVERY_METADATA_COLUMNS,
        *(["arrived_at"] if input_folder.matching("*/*/arrived_at=*") else []),
    ]
    pending_df = _list_deliveries(spark, folder, partition_cols).join(
        staging.read(FEED_TABLE).select(*partition_cols).distinct(),
        partition_cols,
        "left_anti",
    )
    pending_df = materialize(pending_df, "deliveries")

    deliveries_by_header = defaultdict(list)
    for delivery_id, path in pending_df.select("delivery", "first_file").collect():
        uses_schema_names = b"row_id" in input_folder.read_start(path, 16).lower()
        deliveries_by_header[
            tuple(ORDER_FILE_SCHEMA.names) if uses_schema_names else ORDER_FILE_HEADER
        ].append(delivery_id)

    def read_deliveries(header: Sequence[str], delivery_ids: list[str]) -> DataFrame:
        schema = StructType(
            [
                *_rename_schema_fields(ORDER_FILE_SCHEMA, header),
                *_string_fields(partition_cols),
            ]
        )
        records_df = _read_csv_strict(spark, folder, schema).toDF(
            *ORDER_FILE_SCHEMA.names, *partition_cols
        )
        keyed_df = records_df.withColumn(
            "delivery", F.concat_ws("/", *partition_cols)
        ).drop(*partition_cols)
        return keyed_df.filter(F.col("delivery").isin(delivery_ids))

    if deliveries_by_header:
        records_df = union_all(
            read_deliveries(*group) for group in deliveries_by_header.items()
        )
        enriched_df = records_df.join(broadcast_if_small(pending_df), "delivery")
        staging.append(FEED_TABLE, enriched_df.select(*FEED_SCHEMA.names))
    return staging.read(FEED_TABLE)


def _list_deliveries(
    spark: SparkSession, folder: str, partition_cols: Sequence[str]
) -> DataFrame:
    """List each `delivery` with its `first_file` and typed load metadata, without opening files."""
    listing_schema = StructType(
        [*StructType.fromDDL(BINARY_FILE_SCHEMA), *_string_fields(partition_cols)]
    )
    files_df = spark.read.load(folder, "binaryFile", listing_schema)
    last_modified_micros = F.unix_micros(F.max("modificationTime"))
    metadata_exprs = {
        "delivery": F.concat_ws("/", *partition_cols),
        "first_file": F.min("path"),
        "record_source": F.url_decode(F.coalesce("record_source", F.lit(""))),
        "arrived_at": F.timestamp_add(
            "MICROSECOND",
            last_modified_micros,
            timestamp_ntz_literal(datetime(1970, 1, 1)),
        ),
    }
    for name in partition_cols[1:]:
        invalid_timestamp_error = F.raise_error(
            f"a delivery folder has no valid {name}"
        )
        metadata_exprs[name] = F.coalesce(
            F.col(name).try_cast("timestamp_ntz"), invalid_timestamp_error
        )
    metadata_struct = F.struct(
        *(expr.alias(name) for name, expr in metadata_exprs.items())
    )
    return (
        files_df.groupBy(*partition_cols)
        .agg(metadata_struct.alias("described"))
        .select("described.*")
    )


def _rename_schema_fields(schema: StructType, header: Sequence[str]) -> StructType:
    fields = zip(header, schema, strict=True)
    return StructType([StructField(name, field.dataType) for name, field in fields])


def _string_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _read_csv_strict(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    # Spark reads any field equal to `nullValue` as null, which by default includes quoted empty
    # strings. A random sentinel ensures that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        enableDateTimeParsingFallback=False,
    )
    return reader.csv(folder)
