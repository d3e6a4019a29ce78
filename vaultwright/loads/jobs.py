"""Load job entry points. Each runs on a data folder with one `<table>.parquet` per input.

Inputs are never modified. Each job writes to `target`, which defaults to a new folder in the shared
scratch space, and returns a result based on the written data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.functions.hashing import build_hash_input
from vaultwright.loads import extensions, extract, feed
from vaultwright.loads.backfill import backfill
from vaultwright.loads.counts import describe_tables
from vaultwright.loads.declared import load_declared
from vaultwright.loads.deliveries import load_deliveries
from vaultwright.loads.deploy import deploy
from vaultwright.loads.deployed import merge_into_schema, schema_folder
from vaultwright.loads.merge import append_delta, merge_into
from vaultwright.loads.stage import Stage
from vaultwright.operators.frames import union_all
from vaultwright.operators.numbering import number_rows_by_content
from vaultwright.plans import retail
from vaultwright.plans.declaration import read_declaration
from vaultwright.plans.model import Table
from vaultwright.reports import sales, views
from vaultwright.session import new_scratch_path
from vaultwright.sources.staging import read_extract, read_feed, read_table
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

EXTRACT_LOAD_DATE = datetime(2024, 1, 1)
EXTRACT_SOURCE = "sales_extract"
SECOND_RUN_FROM = datetime(2024, 7, 1)


def extract_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the three business keys and their hash keys for every row of the extract."""
    return extract.hashed_business_keys(read_extract(spark, folder))


def extract_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number the extract's rows by content only, so numbering is deterministic across reloads."""
    return number_rows_by_content(read_extract(spark, folder))


def extract_hub_customer(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the customer hub from the extract: one row per segment and location."""
    return _load_extract_table(spark, folder, target, retail.HUB_CUSTOMER)


def extract_hub_product(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the product hub from the extract: one row per category and sub-category."""
    return _load_extract_table(spark, folder, target, retail.HUB_PRODUCT)


def extract_hub_order(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Load the order hub from the extract: one row per ship mode, city and postal code."""
    return _load_extract_table(spark, folder, target, retail.HUB_ORDER)


def extract_link_order_customer(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the order-customer link from the extract: one row per distinct pair."""
    return _load_extract_table(spark, folder, target, retail.LINK_ORDER_CUSTOMER)


def extract_link_order_product(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load one numbered line item per extract row that has an order and a product."""
    return _load_extract_table(spark, folder, target, retail.LINK_ORDER_PRODUCT)


def extract_sat_customer(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the customer satellite from the extract, using the segment as the customer name."""
    return _load_extract_table(spark, folder, target, retail.SAT_CUSTOMER)


def extract_sat_customer_location(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load one location per customer from the extract, keeping the region that sorts first."""
    return _load_extract_table(spark, folder, target, retail.SAT_CUSTOMER_LOCATION)


def extract_sat_product(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the product satellite from the extract, using the sub-category as the product name."""
    return _load_extract_table(spark, folder, target, retail.SAT_PRODUCT)


def extract_sat_order(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Load each order's ship mode from the extract."""
    return _load_extract_table(spark, folder, target, retail.SAT_ORDER)


def extract_sat_order_product(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the extract's line items and return their typed measures joined to the link rows."""
    link = retail.LINK_ORDER_PRODUCT
    satellite = retail.SAT_ORDER_PRODUCT
    vault = _load_extract_vault(spark, folder, target, [link, satellite])
    line_items_df = vault.stored(link).drop("load_date", "record_source")
    return line_items_df.join(vault.stored(satellite), link.key)


def extract_vault_load(
    spark: SparkSession,
    folder: str,
    target: str = "",
    load_date: datetime = EXTRACT_LOAD_DATE,
    record_source: str = EXTRACT_SOURCE,
) -> DataFrame:
    """Load all ten tables, reconcile them with the extract and return their row counts."""
    warehouse = Warehouse.at(spark, target)
    return extract.load_vault(
        read_extract(spark, folder), warehouse, load_date, record_source
    )


def extract_to_category_sales(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the extract into a vault and report sales by category from its order details."""
    vault = _load_extract_vault(spark, folder, target, views.ORDER_DETAIL_TABLES)
    return sales.aggregate_category_totals(views.order_details(vault))


def extract_current_customers(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the extract's customers and return the current-customers view."""
    return views.current_customers(
        _load_extract_vault(spark, folder, target, views.CUSTOMER_TABLES)
    )


def extract_current_orders(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load the extract's orders and customers and return the current-orders view."""
    return views.current_orders(
        _load_extract_vault(spark, folder, target, views.ORDER_TABLES)
    )


def feed_hash_stage(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Write all hub keys, link keys and hash diffs for each distinct feed row."""
    hashed_df = feed.build_hashed_stage(read_feed(spark, folder))
    return Warehouse.at(spark, target).replace("hashed_order_feed", hashed_df)


def feed_vault_initial_load(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Build a vault with full history from the feed and return its row counts."""
    return feed.load_vault(read_feed(spark, folder), Warehouse.at(spark, target))


def feed_vault_merge(
    spark: SparkSession, folder: str, target: str = "", verify: bool = True
) -> DataFrame:
    """Merge the feed into the stored vault and count the rows inserted and closed per table."""
    stored = Vault.from_folder(spark, folder)
    return feed.merge_vault(
        read_feed(spark, folder), stored, Warehouse.at(spark, target), verify
    )


def feed_run_load(
    spark: SparkSession, folder: str, target: str = "", *, run: str
) -> DataFrame:
    """Load the feed as a named, resumable run that may be out of order; return row counts."""
    return feed.load_run(read_feed(spark, folder), Warehouse.at(spark, target), run)


def feed_load_restart(
    spark: SparkSession,
    folder: str,
    target: str = "",
    second_run_from: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Simulate a load that is interrupted, resumed and rerun; return the order history."""
    warehouse = Warehouse.at(spark, target)
    vault = feed.simulate_restart(read_feed(spark, folder), warehouse, second_run_from)
    return vault.stored(retail.SAT_ORDER)


def feed_csv_to_category_sales(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Ingest, validate and load a folder's new CSV deliveries, and report sales by category.

    Categories are returned in normalized form: trimmed, uppercased and with a placeholder for null.
    """
    warehouse = Warehouse.at(spark, target)
    load_deliveries(folder, warehouse)
    details_df = views.order_details(Vault.packed_from(warehouse))
    normalized_columns = {
        name: build_hash_input(name) for name in ("category", "sub_category")
    }
    return sales.aggregate_category_totals(details_df.withColumns(normalized_columns))


def hub_merge(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Merge new customers, products and orders into the stored hubs and return the inserts."""
    return union_all(
        merged_df.filter("action = 'insert'").select(
            F.lit(hub.name).alias("hub"),
            F.col(hub.key).alias("hash_key"),
            F.col(hub.business_key.name).alias("business_key"),
            "load_date",
            "record_source",
        )
        for hub, merged_df in _merge_feed(spark, folder, target, *retail.HUBS).items()
    )


def hub_multi_source(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Build the customer hub from all source systems and track the record sources of each key."""
    sources = [read_feed(spark, folder)]
    return extensions.integrate_sources(
        sources, Warehouse.at(spark, target), retail.HUB_CUSTOMER
    )


def link_order_customer_merge(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Merge the feed's new order-customer pairs into the stored link and return the inserts."""
    return _merge_and_get_inserts(spark, folder, target, retail.LINK_ORDER_CUSTOMER)


def link_order_product_merge(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Merge the feed's new line items into the stored link and return the inserts."""
    return _merge_and_get_inserts(spark, folder, target, retail.LINK_ORDER_PRODUCT)


def sat_customer_delta(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Append the feed's customer name or segment changes to an insert-only change table."""
    satellite = retail.SAT_CUSTOMER
    stored = Vault.from_folder(spark, folder)
    stage = Stage(read_feed(spark, folder), retail.FEED_PLAN.into(satellite))
    return append_delta(Warehouse.at(spark, target), stage, satellite, stored)


def sat_customer_location_merge(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Merge the feed's customer location changes into the satellite and return its full history."""
    satellite = retail.SAT_CUSTOMER_LOCATION
    warehouse = Warehouse.at(spark, target)
    plan = retail.FEED_PLAN.into(satellite)
    merge_into(
        warehouse, read_feed(spark, folder), plan, Vault.from_folder(spark, folder)
    )
    return warehouse.read(satellite.name)


def sat_order_product_merge(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Merge new and corrected measures into the satellite; return the inserted and closed rows."""
    satellite = retail.SAT_ORDER_PRODUCT
    merged_df = _merge_feed(spark, folder, target, satellite)[satellite]
    non_key_columns = [
        name for name in satellite.columns if name not in satellite.primary_key
    ]
    return merged_df.filter("action != 'keep'").select(
        *satellite.primary_key, "action", *non_key_columns
    )


def sat_product_backfill(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Backfill late-arriving rows into the product satellite and return the rewritten histories."""
    stored = Vault.from_folder(spark, folder)
    warehouse = Warehouse.at(spark, target)
    return backfill(read_feed(spark, folder), stored, warehouse, retail.SAT_PRODUCT)


def sat_order_dates_load(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load a new satellite of order and ship dates, defined declaratively with no custom loader."""
    satellite = extensions.SAT_ORDER_DATES
    warehouse = Warehouse.at(spark, target)
    merge_into(warehouse, read_feed(spark, folder), retail.FEED_PLAN.into(satellite))
    return warehouse.read(satellite.name)


def sat_order_customer_periods_load(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Load an effectivity satellite that tracks when each order-customer link was valid."""
    warehouse = Warehouse.at(spark, target)
    return extensions.load_order_customer_periods(read_feed(spark, folder), warehouse)


def link_customer_product_load(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Derive and load a customer-product link from the two stored order links."""
    links_df = extensions.build_customer_product_links(Vault.from_folder(spark, folder))
    return Warehouse.at(spark, target).replace(
        extensions.LINK_CUSTOMER_PRODUCT.name, links_df
    )


def customer_same_as(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Load a same-as link from duplicate customer IDs to a master ID, matching transitively."""
    same_as_df = extensions.customer_same_as(read_feed(spark, folder))
    return Warehouse.at(spark, target).replace("link_customer_same_as", same_as_df)


def declared_model_load(
    spark: SparkSession, folder: str, target: str = "", model_file: str = ""
) -> DataFrame:
    """Load a model declared in TOML (the assortment vault by default) and return row counts."""
    model_path = (
        Path(model_file)
        if model_file
        else files("vaultwright.plans") / "assortment.toml"
    )
    return load_declared(
        read_declaration(model_path.read_text(encoding="utf-8")),
        partial(read_table, Warehouse(spark, folder)),
        Warehouse.at(spark, target),
    )


def vault_deploy(
    spark: SparkSession, folder: str, target: str = "", schema: str = ""
) -> DataFrame:
    """Deploy the stored vault to a catalog schema (new by default) and describe its tables."""
    deployed = deploy(
        Vault.from_folder(spark, folder),
        schema or f"vault_{uuid.uuid4().hex}",
        target or new_scratch_path(spark, "deployment"),
    )
    return describe_tables(deployed, retail.TABLES)


def deployed_vault_load(
    spark: SparkSession, folder: str, target: str = "", schema: str = ""
) -> DataFrame:
    """Merge the feed into a deployed schema and query its current-orders SQL view.

    If the schema has not been deployed yet, the stored vault is deployed to it first.
    """
    schema = schema or f"vault_{uuid.uuid4().hex}"
    if not spark.catalog.tableExists(f"{schema}.v_order_details"):
        vault_deploy(spark, folder, target, schema)
    log_warehouse = Warehouse(spark, schema_folder(spark, schema))
    merge_into_schema(schema, read_feed(spark, folder), retail.FEED_PLAN, log_warehouse)
    return spark.sql(f"""
        SELECT hub_order_id, upper(trim(order_id)) AS order_id, ship_mode,
               upper(trim(customer_id)) AS customer_id, customer_name, segment, sat_load_date
        FROM {schema}.v_current_orders
    """)


def _load_extract_vault(
    spark: SparkSession, folder: str, target: str, tables: Sequence[Table]
) -> Vault:
    extract_df = read_extract(spark, folder)
    warehouse = Warehouse.at(spark, target)
    return extract.load_tables(
        extract_df, warehouse, EXTRACT_LOAD_DATE, EXTRACT_SOURCE, tables
    )


def _load_extract_table(
    spark: SparkSession, folder: str, target: str, table: Table
) -> DataFrame:
    return _load_extract_vault(spark, folder, target, [table]).stored(table)


def _merge_feed(
    spark: SparkSession, folder: str, target: str, *tables: Table
) -> dict[Table, DataFrame]:
    plan = retail.FEED_PLAN.into(*tables)
    stored = Vault.from_folder(spark, folder)
    return merge_into(
        Warehouse.at(spark, target), read_feed(spark, folder), plan, stored
    )


def _merge_and_get_inserts(
    spark: SparkSession, folder: str, target: str, table: Table
) -> DataFrame:
    merged_df = _merge_feed(spark, folder, target, table)[table]
    return merged_df.filter("action = 'insert'").drop("action")
