"""Job entry points for importing a folder of CSV files.

Each job writes its staging table to `target`, which defaults to a new folder in the shared scratch
space. Downstream jobs accept that target as their data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.sources import csv_import
from vaultwright.sources.warehouse import Warehouse


def import_extract(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Import the 13-column sales extract from CSV files into its staging table."""
    return csv_import.import_extract(folder, Warehouse.at(spark, target))


def import_deliveries(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Import each new CSV delivery of the 21-column order file into staging, with load metadata."""
    return csv_import.import_deliveries(folder, Warehouse.at(spark, target))
