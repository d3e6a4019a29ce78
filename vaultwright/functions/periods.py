"""Validity periods of satellite versions.

A version is valid from `load_date` (inclusive) to `load_end_date` (exclusive). A version with a
null end date is open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel end date shown in reports for open versions.
END_OF_TIME = datetime(9999, 12, 31)


def is_open() -> Column:
    """Check whether a satellite row has no end date."""
    return F.isnull("load_end_date")


def is_valid_at(version: DataFrame | Column, as_of: Column) -> Column:
    """Check whether a version, given as a DataFrame row or a struct, is valid at a timestamp."""
    start = version["load_date"]
    end = version["load_end_date"]
    return (start <= as_of) & (F.isnull(end) | (as_of < end))
