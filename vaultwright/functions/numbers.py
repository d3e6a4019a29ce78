"""Null-on-error numeric parsing and sum aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from vaultwright.functions.columns import ColumnOrName

# Plain notation only: a cast alone would also accept "1e3", "5." and tab-padded text.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]*[.])?[0-9]+ *\z"

MONEY_TOTAL_TYPE = DecimalType(38, 2)


def is_well_formed(text: ColumnOrName, number_type: DataType) -> Column:
    """Check whether a string matches the numeric type's format, ignoring surrounding spaces."""
    pattern = (
        INTEGER_PATTERN if isinstance(number_type, IntegralType) else DECIMAL_PATTERN
    )
    return F.regexp_like(text, F.lit(pattern))


def parse_number(text: ColumnOrName, number_type: DataType) -> Column:
    """Parse a number, rounding half away from zero. Return null on malformed input or overflow."""
    return F.when(is_well_formed(text, number_type), F.trim(text).try_cast(number_type))


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null if the conversion fails."""
    if isinstance(source_type, StringType) and isinstance(
        target_type, IntegralType | DecimalType
    ):
        return parse_number(value, target_type)
    return value.try_cast(target_type)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def partial_sums(*measures: str) -> list[Column]:
    """Build sums that keep each measure's column name so they can be re-aggregated."""
    return [F.sum(measure).alias(measure) for measure in measures]


def final_sums(*measures: str) -> list[Column]:
    """Build sums aliased `total_<measure>`: an integer for quantity, otherwise a money decimal."""
    return [
        (F.sum(name) if name == "quantity" else sum_money(name)).alias(f"total_{name}")
        for name in measures
    ]
