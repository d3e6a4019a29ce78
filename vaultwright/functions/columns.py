"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a naive datetime.

    Passing the datetime directly to `lit` would shift it by the local and session time zones.
    """
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"vault timestamps have no time zone, got {timestamp.isoformat()}"
        )
    return F.to_timestamp_ntz(F.lit(timestamp.isoformat()))


def array_literal(values: Iterable[object], element_type: DataType) -> Column:
    """Build an array literal of numbers or timestamps.

    The values are sent to the JVM as a single string because `lit` would send them one by one.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast(ArrayType(element_type))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def truncate_to_month(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def stack(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Unpivot each input row into one row per mapping of output column names to values."""
    rows = list(rows)
    column_names = list(rows[0])
    values = [row[name] for row in rows for name in column_names]
    return F.stack(F.lit(len(rows)), *values).alias(*column_names)
