"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of its month, aliased as ``month``."""
    return F.trunc("order_date", "month").alias("month")


def format_month(column: str = "month") -> Column:
    """Format a month column as a yyyy-MM-dd string for publishing, keeping its name."""
    return F.col(column).cast("string").alias(column)


def month_between(start: date, end: date) -> Column:
    """Check that ``month`` is in an inclusive range. Use ``date.min``/``date.max`` for no bound."""
    # PySpark cannot create a date literal before the year 1000, but Spark can parse the string.
    return F.col("month").between(str(start), str(end))


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two first-of-month dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC, which has no daylight saving shifts."""
    return F.timestamp_seconds((timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18,6)"))
