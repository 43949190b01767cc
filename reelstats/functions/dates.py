"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC month."""
    return trunc(utc_day(timestamp), "month")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date)
