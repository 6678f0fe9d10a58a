"""Date expressions evaluated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return F.trunc(F.date_from_unix_date(utc_day_number(timestamp)), "week")
