"""UTC date expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the timestamp's UTC 'month', 'quarter' or 'year'."""
    return F.trunc(utc_date(timestamp), period)


def utc_year_month(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC month as 'YYYY-MM'. Uses concatenation, which is cheaper than `date_format`."""
    date = utc_date(timestamp)
    return F.concat(
        F.lpad(F.year(date), 4, "0"), F.lit("-"), F.lpad(F.month(date), 2, "0")
    )
