"""UTC date parts derived from epoch seconds.

Values are never cast to timestamps, so the session time zone cannot shift a rating's date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The first second of year 1 and the last of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
MAX_EPOCH_DAY = MAX_EPOCH_SECONDS // SECONDS_PER_DAY


def is_valid_timestamp(ts: Column | str) -> Column:
    """Check that epoch seconds fall in years 1 to 9999. Present-day epoch milliseconds do not."""
    return as_column(ts).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_day(ts: Column | str) -> Column:
    """Return days since the Unix epoch (negative before 1970), or null if out of range."""
    ts = as_column(ts)
    return F.when(is_valid_timestamp(ts), F.floor(ts / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date, or null if out of range."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month, or null if out of range."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """Return the UTC year, or null if out of range."""
    return F.year(utc_date(ts))


def month_number(date: Column | str) -> Column:
    """Return months since January of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
