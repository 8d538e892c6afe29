"""Parse and format dates and times, which the source tables store as two string columns in UTC.

An *instant* is a Unix timestamp in whole seconds. These helpers are independent of the system and session time
zones, and never raise on malformed strings. Arguments are column names or SQL expressions.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_FAR_FUTURE_INSTANT = 2**62
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def is_valid_date(date: str) -> str:
    """Return a SQL predicate that checks for a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"{date} RLIKE r'{_DATE_PATTERN}' AND try_cast({date} AS DATE) IS NOT NULL"


def is_valid_time(time: str) -> str:
    """Return a SQL predicate that checks for a time in strict ``HH:mm:ss`` format, from 00:00:00 to 23:59:59."""
    return f"{time} RLIKE r'{_TIME_PATTERN}'"


def _unchecked_instant_sql(date: str, time: str) -> str:
    hours, minutes, seconds = (
        f"try_cast(substr({time}, {start}, 2) AS INT)" for start in (1, 4, 7)
    )
    return f"unix_date(try_cast({date} AS DATE)) * {SECONDS_PER_DAY}L + {hours} * 3600 + {minutes} * 60 + {seconds}"


def _instant_sql(date: str, time: str) -> str:
    return f"if({is_valid_date(date)} AND {is_valid_time(time)}, {_unchecked_instant_sql(date, time)}, NULL)"


def parse_instant(date: str, time: str) -> Column:
    """Parse a date and time into epoch seconds, returning null if either is invalid."""
    return F.expr(_instant_sql(date, time))


def with_instant(
    df: DataFrame, date: str, time: str, name: str = "instant"
) -> DataFrame:
    """Filter to rows with a valid date and time, and add a column of epoch seconds.

    The column is non-nullable, since Spark would otherwise parse it a second time for the null check before a join.
    """
    valid_df = df.where(f"{is_valid_date(date)} AND {is_valid_time(time)}")
    return valid_df.selectExpr(
        "*", f"coalesce({_unchecked_instant_sql(date, time)}, 0) AS {name}"
    )


def with_instant_or_sentinel(df: DataFrame, date: str, time: str) -> DataFrame:
    """Add an ``instant`` column, using a far-future sentinel where the date or time is invalid.

    If a downstream join has an upper time bound, this lets Spark parse only the rows with a matching join key.
    """
    return df.selectExpr(
        "*", f"coalesce({_instant_sql(date, time)}, {_FAR_FUTURE_INSTANT}) AS instant"
    )


def format_instant(instant: str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.expr(
        f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({instant}) * INTERVAL 1 SECOND AS STRING)"
    )


def week_start(date: str) -> Column:
    """Truncate a valid date to the Monday of its week, formatted as ``yyyy-MM-dd``."""
    return F.expr(f"CAST(trunc(try_cast({date} AS DATE), 'week') AS STRING)")


def to_epoch_day(date: str) -> Column:
    """Convert a valid date to days since the Unix epoch."""
    return F.expr(f"unix_date(try_cast({date} AS DATE))")


def days_since_epoch(day: datetime.date) -> int:
    """Convert a Python date to days since the Unix epoch, matching ``to_epoch_day``."""
    return (day - datetime.date(1970, 1, 1)).days
