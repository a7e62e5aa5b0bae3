"""Calendar arithmetic on wall-clock (TIMESTAMP_NTZ) values.

date_format(), date_trunc() and timestampdiff() convert a TIMESTAMP_NTZ through the session time
zone, which shifts any time in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    get,
    hour,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_add,
    trunc,
    weekday,
    year,
    zeroifnull,
)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week."""
    return trunc(timestamp.cast("date"), "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_label(timestamp: Column) -> Column:
    """Format the month as YYYY-MM."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def month_number(timestamp: Column) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_key(timestamp: Column) -> Column:
    """Return the month as a YYYYMM integer, or 0 for null. Visits are stored by this key."""
    return zeroifnull(year(timestamp) * 100 + month(timestamp))


def iso_year(timestamp: Column) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 1 January 2021."""
    return extract(lit("YEAROFWEEK"), timestamp.cast("date"))


def weekday_name(timestamp: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(timestamp))


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    """Add minutes to a wall-clock timestamp without adjusting for daylight saving."""
    return timestamp_add("MINUTE", minutes, timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(19,6)")


def bin_start(value: Column, width: int) -> Column:
    """Round an integer, such as an age, down to a multiple of `width`."""
    return value - pmod(value, lit(width))
