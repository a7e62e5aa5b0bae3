"""Parse free-form date and time strings.

A date has three parts, separated by one or more spaces, dashes, slashes, dots or commas. Field
orders are tried in sequence until one gives a month of 1 to 12 and a day of 1 to 31:
year-month-day, day-month-year, month-day-year. A 24-hour or 12-hour time may follow. Case and
surrounding whitespace are ignored.

A single regex covers the whole grammar, so each value needs one match instead of a parse attempt
per format. Parsing is independent of the session time zone.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    find_in_set,
    get,
    last_day,
    lit,
    lower,
    make_date,
    make_timestamp_ntz,
    octet_length,
    regexp_replace,
    split,
    struct,
    when,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_MONTHS = tuple(name[:3] for name in MONTH_NAMES)

_PADDING = r"\p{IsWhite_Space}*+"
_SEPARATOR = r"[ \-/.,]++"
_YEAR = r"([1-9]\d{3})"
_MONTH = rf"(1[0-2]|0?[1-9]|{'|'.join(MONTH_NAMES + _SHORT_MONTHS)})"
_DAY = r"([12]\d|3[01]|0?[1-9])(?:st|nd|rd|th)?"
_DAY_OR_MONTH = r"(1[0-2]|0?[1-9])"
_DATE_PART_ORDERS = (
    (_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, _YEAR),
    (_MONTH, _DAY, _YEAR),
)
_DATE = "|".join(_SEPARATOR.join(order) for order in _DATE_PART_ORDERS)
_HOUR_24 = r"([01]?\d|2[0-3])"
_HOUR_12 = r"(1[0-2]|0?[1-9])"
_SIXTY = r":([0-5]\d)"
_FRACTIONAL_SECONDS = rf"(?:{_SIXTY}(?:\.(\d{{1,6}}+)\d{{0,3}})?)?"
_UTC_OFFSET = r"(?:z|[+-]\d\d:\d\d)?"


class TimeGrammar(NamedTuple):
    """Accepted time formats, the capture groups for each field, and the data type for seconds.

    Unmatched groups are empty, so the templates prepend a zero to parse a missing field as 0.
    """

    times: str
    time_parts: Mapping[str, str]
    seconds_type: str = "int"
    joined_by_t: bool = False

    @property
    def pattern(self) -> str:
        return rf"(?i)\A{_PADDING}(?:{_DATE})(?: ++(?:{self.times}))?{_PADDING}\z"

    @property
    def parts(self) -> dict[str, str]:
        return {
            "year": "0$1$6$9",
            "month": "$2$5$7",
            "day": "0$3$4$8",
            **self.time_parts,
        }


MANUAL_ENTRY_GRAMMAR = TimeGrammar(
    rf"{_HOUR_24}{_SIXTY}(?:{_SIXTY})?|{_HOUR_12}(?:{_SIXTY})? ++([ap])m",
    {"hour": "0$10$13", "minute": "0$11$14", "second": "0$12", "half_day": "$15"},
)

# Also accepts machine-generated formats: 2024-04-03T13:05:09.25+02:00, 1:05:09PM. Fractional
# seconds are truncated to microseconds. The UTC offset is dropped, preserving the wall-clock time.
MACHINE_GRAMMAR = TimeGrammar(
    rf"{_HOUR_24}{_SIXTY}{_FRACTIONAL_SECONDS}{_UTC_OFFSET}|{_HOUR_12}(?:{_SIXTY}{_FRACTIONAL_SECONDS})? *+([ap])m",
    {
        "hour": "0$10$14",
        "minute": "0$11$15",
        "second": "0$12$16.$13$17",
        "half_day": "$18",
    },
    seconds_type="decimal(8,6)",
    joined_by_t=True,
)


def is_datetime(text: Column, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR) -> Column:
    """Check whether a string can be parsed as a date with an optional time."""
    return _replace_iso_separator(text, grammar).rlike(grammar.pattern)


def datetime_parts(text: Column, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR) -> Column:
    """Split a string into the parts `datetime_numbers` expects; unparseable input gets year 0."""
    catch_all_pattern = rf"{grammar.pattern}|\A(?s:.*)"
    template = ",".join(grammar.parts.values())
    return split(
        regexp_replace(
            _replace_iso_separator(text, grammar), catch_all_pattern, template
        ),
        ",",
    )


def datetime_numbers(
    parts: Column, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR
) -> Column:
    """Convert `datetime_parts` to a struct of year, month, day, hour (0-23), minute and second."""
    raw_fields = {
        name: get(parts, position) for position, name in enumerate(grammar.parts)
    }
    am_pm = raw_fields.pop("half_day")
    fields = {name: digits.cast("int") for name, digits in raw_fields.items()}
    fields["second"] = raw_fields["second"].cast(grammar.seconds_type)
    month_from_name = find_in_set(
        lower(raw_fields["month"].substr(1, 3)), lit(",".join(_SHORT_MONTHS))
    )
    is_month_name = octet_length(raw_fields["month"]) > 2
    fields["month"] = when(is_month_name, month_from_name).when(
        raw_fields["month"] != "", fields["month"]
    )
    hour_24 = fields["hour"] % 12 + when(am_pm.isin("p", "P"), 12).otherwise(0)
    fields["hour"] = when(am_pm == "", fields["hour"]).otherwise(hour_24)
    return struct(*(value.alias(name) for name, value in fields.items()))


def assemble_datetime(fields: Column, *, repair_days: bool = True) -> Column:
    """Build a TIMESTAMP_NTZ from `datetime_numbers`, or null if the input was unparseable.

    A day past the end of the month becomes 28 in February and 30 in other months. If `repair_days`
    is false, the result is null instead.
    """
    year = fields["year"]
    month = fields["month"]
    day = fields["day"]
    is_valid_day = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    day = when(is_valid_day, day)
    if repair_days:
        day = day.when(month == 2, 28).otherwise(30)
    time_fields = (fields["hour"], fields["minute"], fields["second"])
    return when(year > 0, make_timestamp_ntz(year, month, day, *time_fields))


def extract_leading_numbers(
    text: Column, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR
) -> Column:
    """Return the first two numbers of a parseable, all-numeric, year-last date, otherwise null."""
    pattern = rf"\A{_PADDING}(\d\d?){_SEPARATOR}(\d\d?){_SEPARATOR}\d{{4}}(?s:.*)"
    numbers = split(regexp_replace(text, pattern, "$1,$2"), ",").cast("array<int>")
    return when(text.rlike(pattern) & is_datetime(text, grammar), numbers)


def swap_day_month_year_first(text: Column) -> Column:
    """Swap the day and numeric month of a year-first date if the day is also a valid month."""
    pattern = rf"(?i)\A({_PADDING}\d{{4}}{_SEPARATOR}){_DAY_OR_MONTH}({_SEPARATOR}){_DAY_OR_MONTH}(?:st|nd|rd|th)?(?!\w)"
    return regexp_replace(text, pattern, "$1$4$3$2")


def swap_day_month_year_last(text: Column) -> Column:
    """Swap the day and month of an all-numeric, year-last date if both are valid months."""
    pattern = rf"\A({_PADDING}){_DAY_OR_MONTH}({_SEPARATOR}){_DAY_OR_MONTH}(?={_SEPARATOR}\d{{4}})"
    return regexp_replace(text, pattern, "$1$4$3$2")


def _replace_iso_separator(text: Column, grammar: TimeGrammar) -> Column:
    """Replace the ISO 'T' after a numeric year-first date with a space, if the grammar allows it."""
    iso_date = rf"(?i)\A({_PADDING}\d{{4}}{_SEPARATOR}\d\d?{_SEPARATOR}\d\d?)t(?=\d)"
    return regexp_replace(text, iso_date, "$1 ") if grammar.joined_by_t else text
