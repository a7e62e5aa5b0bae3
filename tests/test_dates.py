"""Test mixed-format date parsing and date arithmetic that ignores the session time zone."""

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import at, table
from visitlake.functions import wall_clock
from visitlake.functions.date_text import MACHINE_GRAMMAR, is_datetime
from visitlake.operators.cleaning import parse_mixed_datetimes
from visitlake.schema import STRING, build_schema

VALID_DATES = {
    "1987/06/23": "1987-06-23",
    "2002-08-05": "2002-08-05",
    "2022.7.4 11:05 AM": "2022-07-04 11:05",
    "02/06/1994": "1994-06-02",
    "06/23/1994": "1994-06-23",
    "12-13-2022 7:00": "2022-12-13 07:00",
    "9-SEP-1961": "1961-09-09",
    "21st August 2022 15:00:59": "2022-08-21 15:00:59",
    "March 2nd, 2022  4 pm": "2022-03-02 16:00",
    "5 6th 2022": "2022-05-06",
    "2022 May 3rd": "2022-05-03",
    "1 -/., 2 -- 2022": "2022-02-01",
    "1 Jan 2022 12 AM": "2022-01-01 00:00",
    "1 Jan 2022 12:30 PM": "2022-01-01 12:30",
    "\t1 Jan 1000\N{NO-BREAK SPACE}": "1000-01-01",
    "31/12/9999 23:59:59": "9999-12-31 23:59:59",
    "10 Oct 1582": "1582-10-10",
    "10/03/2024 02:30": "2024-03-10 02:30",
    "29 Feb 2024": "2024-02-29",
}
REPAIRABLE_DATES = {
    "29 Feb 2023": "2023-02-28",
    "29 Feb 1900": "1900-02-28",
    "30 Feb 2024": "2024-02-28",
    "31/06/2022 9:15 AM": "2022-06-30 09:15",
    "11/31/2022": "2022-11-30",
}
# Synthetic, deliberately malformed dates.
INVALID_DATES = [
    None,
    "",
    "Unknown",
    "call back",
    "32/01/2022",
    "13/13/2022",
    "0/1/2022",
    "2022-13-01",
    "1/2/22",
    "1/2/0999",
    "001/2/2022",
    "2O22-01-02",
    "1 Sept 2022",
    "1st 2nd 2022",
    "1\t2\t2022",
    "1/2/2022,",
    "1/2/2022 24:00",
    "1/2/2022 10:60",
    "1/2/2022 10",
    "1/2/2022 0 AM",
    "1/2/2022 13 PM",
    "1/2/2022 1PM",
    "1/2/2022 1:00:00 PM",
    "2022-01-02T10:00",
    "1/2/2022\nand more, $1",
    "1/2/202\N{ARABIC-INDIC DIGIT TWO}",
]
DATETIME_FORMATS = [
    "%Y-%m-%d %H:%M",
    "%Y/%m/%d %I:%M %p",
    "%d.%m.%Y %H:%M:00",
    "%d-%b-%Y %H:%M",
    "%d %B %Y %I:%M %p",
    "%B %d, %Y %H:%M",
]


def parse(spark, texts, **options):
    df = table(
        spark, build_schema(text=STRING, value=STRING), [(text, text) for text in texts]
    )
    return dict(parse_mixed_datetimes(df, ["value"], **options).collect())


def to_expected_datetimes(cases):
    return {text: at(iso_timestamp) for text, iso_timestamp in cases.items()}


def test_parses_supported_formats_with_day_first_default(spark):
    assert parse(spark, VALID_DATES) == to_expected_datetimes(VALID_DATES)


def test_repairs_out_of_range_days_unless_disabled(spark):
    assert parse(spark, REPAIRABLE_DATES) == to_expected_datetimes(REPAIRABLE_DATES)
    assert parse(spark, REPAIRABLE_DATES, repair_days=False) == dict.fromkeys(
        REPAIRABLE_DATES
    )


def test_invalid_dates_parse_to_null(spark):
    assert parse(spark, INVALID_DATES) == dict.fromkeys(INVALID_DATES)


def test_is_datetime_is_consistent_with_parser(spark):
    df = table(
        spark,
        build_schema(text=STRING),
        [(t,) for t in [*VALID_DATES, *REPAIRABLE_DATES, *INVALID_DATES]],
    )
    accepted = {row.text for row in df.filter(is_datetime(col("text"))).collect()}
    assert accepted == {*VALID_DATES, *REPAIRABLE_DATES}


def test_options_reproduce_legacy_parsing(spark):
    actual = parse(
        spark,
        [
            "2002-08-05",
            "2002-08-13",
            "2002 Aug 5",
            "05/08/2002",
            "31/06/2002",
            "31/09/2002",
        ],
        swap_year_first=True,
        repair_days=False,
        corrections={"31/06/2002": "30/06/2002"},
    )
    assert actual == {
        "2002-08-05": at("2002-05-08"),
        "2002-08-13": at("2002-08-13"),
        "2002 Aug 5": at("2002-08-05"),
        "05/08/2002": at("2002-08-05"),
        "31/06/2002": at("2002-06-30"),
        "31/09/2002": None,
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=40, max_size=40))
def test_format_and_parse_round_trip(spark, timestamps):
    truncated_timestamps = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    expected = {
        ts.strftime(fmt): ts for ts in truncated_timestamps for fmt in DATETIME_FORMATS
    }
    assert parse(spark, expected) == expected


def test_wall_clock_functions_ignore_dst_gap(spark):
    dst_gap_ts = wall_clock.timestamp_ntz_literal(at("2021-03-14 02:30"))
    result_df = spark.range(1).select(
        wall_clock.hour_start(dst_gap_ts),
        wall_clock.add_minutes(dst_gap_ts, lit(-45)),
        wall_clock.seconds_between(
            wall_clock.timestamp_ntz_literal(date(2021, 3, 14)), dst_gap_ts
        ),
        wall_clock.weekday_name(dst_gap_ts),
        wall_clock.month_label(dst_gap_ts),
        wall_clock.week_start(dst_gap_ts),
    )
    assert tuple(result_df.first()) == (
        at("2021-03-14 02:00"),
        at("2021-03-14 01:45"),
        9000,
        "Sunday",
        "2021-03",
        date(2021, 3, 8),
    )


def parse_moment_column(spark, texts, **options):
    df = table(
        spark,
        build_schema(text=STRING, moment=STRING),
        [(text, text) for text in texts],
    )
    return dict(parse_mixed_datetimes(df, ["moment"], **options).collect())


def test_machine_grammar_accepts_additional_timestamp_formats(spark):
    expected = VALID_DATES | {
        "2024-04-03T13:05": "2024-04-03 13:05",
        "2024/4/3t13:05:09z": "2024-04-03 13:05:09",
        "2021-03-14T02:30:59.999999999-11:00": "2021-03-14 02:30:59.999999",
        "3 April 2024 13:05:09.25+02:00": "2024-04-03 13:05:09.250",
        "03/04/2024 12:05:09.5am": "2024-04-03 00:05:09.500",
        "03/04/2024 1PM": "2024-04-03 13:00",
    }
    invalid_texts = [
        "03/04/2024T13:05",
        "2024-Apr-03T13:05",
        "2024-04-03T",
        "2024-04-03 13:05.5",
    ]
    invalid_texts += [
        "2024-04-03 1:05PMZ",
        "2024-04-03 13:05:09.1234567890",
        "2024-04-03Z",
    ]
    assert parse_moment_column(
        spark, [*expected, *invalid_texts], grammar=MACHINE_GRAMMAR
    ) == dict.fromkeys(invalid_texts) | {
        text: at(iso_timestamp) for text, iso_timestamp in expected.items()
    }


def test_legacy_day_month_swap_requires_numeric_month_and_day_at_most_12(spark):
    expected = {
        "2001-07-9TH 1:05 PM": at("2001-09-07 13:05"),
        "2001-Jul-09": at("2001-07-09"),
        "2001-07-13th": at("2001-07-13"),
    }
    assert parse_moment_column(spark, expected, swap_year_first=True) == expected
