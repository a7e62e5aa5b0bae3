"""Tests for parsing, repairing and quarantining CSV lines, and for line numbering in real files.

All lines are synthetic, and many are deliberately malformed.
"""

import csv
import gzip
import io
import random

import pytest

from tests.support import HEADER, collect_sorted_rows, settings, table
from visitlake import schema
from visitlake.operators import ingest
from visitlake.sources.feed import read_feed

VALID_LINE = "Ana Ode,3/4/1990,F,5/6/2024 10:00,Dr. Ume,Skin,Ward 1, Rash,N/A,yes"


def feed(spark, *texts, header=HEADER):
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate([header, *texts], start=1)
    ]
    return table(spark, schema.FEED_LINES, lines)


def make_line_with_date(date_text):
    return VALID_LINE.replace("5/6/2024 10:00", date_text)


def test_fields_are_unquoted_but_not_trimmed(spark):
    line = '"Ode, Ana","NULL", F,,"say ""ah""",5" scar, "x",""'
    assert collect_sorted_rows(
        ingest.feed_records(feed(spark, line)), *schema.RECORD_FIELDS
    ) == [
        ("Ode, Ana", None, " F", None, 'say "ah"', '5" scar', ' "x"', None, None, None)
    ]


def test_parsing_round_trips_standard_csv_writer_output(spark):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a," \\', k=rng.randint(1, 5)))
            for _ in schema.RECORD_FIELDS
        ]
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    records_df = ingest.feed_records(feed(spark, *buffer.getvalue().splitlines()))
    assert collect_sorted_rows(records_df, *schema.RECORD_FIELDS) == sorted(
        map(tuple, rows)
    )


def test_very_long_quoted_field_is_not_truncated(spark):
    note = 'a "b", ' * 50_000
    line = VALID_LINE.replace("N/A", '"' + note.replace('"', '""') + '"')
    assert collect_sorted_rows(
        ingest.feed_records(feed(spark, line)), "notes", "follow_up"
    ) == [(note, "yes")]


def test_repairs_extra_comma_only_inside_date(spark):
    lines_df = feed(
        spark,
        make_line_with_date("June 21, 2024 10:30"),
        make_line_with_date("21 June 2024, 10:30"),
        VALID_LINE.replace("Ward 1", "Ward 1, Floor 2"),
        make_line_with_date("June 21, 2024") + ",",
    )
    assert collect_sorted_rows(
        ingest.feed_records(lines_df), "line_no", "appointment_datetime", "follow_up"
    ) == [(2, "June 21  2024 10:30", "yes")]
    assert collect_sorted_rows(
        ingest.malformed_lines(lines_df), "line_no", "problem", "field_count"
    ) == [
        (3, "too_many_fields", 11),
        (4, "too_many_fields", 11),
        (5, "too_many_fields", 12),
    ]


def test_malformed_quoting_does_not_affect_other_lines(spark):
    lines_df = feed(
        spark,
        '"never closed,x',
        VALID_LINE,
        '"closed" early,x',
        'x,"doubled""',
        VALID_LINE,
    )
    assert collect_sorted_rows(ingest.feed_records(lines_df), "line_no") == [(3,), (6,)]
    assert collect_sorted_rows(
        ingest.malformed_lines(lines_df), "line_no", "problem", "field_count"
    ) == [(line_no, "broken_quote", None) for line_no in (2, 4, 5)]


def test_audit_accounts_for_every_line(spark):
    lines_df = feed(
        spark,
        VALID_LINE,
        "",
        " \t",
        "Ana Ode",
        make_line_with_date("May 1, 2024"),
        '"open',
    )
    assert collect_sorted_rows(ingest.file_audit(lines_df)) == [
        ("a.csv", True, 6, 2, 1, 1, 1, 1)
    ]


@pytest.mark.parametrize(
    ("header", "is_usual"),
    [
        (
            "\N{ZERO WIDTH NO-BREAK SPACE}" + '"' + HEADER.replace(",", '","') + '"',
            True,
        ),
        (HEADER.replace("Patint", "Patient"), False),
        (HEADER + ",", False),
    ],
)
def test_audit_flags_changed_header(spark, header, is_usual):
    audit_df = ingest.file_audit(feed(spark, header=header))
    assert collect_sorted_rows(audit_df, "header_ok", "data_lines") == [(is_usual, 0)]


def test_row_order_sorts_by_file_name_then_line_number(spark):
    positions = [("b.csv", 2), ("a.csv", 900), ("a.csv", 3), ("B.csv", 5)]
    lines_df = table(
        spark, schema.FEED_LINES, [(*position, VALID_LINE) for position in positions]
    )
    ordered = collect_sorted_rows(
        ingest.add_row_order(lines_df, lines_df), "row_order", "source_file", "line_no"
    )
    assert [row[1:] for row in ordered] == sorted(positions)
    assert len({row[0] for row in ordered}) == len(positions)


@pytest.mark.parametrize("split_bytes", ["200", "128m"])
def test_lines_are_numbered_per_file_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    texts = [HEADER, *(f"line {i} " + "x" * (i * 37 % 450) for i in range(30)), ""]
    root = tmp_path / "in box"
    (root / "day=2").mkdir(parents=True)
    (root / "a 1+1%.csv").write_text("\n".join(texts) + "\n")
    (root / "day=2" / "a.csv").write_bytes(
        ("\r\n".join(texts) + "\r\n").encode("utf-8-sig")
    )
    (root / "c.csv.gz").write_bytes(gzip.compress(("\n".join(texts) + "\n").encode()))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = collect_sorted_rows(read_feed(spark, str(root)))
    assert lines == [
        (name, line_no, text)
        for name in ("a 1+1%.csv", "c.csv.gz", "day=2/a.csv")
        for line_no, text in enumerate(texts, start=1)
    ]


def test_read_feed_accepts_single_file(spark, tmp_path):
    (tmp_path / "only.csv").write_text(f"{HEADER}\n{VALID_LINE}")
    lines_df = read_feed(spark, str(tmp_path / "only.csv"))
    assert collect_sorted_rows(lines_df) == [
        ("only.csv", 1, HEADER),
        ("only.csv", 2, VALID_LINE),
    ]


def test_replaces_invalid_utf8_bytes_without_dropping_record(spark, tmp_path):
    name = "Ren\N{LATIN SMALL LETTER E WITH ACUTE}"
    lines = [
        HEADER,
        VALID_LINE.replace("Ana Ode", name),
        VALID_LINE.replace("Ana Ode", f'"{name}"'),
    ]
    (tmp_path / "latin.csv").write_bytes("\n".join(lines).encode("latin-1"))
    records_df = ingest.feed_records(read_feed(spark, str(tmp_path)))
    expected_name = "Ren\N{REPLACEMENT CHARACTER}"
    assert (
        collect_sorted_rows(records_df, "patient_name", "follow_up")
        == [(expected_name, "yes")] * 2
    )


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_feed_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path / name))
