"""Tests for header-based column mapping and multiline quoted fields in real CSV files.

All records are synthetic, and some are deliberately malformed.
"""

import csv
import io
import random

from tests.support import HEADER, collect_sorted_rows, settings, table
from visitlake.operators.ingest import FeedFormat
from visitlake.operators.multiline import join_continued_lines
from visitlake.plans.stages import write_bronze
from visitlake.schema import FEED_LINES, RECORD_FIELDS

REVERSED_HEADER = ",".join(reversed(HEADER.split(",")))


def ingest(lake, base_dir, files, **options):
    (base_dir / "feed").mkdir()
    for name, content in files.items():
        (base_dir / "feed" / name).write_bytes(content.encode())
    write_bronze(str(base_dir / "feed"), lake, feed_format=FeedFormat(**options))
    return (lake.table("bronze", name).read() for name in lake.bronze.schemas)


def test_maps_columns_by_header_per_file(lake, tmp_path, caplog):
    split_date_line = "7,,,,,,Dr. W,June 21, 2024 10:30,F,,Ana"
    files = {
        "a.csv": f'\ufeff"Desk",{REVERSED_HEADER}\n{split_date_line}\n7,no\n{"," * 11}',
        "b.csv": f"{HEADER}\nBo,,,,Dr. V",
        "c.csv": f"{HEADER.replace('Note', 'note').replace('Patint', 'Patient')}\nCy\n\n",
    }
    records_df, malformed_df, headers_df = ingest(lake, tmp_path, files, by_header=True)
    assert collect_sorted_rows(
        records_df, "patient_name", "doctor_name", "appointment_datetime", "follow_up"
    ) == [
        (None, None, None, "no"),
        ("Ana", "Dr. W", "June 21  2024 10:30", None),
        ("Bo", "Dr. V", None, None),
    ]
    assert collect_sorted_rows(malformed_df, "source_file", "line_no", "problem") == [
        ("a.csv", 4, "too_many_fields"),
        ("c.csv", 2, "refused_file"),
    ]
    assert collect_sorted_rows(headers_df, "source_file", "lacks") == [
        ("c.csv", "Patint DOB, Note")
    ]
    assert "were refused" in caplog.text


def test_positional_read_warns_on_changed_header(lake, tmp_path, caplog):
    files = {"a.csv": f"{REVERSED_HEADER}\nno", "b.csv": f"{HEADER}\nBo"}
    records_df, _, headers_df = ingest(lake, tmp_path, files)
    assert collect_sorted_rows(records_df, "patient_name") == [("Bo",), ("no",)]
    assert collect_sorted_rows(headers_df) == [("a.csv", REVERSED_HEADER, "")]
    assert "changed header" in caplog.text


def test_parses_multiline_records_across_splits_and_blocks(
    spark, as_if_large, lake, tmp_path
):
    rng, files, expected = random.Random(1), {}, []
    for name, line_ending, num_records in (
        ("crlf.csv", "\r\n", 300),
        ("lf.csv", "\n", 20),
    ):
        files[name] = HEADER + line_ending
        for _ in range(num_records):
            lengths = (rng.randint(1, 4) for _ in RECORD_FIELDS)
            fields = ["".join(rng.choices('aaa,"\n\r', k=length)) for length in lengths]
            csv.writer(buffer := io.StringIO()).writerow(fields)
            record = buffer.getvalue().removesuffix("\r\n") + line_ending
            expected.append(
                (name, files[name].count("\n") + 1, record.count("\n"), *fields)
            )
            files[name] += record
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records_df, malformed_df, _ = ingest(lake, tmp_path, files, multiline=True)
    assert (
        collect_sorted_rows(
            records_df, "source_file", "line_no", "line_count", *RECORD_FIELDS
        )
        == expected
    )
    assert malformed_df.isEmpty()


def test_multiline_mode_repairs_dates_and_quarantines_malformed_records(lake, tmp_path):
    lines = [
        HEADER,
        'Ana,,,June 21, 2024,"two',
        'lines",,,,,',
        '"shut',
        'too"soon',
        'Bo,5" scar',
    ]
    files = {"a.csv": "\n".join([*lines, '"never shut', "Cy"])}
    records_df, malformed_df, _ = ingest(lake, tmp_path, files, multiline=True)
    assert collect_sorted_rows(
        records_df, "line_no", "patient_name", "appointment_datetime", "doctor_name"
    ) == [
        (2, "Ana", "June 21  2024", "two\nlines"),
        (6, "Bo", None, None),
        (8, "Cy", None, None),
    ]
    quarantined = collect_sorted_rows(malformed_df, "line_no", "line_text")
    assert quarantined == [(4, '"shut\ntoo"soon'), (7, '"never shut')]


def test_long_multiline_quoted_field_is_not_truncated(lake, tmp_path):
    note = "\n".join(f"line {n}" for n in range(10_050))
    line_endings = {"crlf.csv": "\r\n", "lf.csv": "\n"}
    lines = [HEADER, f'Ana,,,,,,,,"{note}"', "Bo"]
    files = {
        name: line_ending.join(lines) for name, line_ending in line_endings.items()
    }
    records_df, malformed_df, _ = ingest(lake, tmp_path, files, multiline=True)
    assert (records_df.count(), malformed_df.count()) == (4, 0)
    assert collect_sorted_rows(
        records_df, "source_file", "line_no", "line_count", "patient_name", "notes"
    ) == [
        (name, *row)
        for name in files
        for row in [(2, 10_050, "Ana", note), (10_052, 1, "Bo", None)]
    ]


def test_unterminated_quote_does_not_consume_entire_file(spark):
    texts = ['"a', "b", 'c,"x"', '"d', 'e"', '"a', "b", 'c"']
    lines_df = table(
        spark, FEED_LINES, [("a.csv", n, text) for n, text in enumerate(texts, start=1)]
    )
    joined_df = join_continued_lines(lines_df, max_lines=2)
    assert collect_sorted_rows(joined_df, "line_no", "line_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (6, 3),
    ]
