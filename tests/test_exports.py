"""Test exports for downstream tools and analysts. All personal data and secrets are synthetic."""

import csv

import pytest

from tests.support import at, records, collect_sorted_rows, create_star
from visitlake.plans import exports
from visitlake.schema import BRONZE, FEED_HEADERS, SILVER, SchemaMismatchError
from visitlake.sources.tables import Table, save

CSV_EDGE_CASE_TEXTS = [
    " padded\t",
    'a "quoted", word',
    '"',
    '""',
    "\\",
    '\\"',
    "ends in \\",
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    "NULL",
    "#hash",
    "\0null\0byte",
    ' "spaced quote" ',
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "long " * 100_000,
]


def read_with_python(export_dir):
    csv.field_size_limit(10**6)
    rows = []
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return sorted(rows, key=lambda row: int(row["row_order"]))


def test_csv_preserves_edge_case_text_for_spark_and_python_readers(spark, tmp_path):
    bronze_df = records(
        spark,
        BRONZE,
        [{"notes": text, "source_file": text} for text in CSV_EDGE_CASE_TEXTS],
    )
    export_table = Table(spark, str(tmp_path / "export"), BRONZE, "csv")
    export_table.replace(records(spark, BRONZE, [{"notes": "from an earlier export"}]))
    export_table.replace(bronze_df)
    assert collect_sorted_rows(export_table.read()) == collect_sorted_rows(bronze_df)
    assert [
        row["notes"] for row in read_with_python(tmp_path / "export")
    ] == CSV_EDGE_CASE_TEXTS


def test_silver_export_uses_feed_headers(spark, tmp_path):
    row = {"appointment_datetime": at("2021-03-14 02:30:00.25"), "follow_up": False}
    exports.export_silver_csv(records(spark, SILVER, [row]), str(tmp_path / "export"))
    (exported_row,) = read_with_python(tmp_path / "export")
    assert list(exported_row) == [
        "row_order",
        *FEED_HEADERS.values(),
        "ingestion_date",
        "source_file",
    ]
    assert exported_row["Appointment date time"] == "2021-03-14 02:30:00.25"
    assert (exported_row["Follow up"], exported_row["Note"]) == ("False", "")


def test_invalid_timestamp_is_null_by_default_and_raises_in_strict_mode(
    spark, tmp_path
):
    (tmp_path / "edited.csv").write_text(
        "row_order,Patint DOB, Extra Column\n1,last spring,x\n"
    )
    lenient_df = exports.reload_silver_csv(spark, str(tmp_path))
    assert lenient_df.first().asDict() == {
        "row_order": 1,
        "patint_dob": None,
        "extra_column": "x",
    }
    with pytest.raises(Exception, match="last spring"):
        exports.reload_silver_csv(spark, str(tmp_path), strict=True).collect()


def test_reload_accepts_crlf_and_lf_line_endings(spark, tmp_path):
    for file_index, line_ending in enumerate(["\r\n", "\n"]):
        lines = ["row_order,Note,source_file", f'{file_index},"a\r\nb\nc\rd",a.csv', ""]
        (tmp_path / f"edited {file_index} 100%.csv").write_bytes(
            line_ending.join(lines).encode()
        )
        assert collect_sorted_rows(exports.reload_silver_csv(spark, str(tmp_path))) == [
            (row_order, "a\r\nb\nc\rd", "a.csv") for row_order in range(file_index + 1)
        ]


def test_schema_validation_rejects_missing_parquet_column(spark, tmp_path):
    path = str(tmp_path / "narrow")
    records(spark, SILVER, [{}]).drop("notes").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        Table(spark, path, SILVER).read(verify=True)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_save_does_not_overwrite_unrelated_files(spark, tmp_path, file_format):
    unrelated_file = tmp_path / "letter.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            save(spark.range(1), str(path), file_format)
    assert unrelated_file.read_text() == "keep me"


def test_secret_is_not_exposed_in_query_plans(spark, monkeypatch):
    monkeypatch.setattr(exports, "save", lambda df, path: df)
    star_tables = create_star(spark, appointments=[(1, "a1"), (2, "a1"), (3, None)])
    visits_df = exports.export_pseudonymous_visits(
        star_tables, "made-up-secret", "unused"
    )
    first_pseudonym, second_pseudonym, null_pseudonym = (
        row[1] for row in collect_sorted_rows(visits_df)
    )
    assert (
        first_pseudonym == second_pseudonym
        and len(first_pseudonym) == 64
        and null_pseudonym is None
    )
    assert "made-up-secret" not in visits_df._jdf.queryExecution().toString()


def test_empty_secret_is_rejected(spark):
    with pytest.raises(ValueError):
        exports.export_pseudonymous_visits(create_star(spark), "", "unused")
