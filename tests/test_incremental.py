"""Tests for idempotency and failure recovery in incremental loads. All records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support import at, records, collect_sorted_rows, settings, create_star
from visitlake.operators.reports import monthly_counts
from visitlake.operators.star import build_star
from visitlake.plans.incremental import MonthlyReport, StarStore
from visitlake.schema import SILVER
from visitlake.sources import storage
from visitlake.sources.tables import BatchTable, SnapshotTable
from visitlake.streaming.upsert import TAIL_BATCHES_KEY

ANA = {
    "patient_name": "Ana",
    "doctor_name": "Dr. Ume",
    "appointment_datetime": at("2024-01-05"),
}
BO_VISIT = {"patient_name": "Bo", "doctor_name": "Dr. Vo"}


class SimulatedCrash(Exception):
    """Raised to simulate termination of the job's process."""


def crash(*_):
    raise SimulatedCrash


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = StarStore(spark, str(tmp_path / "star"))
    seeded_store.seed(*build_star(records(spark, SILVER, [ANA])))
    return seeded_store


@pytest.fixture
def delivery(spark):
    rows = [
        ANA | {"gender": "Female", "reason": "sent again"},
        BO_VISIT | {"reason": "first", "gender": "Male"},
        BO_VISIT | {"reason": "second"},
        ANA | {"appointment_datetime": at("2020-02-02"), "reason": "late"},
    ]
    return records(spark, SILVER, rows)


EXPECTED_MERGED_ROWS = [(1, 1, None), (2, 2, "first"), (3, 1, "late")]


def visits(store):
    return collect_sorted_rows(
        store.star().appointments, "appointment_id", "doctor_id", "reason"
    )


def test_load_is_idempotent(store, delivery):
    assert store.load(delivery) == {"inserted": 2, "skipped": 2}
    assert collect_sorted_rows(
        store.patients.read(), "patient_name", "gender", "action"
    ) == [
        ("Ana", "Female", "updated"),
        ("Bo", "Male", "inserted"),
    ]
    assert store.load(delivery) == {"inserted": 0, "skipped": 4}
    assert collect_sorted_rows(store.patients.read(), "action") == [("unchanged",)] * 2
    assert collect_sorted_rows(store.doctors.read(), "doctor_id", "is_new") == [
        (1, False),
        (2, False),
    ]
    assert visits(store) == EXPECTED_MERGED_ROWS


def test_uncommitted_append_is_ignored_and_rewritten_on_retry(
    store, delivery, monkeypatch
):
    def write_without_commit(table, df, batch_id):
        no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        df.limit(1).write.options(**no_marker_options).parquet(
            table.batch(batch_id).path
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchTable, "write", write_without_commit)
        store.load(delivery)
    assert visits(store) == EXPECTED_MERGED_ROWS[:1]
    store.load(delivery)
    assert visits(store) == EXPECTED_MERGED_ROWS


def test_failed_merge_leaves_patients_table_readable(store, delivery):
    with pytest.raises(Exception, match="lost"):
        store.merge_patients(
            delivery.withColumn("gender", raise_error("lost").cast("string"))
        )
    assert collect_sorted_rows(store.star().patients, "patient_name") == [("Ana",)]


def test_load_prunes_unaffected_month_partitions(spark, store, tmp_path):
    (january_file,) = tmp_path.glob("star/appointments/*/visit_month=202401/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    january_file.write_bytes(b"unreadable")
    assert store.load(records(spark, SILVER, [BO_VISIT])) == {
        "inserted": 1,
        "skipped": 0,
    }
    assert collect_sorted_rows(
        store.appointments.batch(1).read(), "appointment_id"
    ) == [(2,)]


@pytest.mark.parametrize("note", ["[0, 1]\n", "[1, "], ids=["stale", "torn"])
def test_id_sequence_recovers_from_stale_or_truncated_high_water_mark(
    spark, store, delivery, note
):
    store.load(records(spark, SILVER, [BO_VISIT | {"reason": "first"}]))
    Path(store.root, "appointments.highest").write_text(note)
    Path(store.root, ".appointments.highest.crc").unlink()
    store.load(delivery)
    assert visits(store) == EXPECTED_MERGED_ROWS


def test_merge_writes_only_changed_patients(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    genders = ["Male", None, "Female", "Female"]
    with settings(spark, {TAIL_BATCHES_KEY: "3"}):
        store.seed(patients=build_star(records(spark, SILVER, [ANA])).patients)
        for gender, action in zip(
            genders, ["inserted", "unchanged", "updated", "unchanged"]
        ):
            store.merge_patients(
                records(spark, SILVER, [ANA, BO_VISIT | {"gender": gender}])
            )
            actions = collect_sorted_rows(
                store.patients.read(), "patient_name", "action"
            )
            assert actions == [("Ana", "unchanged"), ("Bo", action)]
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/patients"), "batch", "patient_name", "gender"
    )
    assert written_rows == [(0, "Ana", None), (1, "Bo", "Male"), (3, "Bo", "Female")]


def test_seed_does_not_overwrite_existing_store(spark, store):
    store.seed(*create_star(spark))
    assert [df.count() for df in store.star()] == [1, 1, 1]


def test_ids_start_at_one_in_empty_store(spark, tmp_path, delivery):
    store = StarStore(spark, str(tmp_path))
    store.load(delivery)
    assert visits(store) == [(1, 1, "sent again"), (2, 2, "first"), (3, 1, "late")]


def test_monthly_report_update_is_idempotent(
    spark, store, delivery, tmp_path, monkeypatch
):
    report = MonthlyReport(spark, str(tmp_path / "monthly"))
    existing_df = store.appointments.read()
    report.update(records(spark, SILVER, []), existing_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "replace", crash)
        report.update(delivery, existing_df)

    for _ in range(2):
        report.update(delivery, existing_df)
        assert collect_sorted_rows(report.read()) == [
            (None, 0, 1, 1),
            ("2020-02", 0, 1, 1),
            ("2024-01", 1, 0, 1),
        ]
    store.load(delivery)
    expected_df = monthly_counts(store.appointments.read())
    assert collect_sorted_rows(
        report.read(), "month", "count_after"
    ) == collect_sorted_rows(expected_df)


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "torn").write_text('{"rows"')
    assert storage.read_marker(spark, str(tmp_path / "torn")) == ""
