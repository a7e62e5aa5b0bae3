"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod

from tests.awkward import write_dataset
from tests.support import (
    HEADER,
    at,
    records,
    collect_sorted_rows,
    settings,
    create_star,
)
from visitlake import schema
from visitlake.operators import cleaning, merging, reports
from visitlake.operators.frames import first_per_key
from visitlake.operators.star import attach_patient_key
from visitlake.plans.incremental import StarStore
from visitlake.sources import storage
from visitlake.sources.dataset import Dataset
from visitlake.streaming.layers import BronzeStream, SilverStream, StarStream
from visitlake.streaming.monitors import (
    FollowUpStream,
    HourlyLoadStream,
    RejectMonitorStream,
)
from visitlake.streaming.recurring import RecurringLoad
from visitlake.streaming.upsert import TAIL_BATCHES_KEY


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(autouse=True)
def short_tails(spark):
    """Compact every second batch so that all tests cover both compacted and uncompacted data."""
    with settings(spark, {TAIL_BATCHES_KEY: "2"}):
        yield


def crash_and_restart(job, landing):
    """Fail a batch after its writes but before the checkpoint commit, then restart to replay it."""

    def apply_then_crash(batch_df, batch_id):
        type(job).apply_batch(job, batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.apply_batch = apply_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(landing)
    del job.apply_batch
    job.catch_up(landing)


def ingest_in_batches(job, df, split_by="row_order"):
    """Ingest rows in three out-of-order batches, replaying the second, and yield after each."""
    landing = f"{job.root}-landing"
    for batch_id in range(3):
        df.filter(pmod(split_by, lit(3)) == batch_id).write.parquet(
            f"{landing}/{batch_id}"
        )
        if batch_id == 1:
            crash_and_restart(job, landing)
        else:
            job.catch_up(landing)
        yield batch_id


def ingest_and_collect(job, df, split_by="row_order"):
    list(ingest_in_batches(job, df, split_by))
    return collect_sorted_rows(job.read())


def test_csv_files_are_ingested_exactly_once(spark, root, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = BronzeStream(spark, root)
    # Synthetic data. The line with an unclosed quote is intentionally malformed.
    (landing / "b.csv").write_text(f'{HEADER}\nBo\n"open\nBo\n')
    (landing / "c.csv").write_text(f"{HEADER}\n\nCy\n")
    job.catch_up(str(landing), max_files=1)
    (landing / "a.csv").write_text(f"{HEADER}\nAna\n")
    crash_and_restart(job, str(landing))

    ingested_df = job.read().dropna(subset="ingestion_date")
    in_arrival_order = collect_sorted_rows(
        ingested_df, "row_order", "source_file", "line_no", "patient_name"
    )
    assert in_arrival_order[-1] == (4 + 3 + 2, "a.csv", 2, "Ana")
    assert sorted(row[1:] for row in in_arrival_order[:-1]) == [
        ("b.csv", 2, "Bo"),
        ("b.csv", 4, "Bo"),
        ("c.csv", 3, "Cy"),
    ]
    assert collect_sorted_rows(job.malformed_lines.read()) == [
        ("b.csv", 3, '"open', "broken_quote", None)
    ]


def test_ingests_file_with_old_modification_time(spark, root, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = BronzeStream(spark, root)
    for name, modified_at in (
        ("new.csv", at("2024-06-01")),
        ("old.csv", at("2020-06-01")),
    ):
        (landing / name).write_text(f"{HEADER}\nAna\n")
        os.utime(landing / name, (modified_at.timestamp(),) * 2)
        job.catch_up(str(landing))
    assert collect_sorted_rows(job.read(), "source_file") == [
        ("new.csv",),
        ("old.csv",),
    ]


def test_chained_streams_build_star_schema_from_csv(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Synthetic visits. The second file contains a duplicate of Ana's visit.
    for name, lines in (
        ("b.csv", "Ana,,,,Dr. Ume"),
        ("a.csv", "Ana,,,,Dr. Vo\nBo,,,,Dr. Vo"),
    ):
        (landing / name).write_text(f"{HEADER}\n{lines}\n")
        source = landing
        for stream_cls in (BronzeStream, SilverStream, StarStream):
            job = stream_cls(spark, str(tmp_path / stream_cls.__name__))
            job.catch_up(str(source))
            source = f"{job.root}/records"
    assert collect_sorted_rows(job.read(), "doctor_id", "doctor_name") == [
        (1, "Dr. Ume"),
        (2, "Dr. Vo"),
    ]


def test_stream_fails_on_missing_row_order(spark, root, data, tmp_path):
    landing = str(tmp_path / "landing")
    data.read("bronze_records").drop("row_order").write.parquet(landing)
    with pytest.raises(StreamingQueryException, match="no row_order"):
        SilverStream(spark, root).catch_up(landing)


def test_stream_fails_on_existing_batches_without_checkpoint(spark, root, data):
    job = HourlyLoadStream(spark, root)
    job.apply_batch(data.read("silver_records"), 0)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        job.catch_up(data.folder)


def test_silver_and_rejected_records_match_batch_layers(spark, root, data):
    job = SilverStream(spark, root)
    bronze = data.read("bronze_records")
    silver = cleaning.build_silver(bronze)
    assert ingest_and_collect(job, bronze) == collect_sorted_rows(silver)
    assert collect_sorted_rows(job.read_rejected()) == collect_sorted_rows(
        cleaning.rejected_records(silver)
    )

    job.apply_batch(bronze, 3)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(silver)


def test_star_stream_keeps_first_record_per_visit_and_stable_doctor_ids(
    spark, root, data
):
    job = StarStream(spark, root)
    silver = data.read("silver_records")
    doctor_snapshots = [
        set(collect_sorted_rows(job.doctors.read()))
        for _ in ingest_in_batches(job, silver)
    ]

    assert doctor_snapshots[0] <= doctor_snapshots[1] <= doctor_snapshots[2]
    doctor_keys = set(collect_sorted_rows(silver, *schema.DOCTOR_FIELDS))
    assert {row[1:] for row in doctor_snapshots[2]} == doctor_keys
    assert sorted(row[0] for row in doctor_snapshots[2]) == list(
        range(1, len(doctor_keys) + 1)
    )

    columns = job.read().drop("doctor_id").columns
    first_records = first_per_key(
        attach_patient_key(silver), schema.VISIT_KEY, "row_order"
    )
    assert collect_sorted_rows(job.read(), *columns) == collect_sorted_rows(
        first_records, *columns
    )
    genders = collect_sorted_rows(
        merging.aggregate_incoming_patients(silver), "patient_id", "gender"
    )
    assert collect_sorted_rows(job.patients.read(), "patient_id", "gender") == genders


def test_follow_up_stream_matches_batch_report(spark, root, data):
    _, doctors, appointments = data.star()
    expected = reports.follow_up_by_specialty(appointments, doctors).drop("position")
    job = FollowUpStream(spark, root, doctors)
    assert ingest_and_collect(
        job, appointments, "appointment_id"
    ) == collect_sorted_rows(expected)


def test_late_records_are_counted_in_their_event_time_window(spark, root):
    arrivals = [
        ("2021-03-14 02:00", "2021-03-21 02:00"),
        ("2021-03-14 02:30", "2021-03-21 02:30:01"),
        ("2021-03-14 02:59:59", "2025-01-01"),
        ("2021-03-14 03:00", "2021-03-01"),
    ]
    rows = [
        {"appointment_datetime": at(event_ts), "ingestion_date": at(ingest_ts)}
        for event_ts, ingest_ts in arrivals
    ]
    silver = records(spark, schema.SILVER, [*rows, {"location": "Ward 1"}])
    assert ingest_and_collect(HourlyLoadStream(spark, root), silver) == [
        (None, at("2021-03-14 02:00"), 3, 2),
        (None, at("2021-03-14 03:00"), 1, 0),
    ]


def test_rejects_are_counted_in_all_overlapping_windows(spark, root):
    rows = [
        {"ingestion_date": at("2021-03-14"), "patient_name": " N/A"},
        {"ingestion_date": at("2021-03-14 23:59"), "appointment_datetime": "1/2/2021"},
        {
            "ingestion_date": at("2021-03-15"),
            "patient_name": "Ana",
            "appointment_datetime": "?",
        },
    ]
    job = RejectMonitorStream(spark, root, days=2)
    assert ingest_and_collect(job, records(spark, schema.BRONZE, rows)) == [
        (at("2021-03-13"), at("2021-03-15"), 2, 2, 1, 1.0),
        (at("2021-03-14"), at("2021-03-16"), 3, 2, 2, 2 / 3),
        (at("2021-03-15"), at("2021-03-17"), 1, 0, 1, 0.0),
    ]


def crash_at_marker(monkeypatch, suffix):
    """Make the job fail just before writing a marker file whose path ends with `suffix`."""
    original_write_marker = storage.write_marker

    def write_or_crash(spark, path, text):
        if path.endswith(suffix):
            raise RuntimeError("made-up crash")
        original_write_marker(spark, path, text)

    monkeypatch.setattr(storage, "write_marker", write_or_crash)


def test_scanned_directories_and_scratch_space_stay_bounded_across_batches(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr("visitlake.scratch._shared_folder", lambda _: str(tmp_path))
    scratch = tmp_path / "visitlake"
    job = HourlyLoadStream(spark, root)
    landing = f"{root}-landing"
    scratch_entry_counts = []
    hours = [at("2024-01-05 09:00"), at("2024-02-05 09:00"), at("2024-03-05 09:00")]
    for batch_id in range(8):
        batch_hours = hours if batch_id == 0 else hours[: 1 + batch_id % 2]
        visits = records(
            spark, schema.SILVER, [{"appointment_datetime": h} for h in batch_hours]
        )
        visits.write.parquet(f"{landing}/{batch_id}")
        if batch_id == 4:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_at_marker(patch, ".fold")
                job.catch_up(landing)
            assert collect_sorted_rows(job.read(), "window_start", "record_count") == [
                *zip(hours, (4, 3, 1))
            ]
        job.catch_up(landing)
        input_dirs = {file.rsplit("/", 1)[0] for file in job.read().inputFiles()}
        assert len(input_dirs) <= len(hours) + 2
        scratch_entry_counts.append(
            len([*scratch.glob("*"), *scratch.glob("staging-*/*")])
        )
    assert collect_sorted_rows(job.read(), "window_start", "record_count") == [
        *zip(hours, (8, 5, 1))
    ]
    assert len(set(scratch_entry_counts[1:])) == 1


def test_recurring_load_ingests_each_file_once_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    job = RecurringLoad(StarStore(spark, str(tmp_path / "store")))
    landing.mkdir()
    job.start_from(
        create_star(spark, doctors=[(4, "Dr. Ume")], appointments=[(7,), (8, "orphan")])
    )
    # Synthetic data. The line with an unclosed quote is intentionally malformed.
    (landing / "a.csv").write_text(
        f'{HEADER}\nAna,,,,Dr. Ume\nAna\n"open\n{"x" * 101}\n,,,,Dr. Vo'
    )
    job.catch_up(str(landing))
    counts = {
        "bronze": 4,
        "malformed_lines": 1,
        "silver": 3,
        "rejected": 1,
        "set_aside": 1,
    }
    assert job.report(0) == counts | {"inserted": 2, "skipped": 0}

    (landing / "a.csv").write_text(f"{HEADER}\nNever read")
    (landing / "b.csv").write_text(f"{HEADER}\nAna,,,,Dr. Vo\nBo,,,,Dr. Vo")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_marker(patch, ".json")
        job.catch_up(str(landing))
    (landing / "c.csv").write_text(HEADER)
    for _ in range(2):
        job.catch_up(str(landing))
        stored = collect_sorted_rows(job.read(), "appointment_id", "doctor_id")
        assert stored == [(7, None), (8, 4), (9, 5), (10, 5)]
    assert job.report(2)["bronze"] == 0 and job.report(3) is None
    assert job.silver.read().count() == 5 and job.store.read_rejected().count() == 1
