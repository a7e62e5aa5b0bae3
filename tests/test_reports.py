"""Edge case tests for reports and dashboard filters. All people are fictional."""

from datetime import date

import pytest
from pyspark.sql.functions import col, weekofyear

from tests.support import at, records, collect_sorted_rows, create_star, table
from visitlake.functions.ratios import percentage
from visitlake.operators import panels, reports
from visitlake.plans import reporting
from visitlake.schema import BIGINT, SILVER, SchemaMismatchError, build_schema
from visitlake.sources.dataset import Dataset

DOCTORS = [(1, "Dr. Ume", "Skin"), (2, "Dr. Ume", "Eyes"), (3, "Dr. Vo", "Feet")]


def create_star_with_visits(spark, *times):
    rows = [
        (visit_id, None, 1, time and at(time))
        for visit_id, time in enumerate(times, start=1)
    ]
    return create_star(spark, doctors=DOCTORS, appointments=rows)


def test_percentage_is_exact_and_rounds_half_up(spark):
    counts = [(0, 0), (0, 7), (1, 3), (23, 160), (2**62, 2**63 - 1)]
    df = table(spark, build_schema(part=BIGINT, whole=BIGINT), counts)
    result = df.select("*", percentage(col("part"), col("whole")))
    assert [row[2] for row in collect_sorted_rows(result)] == [
        None,
        0.0,
        33.33,
        14.38,
        50.0,
    ]


def test_specialty_with_only_null_flags_has_null_rate_and_ranks_last(spark):
    flags = [(1, True), (1, None), (2, True), (3, None), (99, True), (None, True)]
    rows = [{"doctor_id": doctor_id, "follow_up": flag} for doctor_id, flag in flags]
    _, doctors, appointments = create_star(spark, doctors=DOCTORS, appointments=rows)
    assert collect_sorted_rows(
        reports.follow_up_by_specialty(appointments, doctors)
    ) == [
        ("Eyes", 1, 1, 100.0, 1),
        ("Feet", 1, None, None, 3),
        ("Skin", 2, 1, 100.0, 1),
    ]


def test_top_patients_groups_and_breaks_ties_by_name(spark):
    patients = [
        ("a", "Bo", None, "Male"),
        ("a", "Bo"),
        ("b", "Bo"),
        ("c", "Al"),
        ("d", None),
    ]
    star = create_star(spark, patients, appointments=list(enumerate("abcd")))
    top_patients = reports.top_patients_by_visits(
        star.appointments, star.patients, limit=2
    )
    assert collect_sorted_rows(top_patients) == [(None, 1, 2), ("Bo", 2, 1)]


def test_end_date_includes_full_day_but_end_timestamp_does_not(spark):
    star = create_star_with_visits(
        spark, "2024-05-01", "2024-05-01 23:59:59.999999", "2024-05-02", None
    )

    def get_filtered_ids(**bounds):
        filtered_df = panels.filter_by_date_range(star.appointments, **bounds)
        return [row[0] for row in collect_sorted_rows(filtered_df)]

    assert get_filtered_ids() == [1, 2, 3]
    assert get_filtered_ids(start=date(2024, 5, 1), end=date(2024, 5, 1)) == [1, 2]
    assert get_filtered_ids(end=at("2024-05-01")) == [1]


def test_weekly_appointments_aggregate_across_years_unless_by_year(spark):
    star = create_star_with_visits(
        spark, "2021-01-01", "2021-01-05", "2022-01-04", None
    )
    assert collect_sorted_rows(panels.weekly_appointments(star.appointments)) == [
        (1, 2),
        (53, 1),
    ]
    by_year = panels.weekly_appointments(star.appointments, by_year=True)
    assert collect_sorted_rows(by_year) == [(2020, 53, 1), (2021, 1, 1), (2022, 1, 1)]


def test_age_histogram_includes_negative_ages(spark):
    birth_dates = ["2024-06-01", "2023-12-31", "2014-01-01", None]
    star = create_star(spark, [("key", None, dob and at(dob)) for dob in birth_dates])
    histogram = panels.age_histogram(star.patients, date(2023, 1, 1), width=10)
    assert collect_sorted_rows(histogram) == [(-10, -1, 1), (0, 9, 2)]


def test_filter_cube_totals_match_panels(spark, data_root):
    _, doctors, appointments = Dataset(spark, f"{data_root}/sf0.001").star()
    cube = panels.filter_cube(appointments, doctors)
    view = panels.reporting_view(appointments, doctors)
    per_doctor = (
        cube.filter("NOT all_doctors").groupBy("doctor_name").sum("appointment_count")
    )
    per_week = cube.filter("all_doctors").groupBy(weekofyear("visit_date"))
    assert collect_sorted_rows(per_doctor) == collect_sorted_rows(
        panels.doctor_workload(view)
    )
    assert collect_sorted_rows(
        per_week.sum("appointment_count")
    ) == collect_sorted_rows(panels.weekly_appointments(view))


def test_saved_reports_preserve_sort_order(spark, tmp_path):
    star = create_star_with_visits(
        spark, "2024-03-01", "2023-12-01", None, "2024-01-01", "2024-03-02"
    )
    reporting.run_reports(star, str(tmp_path), "csv")
    files = sorted((tmp_path / "monthly_appointments").glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert lines == [",1,1", "2023-12,1,2", "2024-01,1,3", "2024-03,2,4"]


def test_reports_raise_on_missing_column(spark, tmp_path):
    star = create_star(spark)
    with pytest.raises(SchemaMismatchError, match="doctors"):
        reporting.run_reports(
            star._replace(doctors=star.doctors.drop("specialty")), str(tmp_path)
        )


def test_dashboard_refresh_overwrites_previous_datasets(spark, tmp_path):
    star = create_star_with_visits(spark, "2024-05-06 09:00", "2024-05-07 10:00")
    inputs = (star, records(spark, SILVER, [{}]), str(tmp_path))

    unfiltered = reporting.refresh_dashboard(
        *inputs, today=date(2024, 6, 1), minutes=60
    )
    assert collect_sorted_rows(unfiltered["heatmap"]) == [
        ("Monday", 9, 1),
        ("Monday", 10, 0),
        ("Tuesday", 9, 0),
        ("Tuesday", 10, 1),
    ]
    assert collect_sorted_rows(unfiltered["timeline"], "end_time")[0] == (
        at("2024-05-06 10:00"),
    )

    filtered = reporting.refresh_dashboard(
        *inputs, today=date(2024, 6, 1), doctor="Dr. Vo"
    )
    assert (
        collect_sorted_rows(filtered["timeline"])
        == collect_sorted_rows(filtered["heatmap"])
        == []
    )
    assert collect_sorted_rows(filtered["doctor_names"]) == [
        ("Dr. Ume", 1),
        ("Dr. Vo", 2),
    ]
    assert collect_sorted_rows(filtered["date_bounds"]) == [
        (at("2024-05-06 09:00"), at("2024-05-07 10:00"))
    ]
    assert dict(filtered["kpi"].collect())["total_appointments"] == 2
    assert filtered["rejected"].count() == 1
