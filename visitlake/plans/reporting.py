"""Reporting jobs that build the standard reports and the dashboard datasets."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from visitlake.functions import wall_clock
from visitlake.operators import panels, reports
from visitlake.operators.frames import repartition_for_write, union_all
from visitlake.schema import Star, require_columns
from visitlake.scratch import materialize
from visitlake.session import run_concurrently
from visitlake.sources.tables import save

# Sentinel value that disables the doctor filter.
ALL_DOCTORS = "All"

# Maps each standard report's columns to their names in the combined `report_lines` output.
_REPORT_COLUMN_MAPPINGS = {
    "totals": {"table_name": "label"},
    "specialty_distribution": {"specialty": "label", "doctor_count": "row_count"},
    "appointments_by_doctor": {
        "doctor_name": "label",
        "specialty": "sub_label",
        "appointment_count": "row_count",
    },
    "follow_up_by_specialty": {"specialty": "label", "total_appointments": "row_count"},
    "top_patients_by_visits": {"patient_name": "label", "visit_count": "row_count"},
    "monthly_appointments": {"month": "label", "appointment_count": "row_count"},
}

# Maps each dashboard chart's columns to their names in the combined `dashboard_cells` output.
_CHART_COLUMN_MAPPINGS = {
    "kpi": {"metric": "label", "value": "value"},
    "age": {"age_from": "label", "patient_count": "value"},
    "gender": {"gender": "label", "patient_count": "value"},
    "specialty": {"specialty": "label", "doctor_count": "value"},
    "heatmap": {
        "day_of_week": "label",
        "hour": "sub_label",
        "appointment_count": "value",
    },
    "workload": {"doctor_name": "label", "total_appointments": "value"},
    "weekly": {"week": "label", "appointments": "value"},
}


def run_reports(
    star: Star, output: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Validate the star schema's columns, then save each standard report, sorted, under `output`.

    Appointments are scanned twice: once to aggregate by patient, and once by doctor and month for
    all other reports.
    """
    for spec, df in star.tables():
        require_columns(spec.name, df.schema, spec.schema)
    patients, doctors, appointments = star
    month = wall_clock.month_start(col("appointment_datetime")).alias("month")
    counts = materialize(reports.follow_up_counts(appointments, "doctor_id", month))
    visit_count = zeroifnull(F.sum("total_appointments"))
    months = counts.groupBy(wall_clock.month_label(col("month"))).agg(visit_count)
    ranked_reports = {
        "specialty_distribution": reports.specialty_distribution(doctors),
        "appointments_by_doctor": reports.rank_doctors(counts, doctors),
        "follow_up_by_specialty": reports.rank_specialties(counts, doctors),
        "top_patients_by_visits": reports.top_patients_by_visits(
            appointments, patients
        ),
        "monthly_appointments": reports.number_months(
            months.toDF("month", "appointment_count")
        ),
    }
    sorted_reports = {
        name: reports.sort_report(report) for name, report in ranked_reports.items()
    }
    totals = reports.table_totals(
        star._replace(appointments=counts), appointments=visit_count
    )
    return _save_all({"totals": totals, **sorted_reports}, output, file_format)


def report_lines(saved_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the results of `run_reports` into one table with a row per report line."""
    lines = union_all(
        saved_reports[name]
        .withColumnsRenamed(column_mapping)
        .withColumn("report", lit(name))
        for name, column_mapping in _REPORT_COLUMN_MAPPINGS.items()
    )
    measures = ("position", "row_count", "follow_ups", "follow_up_percentage")
    return lines.select("report", "label", "sub_label", *measures)


def refresh_dashboard(
    star: Star,
    rejected: DataFrame,
    output: str,
    *,
    today: date,
    doctor: str | Column = ALL_DOCTORS,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    minutes: int | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Save every dashboard dataset under `output`, optionally filtered by doctor and date range.

    The filters apply to the timeline, the heatmap, the workload and the weekly trend. The KPIs,
    demographics and specialties always cover the whole network.

    On the timeline, a visit's duration is its booked `duration_minutes`, falling back to `minutes`.
    If both are missing, it has no end time.
    """
    patients, doctors, appointments = star
    is_all_doctors = isinstance(doctor, str) and doctor == ALL_DOCTORS
    view = panels.reporting_view(
        appointments, doctors, None if is_all_doctors else doctor, start, end
    )
    duration_cols = {"duration_minutes"} & set(appointments.columns)
    duration = coalesce(*duration_cols, lit(minutes).cast("int"))
    datasets = {
        "kpi": reports.headline_counts(star, rejected).unpivot(
            [], None, "metric", "value"
        ),
        "age": panels.age_histogram(patients, today),
        "gender": panels.gender_distribution(patients),
        "specialty": reports.specialty_distribution(doctors),
        "timeline": panels.appointment_timeline(view, duration),
        "rejected": repartition_for_write(rejected),
        "doctor_names": panels.doctor_names(doctors),
        "date_bounds": panels.appointment_date_bounds(appointments),
    }
    saved_datasets = _save_all(datasets, output, file_format)
    # The saved timeline holds exactly the filtered visits, so the fact table is not read again.
    visits = saved_datasets["timeline"].withColumnRenamed(
        "start_time", "appointment_datetime"
    )
    filtered_datasets = {
        "heatmap": panels.heatmap_cells(visits),
        "workload": panels.doctor_workload(visits),
        "weekly": panels.weekly_appointments(visits),
    }
    return saved_datasets | _save_all(filtered_datasets, output, file_format)


def refresh_filter_cube(
    appointments: DataFrame,
    doctors: DataFrame,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Save the `filter_cube` under `output`, for a dashboard that applies its own filters."""
    return save(
        panels.filter_cube(appointments, doctors), f"{output}/filter_cube", file_format
    )


def dashboard_cells(saved_datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the charts of `refresh_dashboard` into one table with a row per cell."""

    def select_cells(panel: str, column_mapping: Mapping[str, str]) -> DataFrame:
        columns = (
            col(source).cast("bigint" if target == "value" else "string").alias(target)
            for source, target in column_mapping.items()
        )
        return saved_datasets[panel].select(lit(panel).alias("panel"), *columns)

    combined = union_all(
        select_cells(panel, mapping)
        for panel, mapping in _CHART_COLUMN_MAPPINGS.items()
    )
    return combined.select("panel", "label", "sub_label", "value")


def _save_all(
    datasets: Mapping[str, DataFrame], output: str, file_format: str
) -> dict[str, DataFrame]:
    write_tasks = {
        name: partial(save, df, f"{output}/{name}", file_format)
        for name, df in datasets.items()
    }
    return run_concurrently(next(iter(datasets.values())).sparkSession, write_tasks)
