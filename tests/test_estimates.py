"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.awkward import write_dataset
from tests.support import at, collect_sorted_rows, run_sql, create_star
from visitlake.operators import sketches
from visitlake.queries import estimates, estimates_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, tmp_path):
    return (
        f"{data_root}/sf0.1" if request.param == "sample" else write_dataset(tmp_path)
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_patients(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in run_sql(folder, estimates_sql.DISTINCT_PATIENTS).fetchall()
    }
    approx = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_distinct_patients(spark, folder)
        )
    }
    assert approx.keys() == exact.keys()
    assert all(is_within_tolerance(approx[group], exact[group]) for group in exact)


def test_monthly_sketches_merge_across_selected_months(spark):
    patient_months = [("a", "01"), ("a", "02"), ("", "02"), ("c", "03")]
    visits = [
        (1, patient_id, 1, at(f"2024-{month}-09"))
        for patient_id, month in patient_months
    ]
    _, doctors_df, appointments_df = create_star(
        spark, doctors=[(1,)], appointments=visits
    )
    sketches_df = sketches.monthly_patient_sketches(appointments_df, doctors_df)
    assert collect_sorted_rows(
        sketches.distinct_patients(sketches_df, ["2024-01", "2024-02"])
    ) == [(None, 3, 2)]


def test_column_cardinality(spark, folder):
    exact = sorted(run_sql(folder, estimates_sql.COLUMN_CARDINALITY).fetchall())
    approx = collect_sorted_rows(estimates.approx_column_cardinality(spark, folder))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert all(
        is_within_tolerance(approx_row[2], exact_row[2])
        for approx_row, exact_row in zip(approx, exact)
    )


def test_age_quartiles(spark, folder):
    exact = dict(run_sql(folder, estimates_sql.SORTED_VISIT_AGES).fetchall())
    approx = collect_sorted_rows(estimates.approx_visit_age_quantiles(spark, folder))
    assert {row[0]: row[1] for row in approx} == {
        group: len(ages) for group, ages in exact.items()
    }
    for specialty, count, *quartiles in approx:
        for quantile, age in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(exact[specialty], age) <= (quantile + 0.001) * count + 1
            assert bisect_right(exact[specialty], age) >= (quantile - 0.001) * count - 1


def test_frequent_reasons(spark, folder):
    exact = dict(run_sql(folder, estimates_sql.REASON_COUNTS).fetchall())
    total = sum(exact.values())
    approx = collect_sorted_rows(estimates.approx_frequent_reasons(spark, folder))
    assert {row[0] for row in approx} >= {
        key for key in exact if exact[key] >= 0.005 * total
    }
    for reason, estimate, reported_total in approx:
        assert exact[reason] >= 0.003 * total == 0.003 * reported_total
        assert abs(estimate - exact[reason]) <= 0.001 * total


def test_frequent_reasons_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_reason = (
        "fi\N{LATIN SMALL LETTER E WITH GRAVE}vre \N{FACE WITH THERMOMETER}"
    )
    reason_expr = when(row_id % 200 == 0, frequent_reason).when(
        row_id % 400 == 1, "rare"
    )
    visits_df = spark.range(200_000).select(
        reason_expr.otherwise(F.hex("id")).alias("reason")
    )
    ((actual_reason, estimate, total),) = collect_sorted_rows(
        sketches.frequent_reasons(visits_df)
    )
    assert (actual_reason, total) == (frequent_reason, 200_000)
    assert abs(estimate - 1_000) <= 200
