"""Tests for repairing persisted layers and star schemas. All people are fictional."""

from tests.support import at, records, collect_sorted_rows, create_star
from visitlake.plans.repairs import consolidate_patients, reparse_month_first_dates
from visitlake.plans.stages import write_silver
from visitlake.schema import BRONZE
from visitlake.sources.tables import Table


def test_reparse_deduplicates_across_files_and_is_idempotent(spark, lake, tmp_path):
    raw_rows = [
        ("us.csv", "Ana", "03/04/2024 10:00"),
        ("us.csv", None, "03/25/2024"),
        ("uk.csv", "Ana", "3 April 2024 10:00"),
        ("uk.csv", "Ana", "04/03/2024 10:00"),
    ]
    columns = ("source_file", "patient_name", "appointment_datetime")
    bronze = Table(spark, str(tmp_path / "bronze"), BRONZE)
    bronze.replace(
        records(spark, BRONZE, [dict(zip(columns, row)) for row in raw_rows])
    )
    write_silver(bronze, lake)

    changes = reparse_month_first_dates(bronze, lake)
    assert collect_sorted_rows(
        changes, "row_order", "appointment_datetime", "change"
    ) == [
        (1, at("2024-03-04 10:00"), "redated"),
        (2, at("2024-03-25"), "unchanged"),
        (3, at("2024-04-03 10:00"), "restored"),
        (4, at("2024-03-04 10:00"), "removed"),
    ]
    repaired = collect_sorted_rows(lake.table("silver").read())
    assert (
        collect_sorted_rows(reparse_month_first_dates(bronze, lake), "change")
        == [("unchanged",)] * 3
    )
    assert collect_sorted_rows(lake.table("silver").read()) == repaired
    assert collect_sorted_rows(lake.table("rejected").read()) == [repaired[1]]


def test_consolidation_keeps_most_used_patient_id_and_deduplicates_visits(
    spark, tmp_path
):
    dob = at("1990-01-01")
    may = at("2024-05-01")
    june = at("2024-06-01")
    patients = [("a", "Ana Ode", dob), ("b", "Anna Ode", dob), ("c", "Cy Ng", dob)]
    visits = [
        (1, "a", 1, may),
        (2, "b", 2, may),
        (3, "b", 1, june),
        (4, "zz"),
        (5, "zz"),
        (6,),
    ]
    star = consolidate_patients(
        create_star(spark, patients, appointments=visits), str(tmp_path)
    )

    consolidated_patients = collect_sorted_rows(
        star.patients, "patient_id", "patient_name"
    )
    assert consolidated_patients == [("b", "Anna Ode"), ("c", "Cy Ng")]
    assert collect_sorted_rows(
        star.appointments, "appointment_id", "patient_id", "record_count"
    ) == [
        (1, "b", 2),
        (3, "b", 1),
        (4, "zz", 1),
        (5, "zz", 1),
        (6, None, 1),
    ]
    patient_id_map, appointment_id_map = (
        dict(spark.read.parquet(f"{tmp_path}/{name}_ids.parquet").collect())
        for name in ("patient", "appointment")
    )
    assert patient_id_map == {"a": "b", "b": "b", "c": "c"}
    assert appointment_id_map == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
