"""End-to-end load tests on CSV files: reruns, restarts and missing inputs. All rows are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import HEADER, at, collect_sorted_rows
from visitlake.operators.star import denormalize
from visitlake.plans import stages
from visitlake.plans.load import run_load, run_stage, saved_row_counts
from visitlake.schema import APPOINTMENTS
from visitlake.sources.lake import Lake

FEED_LINES = [
    HEADER,
    "Ana Ode,03/04/1990,F,June 21, 2024 10:30,Dr. Ume,Skin,Ward 1, Rash,N/A,Yes",
    "Ana Ode,1990-04-03,F,21/06/2024 10:30 AM,Dr. Vo,Eyes,Ward 2,Resent,,No",
    '"cut off on purpose',
    "NULL,soon,M,31/06/2024,Dr. Vo,Eyes,Ward 2,Squint,,no",
    f"Bo Ek,Unknown,M,1 Jul 2024 9 AM,Dr. Ume,Skin,{'x' * 201},Itch,,yes",
    "Cy Ng,1 Jan 2000,M,2 Jul 2024 9 AM,Dr. Ume,Skin,Ward 1,Itch,,yes",
]
EXPECTED_LOADED_ROWS = [
    (1, "Ana Ode", at("2024-06-21 10:30"), 1, "Rash"),
    (2, None, at("2024-06-30"), 2, "Squint"),
    (4, "Cy Ng", at("2024-07-02 09:00"), 1, "Itch"),
]


class SimulatedCrash(Exception):
    """Raised to simulate termination of the job's process."""


def simulate_crash(*_):
    raise SimulatedCrash


def write_feed(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


@pytest.fixture
def feed(tmp_path):
    return write_feed(tmp_path / "feed.csv", FEED_LINES)


def loaded(star):
    columns = (
        "appointment_id",
        "patient_name",
        "appointment_datetime",
        "doctor_id",
        "reason",
    )
    return collect_sorted_rows(denormalize(star), *columns)


def list_part_files(lake, *layers):
    return {file for layer in layers for file in Path(lake.root, layer).rglob("part-*")}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_load_accounts_for_every_line(spark, feed, lake, warehouse, file_format):
    lake = replace(lake, file_format=file_format)
    reports = {
        result.layer: result.report for result in run_load(feed, lake, warehouse)
    }

    assert reports["bronze"]["rows"] == {
        "records": 5,
        "malformed_lines": 1,
        "changed_headers": 0,
    }
    assert reports["bronze"]["missing_values"]["notes"] == 5
    assert reports["silver"]["duplicates_removed"] == 1
    assert reports["silver"]["unreadable_dates"] == 1
    assert reports["rejected"]["rows"] == {"records": 1}
    assert reports["warehouse"]["set_aside"] == {
        "patients": 0,
        "doctors": 0,
        "appointments": 1,
    }
    assert loaded(warehouse.star()) == EXPECTED_LOADED_ROWS
    quarantined_df = warehouse.set_aside(APPOINTMENTS).read()
    assert collect_sorted_rows(quarantined_df, "appointment_id", "problem") == [
        (3, "too_long")
    ]
    assert collect_sorted_rows(lake.table("gold", "summary_stats").read()) == [
        (4, 2, 4, "Skin|Eyes", "2024-06-21 to 2024-07-02", "3/4")
    ]
    assert Lake.find(spark, lake.root) == lake


def test_stale_layers_remain_readable_but_are_not_reused_on_resume(
    feed, lake, warehouse, tmp_path
):
    run_load(
        write_feed(tmp_path / "earlier.csv", [HEADER, FEED_LINES[-1]]), lake, warehouse
    )
    with pytest.raises(SimulatedCrash), lake.rebuilding("bronze"):
        simulate_crash()
    assert lake.star().appointments.count() == 1
    assert not any(
        map(lake.current_report, ["bronze", "silver", "rejected", "gold", "warehouse"])
    )

    stages.write_bronze(feed, lake)
    results = run_load(feed, lake, warehouse, resume=True)
    assert [result.reused for result in results] == [True, False, False, False, False]
    assert loaded(warehouse.star()) == EXPECTED_LOADED_ROWS


def test_resume_requires_only_silver_layer(feed, lake, warehouse, tmp_path):
    archive = replace(lake, root=str(tmp_path / "archive"))
    stages.write_bronze(feed, archive)
    stages.write_silver(archive.table("bronze"), lake)

    results = run_load(str(tmp_path / "gone.csv"), lake, warehouse, resume=True)
    assert [result.layer for result in results if not result.reused] == [
        "rejected",
        "gold",
        "warehouse",
    ]
    assert loaded(warehouse.star()) == EXPECTED_LOADED_ROWS


def test_load_stops_after_bronze_when_feed_has_no_records(lake, warehouse, tmp_path):
    results = run_load(
        write_feed(tmp_path / "empty.csv", [HEADER, ""]), lake, warehouse
    )
    assert collect_sorted_rows(saved_row_counts(results, lake, warehouse)) == [
        ("bronze", "records", 0, False)
    ]
    assert lake.report("silver") is None
    assert not warehouse.is_published()


def test_missing_feed_fails_before_modifying_any_layer(feed, lake, warehouse, tmp_path):
    original_report = stages.write_bronze(feed, lake)
    with pytest.raises(FileNotFoundError):
        run_load(str(tmp_path / "absent.csv"), lake, warehouse)
    assert lake.report("bronze") == original_report


@pytest.mark.parametrize("layer", ["silver", "gold", "warehouse"])
def test_stage_requires_upstream_layer(lake, warehouse, layer):
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        run_stage(layer, lake, warehouse)


def test_rejected_stage_only_warns_when_silver_is_missing(lake, warehouse, caplog):
    assert run_stage("rejected", lake, warehouse) is None
    assert "no silver layer" in caplog.text


def test_rejects_can_be_excluded_from_gold_and_are_cleared_by_next_load(
    feed, lake, tmp_path
):
    def load_and_count_rejects(path):
        stages.write_bronze(path, lake)
        stages.write_silver(lake.table("bronze"), lake)
        stages.write_rejected(lake.table("silver"), lake)
        return lake.table("rejected").read().count()

    assert load_and_count_rejects(feed) == 1
    gold_report = stages.write_gold(lake.table("silver"), lake, drop_rejects=True)
    assert gold_report["rows"] == {
        "patients": 3,
        "doctors": 1,
        "appointments": 3,
        "summary_stats": 1,
    }
    assert (
        load_and_count_rejects(write_feed(tmp_path / "named.csv", FEED_LINES[:2])) == 0
    )
