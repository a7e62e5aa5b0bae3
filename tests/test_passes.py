"""Tests for query execution cost: files read, table scans and shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, nullif

from tests.support import HEADER, collect_sorted_rows, settings, create_star, table
from visitlake.operators import constraints, ingest, merging
from visitlake.operators.panels import filter_by_date_range
from visitlake.operators.skew import apply_bloom_filter
from visitlake.operators.star import attach_patient_key, build_star
from visitlake.plans.incremental import StarStore
from visitlake.plans.stages import write_gold
from visitlake.queries import catalog
from visitlake.schema import APPOINTMENTS, FEED_LINES, PATIENTS, SILVER, VISIT_KEY
from visitlake.scratch import materialize
from visitlake.sources.dataset import Dataset
from visitlake.streaming import layers


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def store(spark, data, tmp_path_factory):
    seeded_store = StarStore(spark, str(tmp_path_factory.mktemp("store")))
    seeded_store.seed(*data.star())
    return seeded_store


@pytest.fixture
def static_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def run_and_list_plan_nodes(df):
    def flatten_plan(node):
        children = node.children()
        return [
            node,
            *(
                n
                for i in range(children.size())
                for n in flatten_plan(children.apply(i))
            ),
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def metric(nodes, node_prefix, column, metric_name):
    """Return the metric value of each plan node that matches `node_prefix` and outputs `column`."""
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
        and column in node.output().toString()
    ]


def test_date_filter_prunes_month_partitions(data, store, lake, static_plans):
    write_gold(data.table("silver_records"), lake)
    for star, year in ((lake.star(), 2024), (store.star(), 2022)):
        files = star.appointments.inputFiles()
        may_files = [file for file in files if f"visit_month={year}05" in file]
        may_df = filter_by_date_range(
            star.appointments, date(year, 5, 1), date(year, 5, 31)
        )
        assert metric(
            run_and_list_plan_nodes(may_df), "Scan", "visit_month", "numFiles"
        ) == [len(may_files)]
        assert 0 < len(may_files) < len(files) / 20


def test_merge_prunes_month_partitions_and_shuffles_only_matched_notes(
    data, store, as_if_large, static_plans, monkeypatch
):
    month = col("appointment_datetime").cast("string").substr(1, 7)
    delivery_df = data.read("silver_records").filter(
        month.isNull() | (month == "2022-05")
    )
    _, doctors_df, existing_df = store.star()

    new_visits_df = merging.find_new_visit_records(delivery_df, existing_df)
    assert metric(
        run_and_list_plan_nodes(new_visits_df), "Scan", "visit_month", "numFiles"
    ) == [2]
    unpartitioned_df = data.read("appointments")
    assert collect_sorted_rows(new_visits_df) == collect_sorted_rows(
        merging.find_new_visit_records(delivery_df, unpartitioned_df)
    )

    keyed_df = attach_patient_key(delivery_df)
    resent_count = existing_df.join(keyed_df, list(VISIT_KEY), "left_semi").count()
    monkeypatch.setattr(merging, "measured", lambda df: df)
    nodes = run_and_list_plan_nodes(
        merging.resent_visit_changes(delivery_df, existing_df, doctors_df)
    )
    assert metric(nodes, "Scan", "visit_month", "numFiles") == [1]
    shuffled_row_counts = metric(
        nodes, "Exchange", "valueWith", "shuffleRecordsWritten"
    )
    assert 0 < sum(shuffled_row_counts) <= resent_count


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    filtered_rows = set(collect_sorted_rows(apply_bloom_filter(df, keys_df)))
    assert (
        set(collect_sorted_rows(keys_df)) <= filtered_rows
        and len(filtered_rows) < 1_020
    )


def test_lines_are_parsed_and_routed_in_single_codegen_stage(data, static_plans):
    nodes = run_and_list_plan_nodes(ingest.route_lines(data.read("feed_lines")))
    is_codegen = [node.nodeName().startswith("WholeStageCodegen") for node in nodes]
    assert is_codegen[0] and not any(is_codegen[1:])


def test_build_star_computes_row_order_bounds_without_extra_scan(data, monkeypatch):
    silver_df = data.read("silver_records").withColumn(
        "row_order", (col("row_order") - 99) * 2**33
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(silver_df), "first", lambda _: pytest.fail("Silver is scanned again")
        )
        ids_df = build_star(silver_df).appointments.select("appointment_id")
    assert collect_sorted_rows(ids_df) == [(i + 1,) for i in range(silver_df.count())]
    assert "_block_30" in ids_df._jdf.queryExecution().optimizedPlan().toString()


def made_up(spark, schema, count, **exprs):
    """Generate `count` rows in two partitions from SQL expressions over `id`. Other columns are null."""
    columns = (
        expr(exprs.get(c.name, "NULL")).cast(c.dataType).alias(c.name) for c in schema
    )
    return spark.range(count, numPartitions=2).select(*columns)


def test_large_delivery_shuffles_only_duplicate_and_existing_visits(
    spark, as_if_large, static_plans
):
    datetime_expr = "IF(id % 2 = 0, '2024-01-05', NULL)"
    delivery_df = made_up(
        spark,
        SILVER,
        2_010,
        row_order="id",
        patient_name="id % 2000",
        appointment_datetime=datetime_expr,
    )
    existing_df = attach_patient_key(
        delivery_df.filter("row_order BETWEEN 5 AND 24")
    ).select(*VISIT_KEY)
    new_visits_df = merging.find_new_visit_records(
        delivery_df.union(delivery_df.filter("row_order = 99")), existing_df
    )
    shuffled_row_counts = metric(
        run_and_list_plan_nodes(new_visits_df),
        "Exchange",
        "valueWith",
        "shuffleRecordsWritten",
    )
    assert collect_sorted_rows(new_visits_df, "row_order") == [
        (n,) for n in range(2_000) if not 5 <= n <= 24
    ]
    assert 0 < sum(shuffled_row_counts) < 100


def test_validation_shuffles_only_patients_with_duplicate_keys(
    spark, as_if_large, monkeypatch
):
    input_counts = []
    first_per_key = constraints.first_per_key

    def spy_first_per_key(df, *args, **kwargs):
        input_counts.append(df.count())
        return first_per_key(df, *args, **kwargs)

    monkeypatch.setattr(constraints, "first_per_key", spy_first_per_key)
    key_expr = "id % 2000"
    gender_expr = "IF(id < 2000, 'Male', 'Female')"
    patients_df = made_up(
        spark, PATIENTS.schema, 2_002, patient_id=key_expr, gender=gender_expr
    )
    valid, quarantined = constraints.validate_star(
        create_star(spark)._replace(patients=patients_df)
    )
    assert collect_sorted_rows(valid.patients.groupBy("gender").count()) == [
        ("Female", 2),
        ("Male", 1_998),
    ]
    assert collect_sorted_rows(quarantined.patients, "patient_id", "gender") == [
        ("0", "Male"),
        ("1", "Male"),
    ]
    assert 0 < sum(input_counts) < 100


def test_many_foreign_key_violations_do_not_shuffle_valid_visits(
    spark, as_if_large, static_plans
):
    key_exprs = {
        "patient_id": "CASE WHEN id < 10 THEN string(id) WHEN id % 2 = 0 THEN 'a1' END",
        "doctor_id": "CASE WHEN id BETWEEN 5 AND 14 THEN id WHEN id % 3 = 0 THEN 1 END",
    }
    visits_df = made_up(
        spark, APPOINTMENTS.schema, 2_000, appointment_id="id", notes="id", **key_exprs
    )
    star = create_star(spark, [("a1",)], [(1,)])._replace(appointments=visits_df)
    flagged_df = constraints.flag_violations(star).appointments
    shuffled_row_counts = metric(
        run_and_list_plan_nodes(flagged_df),
        "Exchange",
        "notes",
        "shuffleRecordsWritten",
    )
    expected_violations = (
        ["unknown_patient_id"] * 10 + ["unknown_doctor_id"] * 5 + [None] * 1_985
    )
    assert collect_sorted_rows(flagged_df, "appointment_id", "problem") == list(
        enumerate(expected_violations)
    )
    assert 0 < sum(shuffled_row_counts) < 100


@pytest.mark.parametrize(("count", "regrouped"), [(40_000, False), (400, True)])
def test_seed_repartitions_only_to_avoid_small_files(
    spark, tmp_path, as_if_large, written_plans, count, regrouped
):
    datetime_expr = "IF(id % 2 = 0, '2024-01-05', NULL)"
    visits_df = made_up(
        spark,
        APPOINTMENTS.schema,
        count,
        appointment_id="id",
        appointment_datetime=datetime_expr,
    )
    seeded_store = StarStore(spark, str(tmp_path))
    seeded_store.seed(appointments=visits_df)
    assert collect_sorted_rows(
        seeded_store.appointments.read(), *APPOINTMENTS.columns
    ) == collect_sorted_rows(visits_df)
    assert ("Exchange" in "".join(written_plans)) == regrouped


def test_bronze_batch_materializes_fields_once_and_writes_zstd(
    spark, tmp_path, monkeypatch
):
    staged_columns = []

    def spy_materialize(df):
        staged_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(layers, "materialize", spy_materialize)
    job = layers.BronzeStream(spark, str(tmp_path))
    # Synthetic patient record.
    job.apply_batch(
        table(spark, FEED_LINES, [("a.csv", 1, HEADER), ("a.csv", 2, "Ana")]), 0
    )
    assert collect_sorted_rows(job.read(), "patient_name") == [("Ana",)]
    assert "patient_name" in staged_columns and "fields" not in staged_columns
    assert all(file.endswith(".zstd.parquet") for file in job.read().inputFiles())
