"""Repair jobs for saved data: reparse misread dates and merge duplicate patients."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from visitlake.functions.date_text import swap_day_month_year_last
from visitlake.operators import cleaning
from visitlake.operators.constraints import deduplicate_patients
from visitlake.operators.frames import first_per_key
from visitlake.operators.identity import patient_identity_clusters
from visitlake.operators.profiling import date_order_by_file
from visitlake.operators.skew import skew_aware_join, measured
from visitlake.plans import stages
from visitlake.schema import APPOINTMENTS, DATE_FIELDS, PATIENTS, VISIT_KEY, Star
from visitlake.scratch import materialize
from visitlake.sources.lake import Lake
from visitlake.sources.tables import Table, save

log = logging.getLogger(__name__)


def reparse_month_first_dates(bronze: Table, lake: Lake) -> DataFrame:
    """Rebuild silver and rejected, reparsing the dates of files detected as month-first.

    Deduplication is rerun across all files, so records from other files may be removed or restored.
    Bronze is not modified, and rerunning the repair produces the same layer. The job saves `files`
    and the returned `changes` under `<lake>/month_first`. `changes` lists every record in silver
    before or after the repair, as now parsed, marked as removed, restored, redated or unchanged.
    """
    records = bronze.read()
    grammar = stages.load_feed_format(lake).grammar
    dates = struct(*DATE_FIELDS)
    before = materialize(
        lake.table("silver").read().select("row_order", dates.alias("before"))
    )
    month_first_files = date_order_by_file(records, grammar).filter(
        "likely_month_first"
    )
    files = save(month_first_files, f"{lake.root}/month_first/files", lake.file_format)

    def swap_if_month_first(name: str) -> Column:
        text = col(name)
        return when(
            col("likely_month_first"), swap_day_month_year_last(text)
        ).otherwise(text)

    flagged = skew_aware_join(records, files, "source_file", spread_by="row_order")
    corrected = flagged.withColumns(
        {name: swap_if_month_first(name) for name in DATE_FIELDS}
    )
    stages.write_silver(corrected.select(records.columns), lake)
    stages.write_rejected(lake.table("silver"), lake)

    output_cols = ["row_order", "source_file", "patient_name", *DATE_FIELDS]
    after = lake.table("silver").read()
    change = (
        when(col("before").isNull(), "restored")
        .when(col("before") != dates, "redated")
        .otherwise("unchanged")
    )
    current = after.join(before, "row_order", "left").select(
        *output_cols, change.alias("change")
    )
    removed_keys = measured(
        before.join(after, "row_order", "left_anti").select("row_order")
    )
    removed = cleaning.normalize_for_dedup(
        corrected.join(removed_keys, "row_order", "left_semi"), grammar
    )
    removed = cleaning.normalize_null_tokens(removed, ["patient_name"])
    changes = current.union(removed.select(*output_cols, lit("removed")))
    changes = save(changes, f"{lake.root}/month_first/changes", lake.file_format)
    counts = dict(changes.groupBy("change").count().collect())
    log.info("Read %d files again, month first: %s", files.count(), counts)
    return changes


def consolidate_patients(star: Star, output: str) -> Star:
    """Save and return a star schema with one patient per person, as `<output>/<table>.parquet`.

    Each person's surviving key is the one with the most appointments, or the lowest on a tie, and
    all their visits are remapped to it. Visits that then share a timestamp are deduplicated to the
    lowest id, with its `former_patient_id` and a `record_count` of the rows merged. Visits with a
    null or unmatched patient are left unchanged. The `patient_ids` and `appointment_ids` tables map
    every former id to its surviving id.
    """

    def save_table(df: DataFrame, name: str) -> DataFrame:
        return save(df, f"{output}/{name}.parquet")

    key_map = save_table(_build_surviving_key_map(star), "patient_ids")
    unique_patients = deduplicate_patients(star.patients.select(PATIENTS.columns))
    surviving_keys = key_map.filter(col("former_patient_id") == col("patient_id"))

    visits = star.appointments.withColumnRenamed("patient_id", "former_patient_id")
    remapped = skew_aware_join(
        visits, key_map, "former_patient_id", spread_by="appointment_id"
    ).withColumns(
        {
            "patient_id": coalesce("patient_id", "former_patient_id"),
            "stray_id": when(col("patient_id").isNull(), col("appointment_id")),
        }
    )
    dedup_key = [*VISIT_KEY, "stray_id"]
    deduplicated = first_per_key(
        remapped, dedup_key, "appointment_id", record_count=count("*")
    )
    deduplicated = deduplicated.select(
        *APPOINTMENTS.columns, "former_patient_id", "record_count"
    )
    appointments = save_table(deduplicated, "appointments")

    survivors = appointments.filter(col("record_count") > 1)
    survivors = measured(
        survivors.select(*VISIT_KEY, col("appointment_id").alias("kept_id"))
    )
    joined = skew_aware_join(
        remapped, survivors, VISIT_KEY, spread_by="appointment_id", nulls_match=True
    )
    appointment_id_map = joined.select(
        "appointment_id", coalesce("kept_id", "appointment_id")
    )
    save_table(
        appointment_id_map.toDF("former_appointment_id", "appointment_id"),
        "appointment_ids",
    )
    patients = save_table(
        unique_patients.join(surviving_keys, "patient_id", "left_semi"), "patients"
    )
    return Star(patients, save_table(star.doctors, "doctors"), appointments)


def _build_surviving_key_map(star: Star) -> DataFrame:
    """Map each former_patient_id to the surviving patient_id of the same person."""
    visit_counts = star.appointments.groupBy("patient_id").count()
    clusters = materialize(
        patient_identity_clusters(star.patients).join(
            visit_counts, "patient_id", "left"
        )
    )
    id_with_most_visits = min_by(
        "patient_id", struct(-zeroifnull("count"), "patient_id")
    )
    surviving_keys = clusters.groupBy("person_id").agg(
        id_with_most_visits.alias("kept_id")
    )
    key_map = skew_aware_join(
        clusters, surviving_keys, "person_id", spread_by="patient_id"
    )
    return key_map.select("patient_id", "kept_id").toDF(
        "former_patient_id", "patient_id"
    )
