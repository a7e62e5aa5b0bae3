"""Incremental loads of deliveries into a stored star schema and the monthly report."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, zeroifnull

from visitlake.operators import merging
from visitlake.operators.cleaning import rejected_records
from visitlake.operators.constraints import deduplicate_patients
from visitlake.operators.frames import (
    has_enough_rows_per_file,
    repartition_for_write,
    union_all,
)
from visitlake.operators.reports import monthly_counts
from visitlake.operators.skew import is_broadcastable, split_duplicate_candidates
from visitlake.operators.star import appointment_facts, attach_visit_month
from visitlake.schema import (
    BIGINT,
    DOCTORS,
    BOOLEAN,
    INT,
    MONTHLY_APPOINTMENTS,
    PATIENTS,
    RECORD_KEY,
    SILVER,
    STRING,
    VISIT_MONTH,
    TIMESTAMP_NTZ,
    Star,
    extend_schema,
    build_schema,
)
from visitlake.scratch import materialize
from visitlake.session import run_concurrently
from visitlake.sources import storage
from visitlake.sources.tables import (
    BATCH_COLUMN,
    BatchTable,
    SnapshotTable,
    create_empty_df,
)
from visitlake.streaming.upsert import UpsertTable, hash_partition

log = logging.getLogger(__name__)

_MERGED_DOCTORS_SCHEMA = extend_schema(DOCTORS.schema, is_new=BOOLEAN)
_MONTHLY_COUNTS_SCHEMA = build_schema(
    month=STRING, count_before=BIGINT, added=BIGINT, count_after=BIGINT
)
_VISITS_SCHEMA = build_schema(
    patient_id=STRING, appointment_datetime=TIMESTAMP_NTZ, visit_month=INT
)


class PatientStore:
    """Patient dimension under `path`, with one row per key. Merges write only changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key = "patient_id"
        self._table = UpsertTable(
            spark, path, PATIENTS.schema, [key], hash_partition(key)
        )

    def is_seeded(self) -> bool:
        """Return whether the table has been seeded."""
        return self._table.changes.has(0)

    def seed(self, patients: DataFrame) -> None:
        """Seed the table with deduplicated patients, unless it is already seeded."""
        if not self.is_seeded():
            candidates, unique = split_duplicate_candidates(
                patients.select(PATIENTS.columns), ["patient_id"]
            )
            self._table.log(unique.unionByName(deduplicate_patients(candidates)), 0)

    def read(self) -> DataFrame:
        """Read the patients, with the `action` that the last merge took on each."""
        last_batch = self._table.changes.next_number() - 1
        return self._table.read_with_actions(last_batch if last_batch > 0 else None)

    def merge(self, silver: DataFrame) -> None:
        """Upsert patients. Existing rows keep name and birth date, and take the latest gender."""
        self.seed(create_empty_df(silver.sparkSession, PATIENTS.schema))
        new_gender = col("new.gender")
        self._table.upsert(
            merging.aggregate_incoming_patients(silver),
            self._table.changes.next_number(),
            update_when=new_gender.isNotNull()
            & ~new_gender.eqNullSafe(col("old.gender")),
            update={
                name: col(f"old.{name}") for name in ("patient_name", "date_of_birth")
            },
        )


class StarStore:
    """An incrementally loaded star schema under `root`. Supports one writer at a time.

    The dimensions record the last merge's action on each row, and stay readable if a merge fails.
    Only the doctors table is fully rewritten. Appointments are append-only, partitioned by
    delivery and month. Every step checks the stored state, so an interrupted load is recovered by
    loading the same delivery again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.patients = PatientStore(spark, f"{root}/patients")
        self.doctors = SnapshotTable(spark, f"{root}/doctors", _MERGED_DOCTORS_SCHEMA)
        self.appointments = BatchTable(
            spark, f"{root}/appointments", MONTHLY_APPOINTMENTS, VISIT_MONTH
        )
        self._rejected = BatchTable(spark, f"{root}/rejected", SILVER)

    def seed(
        self,
        patients: DataFrame | None = None,
        doctors: DataFrame | None = None,
        appointments: DataFrame | None = None,
        rejected: DataFrame | None = None,
    ) -> None:
        """Seed the tables from existing data, skipping any that are already seeded."""
        seed_tasks = {}
        if patients is not None:
            seed_tasks["patients"] = partial(self.patients.seed, patients)
        if doctors is not None and not self.doctors.latest():
            initial_doctors = doctors.withColumn("is_new", lit(False))
            seed_tasks["doctors"] = partial(self.doctors.replace, initial_doctors)
        if appointments is not None and not self.appointments.batches():
            seed_tasks["appointments"] = partial(
                self._seed_appointments, appointments, rejected
            )
        run_concurrently(self.spark, seed_tasks)

    def is_seeded(self) -> bool:
        """Return whether all three tables have been seeded."""
        return (
            self.patients.is_seeded()
            and self.doctors.latest() > 0
            and self.appointments.has(0)
        )

    def star(self) -> Star:
        """Read the star schema, appointments first so that all their foreign keys resolve."""
        appointments = self.appointments.read()
        patients = self.patients.read().select(PATIENTS.columns)
        return Star(patients, self.doctors.read().select(DOCTORS.columns), appointments)

    def read_rejected(self) -> DataFrame:
        """Read the inserted records that have no patient name."""
        return self._rejected.read_numbered(
            before=self.appointments.next_number()
        ).drop(BATCH_COLUMN)

    def merge_patients(self, silver: DataFrame) -> None:
        """Upsert the patients of a delivery."""
        self.patients.merge(silver)

    def merge_doctors(self, silver: DataFrame) -> None:
        """Insert the new doctors of a delivery."""
        self.doctors.replace(merging.merge_doctors(self.doctors.read(), silver))

    def load(self, silver: DataFrame) -> dict[str, int]:
        """Merge a delivery, dimensions first, and return the inserted and skipped record counts."""
        new_records = merging.find_new_visit_records(silver, self.appointments.read())
        results = run_concurrently(
            self.spark,
            {
                "patients": partial(self.merge_patients, silver),
                "doctors": partial(self.merge_doctors, silver),
                # Drop patient_id: it does not compress and is recomputed for the fact table.
                "unseen": partial(materialize, new_records.drop("patient_id")),
                "last_id": self._note_highest_id,
                "delivered": silver.count,
            },
        )
        doctor_lookup = merging.build_doctor_id_lookup(self.doctors.read())
        facts = appointment_facts(
            results["unseen"], doctor_lookup, after=results["last_id"]
        )
        monthly_facts = repartition_for_write(attach_visit_month(facts), VISIT_MONTH)
        inserted_count = self._append(
            monthly_facts, rejected_records(results["unseen"])
        )
        report = {
            "inserted": inserted_count,
            "skipped": results["delivered"] - inserted_count,
        }
        log.info("Merged a delivery: %s", report)
        return report

    def _seed_appointments(
        self, appointments: DataFrame, rejected: DataFrame | None
    ) -> None:
        """Write the first batch. A large input is repartitioned only to avoid small files."""
        monthly_facts = attach_visit_month(appointments)
        if is_broadcastable(monthly_facts) or not has_enough_rows_per_file(
            monthly_facts, VISIT_MONTH
        ):
            monthly_facts = repartition_for_write(monthly_facts, VISIT_MONTH)
        self._append(monthly_facts, rejected)

    def _append(self, monthly_facts: DataFrame, rejected: DataFrame | None) -> int:
        """Write the next batch, rejects first. They become visible once the appointments commit."""
        batch_id = self.appointments.next_number()
        if rejected is not None:
            self._rejected.write(repartition_for_write(rejected), batch_id)
        rows_written = self.appointments.write(monthly_facts, batch_id)
        self._note_highest_id()
        return rows_written

    def _note_highest_id(self) -> int:
        """Update the appointment id high-water mark from new batches only, and return it or 0."""
        marker_path = f"{self.root}/appointments.highest"
        last_batch, max_id = json.loads(
            storage.read_marker(self.spark, marker_path) or "[-1, null]"
        )
        if new_batches := [
            batch for batch in self.appointments.batches() if batch > last_batch
        ]:
            max_id_expr = greatest(F.max("appointment_id"), lit(max_id))
            max_id = (
                self.appointments.read_batches(new_batches).agg(max_id_expr).first()[0]
            )
            storage.write_marker(
                self.spark, marker_path, json.dumps([new_batches[-1], max_id])
            )
        return max_id or 0


class MonthlyReport:
    """Monthly appointment counts under `root`, updated from the new visits of each delivery.

    The visits added in snapshot version n are recorded as batch n of a ledger, which is written
    first. The ledger makes updates idempotent: reapplying a delivery does not count it twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._counts = SnapshotTable(spark, f"{root}/counts", _MONTHLY_COUNTS_SCHEMA)
        self._ledger = BatchTable(
            spark, f"{root}/counted_visits", _VISITS_SCHEMA, VISIT_MONTH
        )

    def read(self) -> DataFrame:
        """Read each month's count before the last delivery, the number added, and the new total."""
        return self._counts.read()

    def update(self, silver: DataFrame, appointments: DataFrame) -> None:
        """Add the visits of a delivery that are neither in `appointments` nor already counted.

        The first call initialises the report from `appointments`. Apply a delivery here before
        loading it into that table.
        """
        if not self._counts.latest():
            initial_counts = monthly_counts(appointments).toDF("month", "count_before")
            self._save(initial_counts.withColumn("added", lit(0).cast("bigint")))
        version = self._counts.latest() + 1
        counted_visits = self._ledger.read_numbered(before=version)
        known_visits = union_all([attach_visit_month(appointments), counted_visits])
        new_visits = merging.find_new_visit_records(
            silver.select("row_order", *RECORD_KEY), known_visits
        )
        if self._ledger.write(
            repartition_for_write(attach_visit_month(new_visits), VISIT_MONTH), version
        ):
            previous_counts = self.read().select(
                "month", col("count_after").alias("count_before")
            )
            added_counts = monthly_counts(self._ledger.batch(version).read()).toDF(
                "month", "added"
            )
            sums = (
                zeroifnull(F.sum(name)).alias(name)
                for name in ("count_before", "added")
            )
            self._save(
                union_all([previous_counts, added_counts]).groupBy("month").agg(*sums)
            )

    def _save(self, counts: DataFrame) -> None:
        self._counts.replace(
            counts.withColumn("count_after", expr("count_before + added"))
        )
