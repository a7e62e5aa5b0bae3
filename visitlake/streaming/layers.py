"""Streaming jobs for the bronze, silver and gold layers, each updated from the previous layer."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, first, lit, raise_error

from visitlake import schema
from visitlake.functions import wall_clock
from visitlake.operators import cleaning, ingest, merging
from visitlake.operators.frames import first_per_key, repartition_for_write
from visitlake.operators.ingest import FeedFormat
from visitlake.operators.skew import skew_aware_join
from visitlake.operators.star import attach_doctor_key, attach_patient_key
from visitlake.plans.stages import warn_unexpected_headers
from visitlake.schema import (
    BIGINT,
    DATE_FIELDS,
    STRING,
    VISIT_KEY,
    VISIT_MONTH,
    Star,
    extend_schema,
)
from visitlake.scratch import materialize
from visitlake.session import run_concurrently
from visitlake.sources import feed, storage
from visitlake.sources.tables import BatchTable
from visitlake.streaming.job import StreamJob, build_stream_reader
from visitlake.streaming.upsert import PARTITION_COLUMN, UpsertTable, hash_partition

_EARLIER_ROW_CONDITION = "new.row_order < old.row_order"


def _visit_month() -> Column:
    return wall_clock.month_key(col("appointment_datetime"))


def _require_row_order(stream_df: DataFrame) -> DataFrame:
    """Fail on a null `row_order`, which would make visit deduplication nondeterministic."""
    missing_order_error = raise_error("A record has no row_order")
    return stream_df.withColumn("row_order", coalesce("row_order", missing_order_error))


class BronzeStream(StreamJob):
    """Ingests each input file once, into `records`, `malformed_lines` and `changed_headers`.

    `row_order` increases by batch, then file, then line, so `records` can feed SilverStream.
    """

    input_schema = schema.FEED_LINES

    def __init__(
        self, spark: SparkSession, root: str, feed_format: FeedFormat = FeedFormat()
    ) -> None:
        super().__init__(spark, root)
        self.feed_format = feed_format
        self.records = BatchTable(spark, f"{root}/records", schema.BRONZE_WITH_LINES)
        self.malformed_lines = BatchTable(
            spark, f"{root}/malformed_lines", schema.MALFORMED_LINES
        )
        self.changed_headers = BatchTable(
            spark, f"{root}/changed_headers", schema.CHANGED_HEADERS
        )

    def watch(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        """Stream CSV files, or Parquet tables of CSV lines if the directory is named *.parquet."""
        if feed.is_parquet_feed(input_dir):
            return super().watch(input_dir, max_files)
        reader = build_stream_reader(self.spark, max_files)
        return feed.add_source_metadata(
            reader.text(input_dir, lineSep=self.feed_format.line_ending), input_dir
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        offset = (
            int(storage.read_marker(self.spark, self._last_order(batch_id - 1)))
            if batch_id
            else 0
        )
        if not self.records.has(batch_id):
            lines_df = (
                batch_df
                if "line_no" in batch_df.columns
                else feed.add_line_numbers(batch_df)
            )
            routed_df = ingest.add_audit_columns(
                ingest.route_lines(lines_df, self.feed_format)
            )
            routed_df = ingest.add_row_order(routed_df, lines_df, after=offset)
            tables = (self.records, self.malformed_lines, self.changed_headers)
            columns = dict.fromkeys(
                name for table in tables for name in table.schema.names
            )
            routed_df = materialize(routed_df.select("outcome", *columns))

            def filter_by_outcome(outcome: str) -> DataFrame:
                return routed_df.filter(col("outcome") == outcome)

            self.malformed_lines.write(
                repartition_for_write(filter_by_outcome("malformed_lines")), batch_id
            )
            changed_count = self.changed_headers.write(
                repartition_for_write(filter_by_outcome("changed_headers")), batch_id
            )
            warn_unexpected_headers(
                changed_count, self.changed_headers.batch(batch_id), self.feed_format
            )
            self.records.write(filter_by_outcome("records"), batch_id)
        max_row_order = max(
            offset, merging.get_max_id(self.records.batch(batch_id).read(), "row_order")
        )
        storage.write_marker(self.spark, self._last_order(batch_id), str(max_row_order))

    def read(self) -> DataFrame:
        return self.records.read()

    def _last_order(self, batch_id: int) -> str:
        """Return the path of a batch's `row_order` high-water mark.

        Paths alternate between batches because a retry needs the previous batch's value.
        """
        return f"{self.root}/last_row_order/{'odd' if batch_id % 2 else 'even'}"


class SilverStream(StreamJob):
    """Keeps each visit's first record in `records`, and those with no patient name in `rejected`."""

    input_schema = schema.BRONZE

    def __init__(
        self, spark: SparkSession, root: str, feed_format: FeedFormat = FeedFormat()
    ) -> None:
        super().__init__(spark, root)
        self._grammar = feed_format.grammar
        # Blank and missing names both become null but are distinct keys, so store the raw name too.
        table_args = (
            extend_schema(schema.SILVER, name_as_entered=STRING),
            ["name_as_entered", *DATE_FIELDS],
            _visit_month(),
        )
        self._records = UpsertTable(spark, f"{root}/records", *table_args)
        self._rejected = UpsertTable(spark, f"{root}/rejected", *table_args)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _require_row_order(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_name = first("patient_name")
        cleaned_df = cleaning.build_silver(
            batch_df, self._grammar, name_as_entered=raw_name
        )
        self._records.upsert(
            cleaned_df, batch_id, update_when=expr(_EARLIER_ROW_CONDITION)
        )
        # The key determines whether the name is missing, so the same changes apply to the rejects.
        changes_df = self._records.changes.batch(batch_id).read()
        self._rejected.log(
            repartition_for_write(cleaning.rejected_records(changes_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self._records.read().select(schema.SILVER.names)

    def read_rejected(self) -> DataFrame:
        """Read the current records rejected for a missing patient name."""
        return self._rejected.read().select(schema.SILVER.names)


class StarStream(StreamJob):
    """Maintains the `patients` and `doctors` dimensions, and `appointments` with one row per visit.

    Each batch commits its dimensions before its appointments, so readers never see an orphaned
    foreign key. Committed batches are never rewritten, so doctor IDs are stable.
    """

    input_schema = schema.SILVER

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        patient_schema = extend_schema(schema.PATIENTS.schema, gender_order=BIGINT)
        appointment_schema = extend_schema(
            schema.APPOINTMENTS.schema[1:], row_order=BIGINT
        )

        def build_table(name: str, *table_args) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", *table_args)

        self.patients = build_table(
            "patients", patient_schema, ["patient_id"], hash_partition("patient_id")
        )
        self.doctors = build_table(
            "doctors", schema.DOCTORS.schema, ["doctor_id"], lit(0)
        )
        self.appointments = build_table(
            "appointments", appointment_schema, VISIT_KEY, _visit_month()
        )
        self._rejected = build_table(
            "rejected", schema.SILVER, ["row_order"], _visit_month()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _require_row_order(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = repartition_for_write(cleaning.rejected_records(batch_df))
        write_tasks = {
            "patients": partial(self._upsert_patients, batch_df, batch_id),
            "doctors": partial(self._add_doctors, batch_df, batch_id),
            "rejected": partial(self._rejected.log, rejected_df, batch_id),
        }
        run_concurrently(batch_df.sparkSession, write_tasks)
        visits_df = first_per_key(attach_patient_key(batch_df), VISIT_KEY, "row_order")
        appointments_df = attach_doctor_key(visits_df, self.doctors.read())
        self.appointments.upsert(
            appointments_df, batch_id, update_when=expr(_EARLIER_ROW_CONDITION)
        )

    def read(self) -> DataFrame:
        """Read the appointments with their doctors' names and specialties."""
        appointments_df = self.appointments.read()
        doctors_df = self.doctors.read()
        return skew_aware_join(
            appointments_df, doctors_df, "doctor_id", spread_by="row_order"
        ).select(
            *VISIT_KEY, "row_order", *schema.DOCTORS.columns, *schema.VISIT_DETAILS
        )

    def star(self) -> Star:
        """Read the three tables for the batch reports, with `row_order` as `appointment_id`."""
        column_mapping = {"row_order": "appointment_id", PARTITION_COLUMN: VISIT_MONTH}
        appointments_df = self.appointments.read(with_part=True).withColumnsRenamed(
            column_mapping
        )
        patients_df = self.patients.read().select(schema.PATIENTS.columns)
        return Star(
            patients_df,
            self.doctors.read(),
            appointments_df.select(schema.MONTHLY_APPOINTMENTS.names),
        )

    def read_rejected(self) -> DataFrame:
        """Read all records rejected so far for a missing patient name."""
        return self._rejected.read()

    def _upsert_patients(self, batch_df: DataFrame, batch_id: int) -> None:
        new_order = col("new.gender_order")
        old_order = col("old.gender_order")
        has_newer_gender = new_order.isNotNull() & (
            old_order.isNull() | (new_order > old_order)
        )
        self.patients.upsert(
            merging.aggregate_incoming_patients(batch_df),
            batch_id,
            update_when=has_newer_gender,
        )

    def _add_doctors(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.doctors.changes.has(batch_id):
            self.doctors.log(
                merging.find_new_doctors(self.doctors.read(), batch_df), batch_id
            )
