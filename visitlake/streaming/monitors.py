"""Streaming reports that are updated on every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import DoubleType

from visitlake import schema
from visitlake.functions import wall_clock
from visitlake.functions.date_text import is_datetime
from visitlake.operators import cleaning, reports
from visitlake.schema import BIGINT, STRING, TIMESTAMP_NTZ, build_schema
from visitlake.sources.tables import SnapshotTable
from visitlake.streaming.job import StreamJob
from visitlake.streaming.upsert import UpsertTable

_FOLLOW_UP_RATES_SCHEMA = build_schema(
    specialty=STRING,
    total_appointments=BIGINT,
    follow_ups=BIGINT,
    follow_up_percentage=DoubleType(),
)
_HOURLY_LOAD_SCHEMA = build_schema(
    location=STRING, window_start=TIMESTAMP_NTZ, record_count=BIGINT, late_count=BIGINT
)
_REJECT_WINDOWS_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    record_count=BIGINT,
    nameless=BIGINT,
    undated=BIGINT,
    reject_rate=DoubleType(),
)


class FollowUpStream(StreamJob):
    """Tracks the follow-up rate per specialty. The state store holds three counters per doctor."""

    input_schema = schema.APPOINTMENTS.schema
    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str, doctors: DataFrame) -> None:
        super().__init__(spark, root)
        self._doctors = doctors
        self._report = SnapshotTable(spark, f"{root}/report", _FOLLOW_UP_RATES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reports.follow_up_counts(stream_df, "doctor_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.replace(
            reports.follow_up_rates(batch_df.join(self._doctors, "doctor_id"))
        )

    def read(self) -> DataFrame:
        return self._report.read()


class HourlyLoadStream(StreamJob):
    """Counts total and late-arriving records per location and visit hour.

    Hourly windows never close, so the counts are kept in a table rather than the state store, and
    each batch upserts only the affected hours.
    """

    input_schema = schema.SILVER

    def __init__(
        self, spark: SparkSession, root: str, late_after_hours: int = 168
    ) -> None:
        super().__init__(spark, root)
        self._late_after_hours = late_after_hours
        keys = ["location", "window_start"]
        month = wall_clock.month_key(col("window_start"))
        self._counts = UpsertTable(
            spark, f"{root}/counts", _HOURLY_LOAD_SCHEMA, keys, month
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        visit_time = col("appointment_datetime")
        late_cutoff = wall_clock.add_minutes(
            visit_time, lit(self._late_after_hours * 60)
        )
        counts_df = (
            batch_df.filter(visit_time.isNotNull())
            .groupBy(
                "location", wall_clock.hour_start(visit_time).alias("window_start")
            )
            .agg(
                count("*").alias("record_count"),
                count_if(col("ingestion_date") > late_cutoff).alias("late_count"),
            )
        )
        sums = {
            name: expr(f"old.{name} + new.{name}")
            for name in ("record_count", "late_count")
        }
        self._counts.upsert(counts_df, batch_id, update_when=lit(True), update=sums)

    def read(self) -> DataFrame:
        return self._counts.read()


class RejectMonitorStream(StreamJob):
    """Counts records with no patient name or no valid date in a window of `days` that slides daily.

    The state store holds one row per ingestion date. The sliding windows sum those daily counts,
    which avoids duplicating each record into every window that contains it.
    """

    input_schema = schema.BRONZE
    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str, days: int = 7) -> None:
        super().__init__(spark, root)
        self._days = days
        self._windows = SnapshotTable(spark, f"{root}/windows", _REJECT_WINDOWS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_date_count = count_if(is_datetime(col("appointment_datetime")))
        return (
            cleaning.standardize_fields(stream_df)
            .groupBy(col("ingestion_date").cast("date").alias("day"))
            .agg(
                count("*").alias("record_count"),
                count_if(col("patient_name").isNull()).alias("nameless"),
                (count("*") - valid_date_count).alias("undated"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            col("day").cast("timestamp_ntz"), f"{self._days} days", "1 day"
        )
        sums = (
            F.sum(name).alias(name) for name in ("record_count", "nameless", "undated")
        )
        derived_columns = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "reject_rate": col("nameless") / col("record_count"),
        }
        self._windows.replace(
            batch_df.groupBy(window).agg(*sums).withColumns(derived_columns)
        )

    def read(self) -> DataFrame:
        return self._windows.read()
