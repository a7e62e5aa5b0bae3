"""Data quality reports on missing, unparseable, duplicate and late-arriving data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from visitlake.functions import date_text, wall_clock
from visitlake.functions.codes import standardize_boolean, standardize_gender
from visitlake.functions.date_text import MANUAL_ENTRY_GRAMMAR, TimeGrammar
from visitlake.functions.text import null_if_token
from visitlake.operators import cleaning
from visitlake.operators.frames import with_columns_evaluated_once, unpivot_measures
from visitlake.operators.skew import skew_aware_join, measured
from visitlake.schema import DATE_FIELDS, RECORD_FIELDS, RECORD_KEY, TEXT_FIELDS
from visitlake.scratch import materialize

# Maps each completeness check to the cleaned column that it tests for nulls.
COMPLETENESS_CHECKS = {
    "no_name": "patient_name",
    "no_birth_date": "date_of_birth",
    "no_gender": "gender",
    "no_time": "appointment_datetime",
    "no_doctor": "doctor_name",
    "no_follow_up": "follow_up",
}


def null_profile(
    bronze: DataFrame, columns: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Count the nulls and missing-value tokens of each column that has any, in one pass."""
    missing_counts = (
        count_if(null_if_token(col(name)).isNull()).alias(name) for name in columns
    )
    measures = {name: {"missing_count": col(name)} for name in columns}
    return (
        bronze.agg(count("*").alias("total_rows"), *missing_counts)
        .select(unpivot_measures("column_name", measures), "total_rows")
        .filter(col("missing_count") > 0)
    )


def is_present(column: str) -> Column:
    """Check that a raw value is neither null nor a missing-value token."""
    raw = col(column)
    present = null_if_token(raw).isNotNull()
    return (
        present & ~raw.rlike(r"(?i)\Aunknown\z") if column in DATE_FIELDS else present
    )


def is_unparseable(column: str) -> Column:
    """Check whether a date or code passes `is_present` but would become null during cleaning."""
    raw = col(column)
    if column in DATE_FIELDS:
        return is_present(column) & ~date_text.is_datetime(raw)
    standardize = {"gender": standardize_gender, "follow_up": standardize_boolean}[
        column
    ]
    return is_present(column) & standardize(raw).isNull()


def unreadable_values(bronze: DataFrame) -> DataFrame:
    """List each distinct raw value that cleaning silently turns into null, with its frequency."""
    unparseable_values = {
        name: {"raw_value": when(is_unparseable(name), col(name))}
        for name in (*DATE_FIELDS, "gender", "follow_up")
    }
    return (
        bronze.select("row_order", unpivot_measures("column_name", unparseable_values))
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("record_count"),
            F.min("row_order").alias("first_row_order"),
        )
    )


def repaired_dates(bronze: DataFrame) -> DataFrame:
    """List each distinct invalid calendar date, such as 31 June, with its repaired value."""
    measures = {name: {"raw_value": col(name)} for name in DATE_FIELDS}
    raw_dates = bronze.select(unpivot_measures("column_name", measures))
    dates = raw_dates.withColumns(
        {"repaired": col("raw_value"), "as_written": col("raw_value")}
    )
    dates = cleaning.parse_mixed_datetimes(dates, ["as_written"], repair_days=False)
    return (
        cleaning.parse_mixed_datetimes(
            dates.filter(col("as_written").isNull()), ["repaired"]
        )
        .filter(col("repaired").isNotNull())
        .groupBy("column_name", "raw_value", "repaired")
        .agg(count("*").alias("record_count"))
    )


def date_order_by_file(
    bronze: DataFrame, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR
) -> DataFrame:
    """Flag files that likely use month-first dates, which day-first parsing would misread."""
    raw_dates = bronze.select("source_file", explode(array(*DATE_FIELDS)).alias("text"))
    date_parts = with_columns_evaluated_once(
        raw_dates, numbers=date_text.extract_leading_numbers(col("text"), grammar)
    )
    first = col("numbers")[0]
    second = col("numbers")[1]
    return (
        date_parts.groupBy("source_file")
        .agg(
            count_if(first > 12).alias("day_first"),
            count_if(second > 12).alias("month_first"),
            count_if((first <= 12) & (second <= 12) & (first != second)).alias(
                "ambiguous"
            ),
        )
        .withColumn("likely_month_first", col("month_first") > col("day_first"))
    )


def file_quality_scores(bronze: DataFrame) -> DataFrame:
    """Count failures of the seven quality checks per file, and score each file by its pass rate."""
    failures = {
        check: col(name).isNull() for check, name in COMPLETENESS_CHECKS.items()
    }
    born_after_visit = col("date_of_birth") > col("appointment_datetime")
    failures["born_after_visit"] = coalesce(born_after_visit, lit(False))
    checks = [col(check) for check in failures]

    cleaned = cleaning.standardize_fields(cleaning.parse_mixed_datetimes(bronze))
    return (
        cleaned.withColumns(failures)
        .groupBy("source_file")
        .agg(
            count("*").alias("record_count"),
            *(count_if(check).alias(check) for check in failures),
            count_if(~reduce(operator.or_, checks)).alias("clean_records"),
        )
        .withColumn(
            "quality_score", 1 - sum(checks) / (len(checks) * col("record_count"))
        )
    )


def layer_row_counts(bronze: DataFrame) -> DataFrame:
    """Reconcile bronze, silver and rejected row counts in one row, shuffling only the record key."""
    key_counts = cleaning.normalize_for_dedup(bronze).groupBy(*RECORD_KEY).count()
    bronze_rows = zeroifnull(F.sum("count"))
    return key_counts.agg(
        bronze_rows.alias("bronze_rows"),
        (bronze_rows - count("*")).alias("duplicates_removed"),
        count("*").alias("silver_rows"),
        count_if(null_if_token(col("patient_name")).isNull()).alias("rejected_rows"),
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Map each dropped duplicate to the retained record and list the columns that differ.

    Duplicates are detected from the key columns alone, and only those records are compared.
    """
    value_columns = [name for name in RECORD_FIELDS if name not in RECORD_KEY]
    records = cleaning.normalize_null_tokens(
        cleaning.normalize_for_dedup(bronze),
        [name for name in value_columns if name in TEXT_FIELDS],
    )
    duplicate_keys = (
        records.groupBy(*RECORD_KEY)
        .agg(F.min("row_order").alias("kept_row_order"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    join_options = {
        "spread_by": "row_order",
        "nulls_match": True,
        "counted_in": "copies",
    }
    duplicates = skew_aware_join(
        records, measured(duplicate_keys), RECORD_KEY, "inner", **join_options
    )
    duplicates = materialize(
        duplicates.select("row_order", "source_file", "kept_row_order", *value_columns)
    )

    is_retained = col("row_order") == col("kept_row_order")
    retained = duplicates.filter(is_retained).select(
        "kept_row_order", struct("*").alias("kept")
    )
    diff_columns = (
        when(~col(name).eqNullSafe(col(f"kept.{name}")), name) for name in value_columns
    )
    return skew_aware_join(
        duplicates.filter(~is_retained),
        retained,
        "kept_row_order",
        spread_by="row_order",
    ).select(
        "row_order",
        "source_file",
        "kept_row_order",
        col("kept.source_file").alias("kept_source_file"),
        concat_ws(",", *diff_columns).alias("differing_columns"),
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Bucket each ingestion month's records by the lag from visit to ingestion in calendar days."""
    lag_days = datediff(
        *(col(c).cast("date") for c in ("ingestion_date", "appointment_datetime"))
    )
    month = wall_clock.month_start(col("ingestion_date")).alias("ingestion_month")
    return (
        silver.groupBy(month)
        .agg(
            count("*").alias("record_count"),
            count_if(lag_days.isNull()).alias("undated"),
            count_if(lag_days < 0).alias("booked_ahead"),
            count_if(lag_days.between(0, 7)).alias("within_week"),
            count_if(lag_days.between(8, 30)).alias("within_month"),
            count_if(lag_days > 30).alias("later"),
            F.max(lag_days).alias("max_lag_days"),
        )
        .withColumn("ingestion_month", wall_clock.month_label(col("ingestion_month")))
    )
