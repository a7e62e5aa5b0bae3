"""Validate the warehouse's key and length constraints in Spark before loading.

Catalog tables do not enforce keys, and a database only detects a violation partway through a load.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from visitlake.operators.frames import first_per_key, unpivot_measures, union_all
from visitlake.operators.skew import (
    is_broadcastable,
    join_on,
    skew_aware_join,
    build_bloom_predicate,
    measured,
    split_duplicate_candidates,
)
from visitlake.schema import (
    APPOINTMENTS,
    PATIENT_FIELDS,
    RECORD_FIELDS,
    STAR_TABLES,
    Star,
    TableSpec,
)
from visitlake.scratch import materialize


class ValidationResult(NamedTuple):
    """Valid and quarantined rows of a star schema. Quarantined tables add a `problem` column."""

    kept: Star
    set_aside: Star


def primary_key_violations(
    star: Star, tables: Sequence[str] = Star._fields
) -> DataFrame:
    """Return duplicate or null primary keys, with the row count for each."""
    return union_all(
        rows.groupBy(spec.primary_key)
        .count()
        .filter((col("count") > 1) | col(spec.primary_key).isNull())
        .select(
            lit(spec.name).alias("table_name"),
            col(spec.primary_key).cast("string").alias("key_value"),
            col("count").alias("row_count"),
        )
        for spec, rows in star.tables()
        if spec.name in tables
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Return the appointments whose patient or doctor does not exist. Null keys are allowed."""

    def find_orphans(key: str, parent: DataFrame) -> DataFrame:
        child_rows = star.appointments.filter(col(key).isNotNull())
        parent_keys = parent.select(key).distinct()
        return skew_aware_join(
            child_rows, parent_keys, key, "left_anti", spread_by="appointment_id"
        ).select(
            "appointment_id",
            lit(key).alias("key_column"),
            col(key).cast("string").alias("key_value"),
        )

    return union_all(
        find_orphans(key, getattr(star, parent))
        for key, parent in APPOINTMENTS.foreign_keys.items()
    )


def length_violations(star: Star) -> DataFrame:
    """Return the violation count and maximum observed length for each length-limited column."""

    def compute_length_stats(spec: TableSpec, rows: DataFrame) -> DataFrame:
        column_metrics = {
            name: {
                "max_length": lit(limit),
                "violation_count": count_if(length(name) > limit),
                "longest": F.max(length(name)),
            }
            for name, limit in spec.limits.items()
        }
        length_stats = rows.agg(unpivot_measures("column_name", column_metrics))
        return length_stats.select(lit(spec.name).alias("table_name"), "*")

    return union_all(compute_length_stats(spec, rows) for spec, rows in star.tables())


def violation_summary(star: Star) -> DataFrame:
    """Count the rows violating each constraint per table. `bad_rows` counts those violating any."""

    def summarize(spec: TableSpec, rows: DataFrame) -> DataFrame:
        flagged_rows = _flag_orphans(rows, spec, star)
        is_orphan = _any(col(_orphan_flag_name(key)) for key in spec.foreign_keys)
        counts_by_key = flagged_rows.groupBy(spec.primary_key).agg(
            F.count("*").alias("rows"),
            count_if(_exceeds_length_limits(spec)).alias("too_long"),
            count_if(is_orphan).alias("orphaned"),
            count_if(_exceeds_length_limits(spec) | is_orphan).alias("flawed"),
        )
        is_invalid_key = (col("rows") > 1) | col(spec.primary_key).isNull()
        counts = {
            "offered_rows": col("rows"),
            "bad_rows": when(is_invalid_key, col("rows")).otherwise(col("flawed")),
            "too_long": col("too_long"),
            "bad_key": when(is_invalid_key, col("rows")),
            "orphaned": col("orphaned"),
        }
        return counts_by_key.agg(
            lit(spec.name).alias("table_name"),
            *(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()),
        )

    return union_all(summarize(spec, rows) for spec, rows in star.tables())


def deduplicate_patients(patients: DataFrame, **totals: Column) -> DataFrame:
    """Keep the first row per `patient_id`, ordered by gender, name and birth date, nulls last."""
    sort_columns = map(col, ("gender", "patient_name", "date_of_birth"))
    sort_key = struct(
        *(part for column in sort_columns for part in (column.isNull(), column))
    )
    return first_per_key(patients, ["patient_id"], sort_key, **totals)


def validate_star(star: Star) -> ValidationResult:
    """Validate the gold star schema and split its tables into valid and quarantined rows."""
    return split_by_validity(flag_violations(star))


def split_by_validity(flagged: Star) -> ValidationResult:
    """Split the output of `flag_violations` into valid and quarantined rows."""
    return ValidationResult(
        Star(*map(_filter_valid_rows, flagged)),
        Star(*map(_filter_invalid_rows, flagged)),
    )


def record_too_long() -> Column:
    """Return a predicate for silver records with any value over its warehouse length limit."""
    limits = {
        name: limit for spec in STAR_TABLES for name, limit in spec.limits.items()
    }
    violations = (
        length(name) > limit for name, limit in limits.items() if name in RECORD_FIELDS
    )
    return coalesce(_any(violations), lit(False))


def flag_violations(star: Star) -> Star:
    """Add a `problem` column that is null for valid rows. No values are truncated or modified.

    Length violations are flagged first, then duplicate rows of a patient key, then appointments
    left without a valid patient or doctor. Doctor and appointment primary keys are not checked,
    because the gold layer generates them.
    """
    patients, doctors, appointments = (
        rows.select(spec.columns).withColumn(
            "problem", when(_exceeds_length_limits(spec), "too_long")
        )
        for spec, rows in star.tables()
    )
    valid_patients, duplicates = _split_duplicate_keys(_filter_valid_rows(patients))
    parents = Star(valid_patients, _filter_valid_rows(doctors), appointments)
    orphan_reasons = (
        when(col(_orphan_flag_name(key)), f"unknown_{key}")
        for key in APPOINTMENTS.foreign_keys
    )
    flagged_appointments = _flag_orphans(appointments, APPOINTMENTS, parents).select(
        *APPOINTMENTS.columns, coalesce("problem", *orphan_reasons).alias("problem")
    )
    invalid_patients = _filter_invalid_rows(patients).unionByName(
        duplicates.withColumn("problem", lit("repeated_key"))
    )
    return Star(
        union_all([valid_patients, invalid_patients]), doctors, flagged_appointments
    )


def _split_duplicate_keys(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that `deduplicate_patients` keeps and the duplicates that it drops.

    Only rows with a duplicate key are compared to find the dropped rows.
    """
    candidates, unique_rows = split_duplicate_candidates(patients, ["patient_id"])
    deduplicated = materialize(deduplicate_patients(candidates, copies=F.count("*")))
    retained_rows = deduplicated.filter(col("copies") > 1).drop("copies")
    duplicate_keys = measured(retained_rows.select("patient_id"))
    row_struct = struct(*PATIENT_FIELDS)
    duplicate_rows = skew_aware_join(
        candidates, duplicate_keys, "patient_id", "left_semi", spread_by=row_struct
    )
    return unique_rows.unionByName(
        deduplicated.drop("copies")
    ), duplicate_rows.exceptAll(retained_rows)


def _flag_orphans(rows: DataFrame, spec: TableSpec, parents: Star) -> DataFrame:
    """Add a flag per foreign key that is true where the key has no parent row, and null otherwise.

    Missing keys are found in one scan of the key columns. There are normally few, so the wide rows
    are flagged with a broadcast join, avoiding the full shuffle of a join to the parent tables. If
    there are too many to broadcast, a Bloom filter limits the join to rows that may contain one.
    """
    keys = list(spec.foreign_keys)
    if not keys:
        return rows
    child_keys = (
        rows.groupingSets([[key] for key in keys], *keys)
        .count()
        .select(keys)
        .dropna(how="all")
    )
    parent_keys = union_all(
        getattr(parents, spec.foreign_keys[key]).select(key) for key in keys
    )
    missing_keys = materialize(
        join_on(child_keys, parent_keys.distinct(), keys, "left_anti", nulls_match=True)
    )
    candidates, valid_rows = rows, rows.limit(0)
    if not is_broadcastable(missing_keys):
        may_be_orphan = _any(
            build_bloom_predicate(missing_keys.select(key).dropna()) for key in keys
        )
        candidates = rows.filter(may_be_orphan)
        valid_rows = rows.filter(~may_be_orphan)
    for key in keys:
        flags = missing_keys.select(
            key, lit(True).alias(_orphan_flag_name(key))
        ).dropna()
        candidates = skew_aware_join(candidates, flags, key, spread_by=spec.primary_key)
    return union_all([candidates, valid_rows])


def _orphan_flag_name(key: str) -> str:
    return f"_unknown_{key}"


def _exceeds_length_limits(spec: TableSpec) -> Column:
    return _any(length(name) > limit for name, limit in spec.limits.items())


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("problem").isNull()).drop("problem")


def _filter_invalid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("problem").isNotNull())
