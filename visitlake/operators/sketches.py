"""Approximate aggregates from fixed-size sketches, built in one pass without shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from visitlake.functions import wall_clock
from visitlake.functions.text import fold, null_if_token
from visitlake.operators.frames import with_columns_evaluated_once, unpivot_measures
from visitlake.operators.star import join_doctors, join_patients, patient_profiles
from visitlake.schema import RECORD_FIELDS, VISIT_KEY, Star

# 2**14 HyperLogLog registers: a standard error of 0.8% from at most 16 KB per sketch.
HLL_PRECISION = 14
DAYS_PER_YEAR = 365.25


def monthly_patient_sketches(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient IDs for each specialty and month."""
    month = wall_clock.month_start(col("appointment_datetime")).alias("month")
    return (
        join_doctors(appointments.dropna(subset=list(VISIT_KEY)), doctors)
        .groupBy("specialty", month)
        .agg(
            count("*").alias("appointment_count"),
            _hll_sketch("patient_id").alias("patients"),
        )
        .withColumn("month", wall_clock.month_label(col("month")))
    )


def distinct_patients(
    sketches: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate distinct patients per specialty over the given 'YYYY-MM' months (default: all)."""
    filtered = (
        sketches if months is None else sketches.filter(col("month").isin(list(months)))
    )
    return filtered.groupBy("specialty").agg(
        F.sum("appointment_count").alias("appointment_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("distinct_patients"),
    )


def distinct_patients_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty and month, plus a rollup with month set to 'all'."""
    estimate = hll_sketch_estimate("patients").alias("distinct_patients")
    monthly = sketches.select("specialty", "month", "appointment_count", estimate)
    return monthly.unionByName(
        distinct_patients(sketches).withColumn("month", lit("all"))
    )


def column_cardinality(
    bronze: DataFrame, columns: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Count the non-missing values in each raw column and estimate its cardinality."""
    measures = {
        name: {
            "present_count": count(name),
            "distinct_estimate": hll_sketch_estimate(_hll_sketch(name)),
        }
        for name in columns
    }
    normalized = bronze.select(
        *(null_if_token(col(name)).alias(name) for name in columns)
    )
    return normalized.agg(unpivot_measures("column_name", measures))


def frequent_reasons(
    appointments: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the reasons that account for at least `min_share` of the visits that have a reason.

    Counts are off by at most `error` times that number of visits. No reason at or above
    `min_share` is missed, and none below `min_share - 2 * error` is reported.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    # A frequent-items sketch that tracks k items is off by less than 3.5 / k of the total.
    max_reported = math.ceil(1 / (min_share - 2 * error))
    max_tracked = math.ceil(3.5 / error)
    top_k = call_function(
        "approx_top_k",
        col("reason"),
        lit(max_reported),
        lit(max(max_reported, max_tracked)),
    )
    reasons = with_columns_evaluated_once(appointments, folded=fold(col("reason")))
    return (
        reasons.select(col("folded").alias("reason"))
        .dropna()
        .agg(top_k.alias("top"), count("*").alias("total_reasons"))
        .select(inline("top").alias("reason", "estimated_count"), "total_reasons")
        .filter(col("estimated_count") >= col("total_reasons") * (min_share - error))
    )


def visit_age_quartiles(star: Star, accuracy: int = 2_000) -> DataFrame:
    """Estimate age-at-visit quartiles per specialty, with a relative rank error of 1 / `accuracy`."""
    visit_date, birth_date = (
        col(c).cast("date") for c in ("appointment_datetime", "date_of_birth")
    )
    quartiles = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75}
    age_days = percentile_approx(
        datediff(visit_date, birth_date), list(quartiles.values()), accuracy
    )
    visits = join_doctors(star.appointments, star.doctors)
    return (
        join_patients(visits, patient_profiles(star.patients))
        .dropna(subset=["appointment_datetime", "date_of_birth"])
        .groupBy("specialty")
        .agg(
            count("*").alias("visit_count"),
            *(
                (age_days[i] / DAYS_PER_YEAR).alias(name)
                for i, name in enumerate(quartiles)
            ),
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_PRECISION)
