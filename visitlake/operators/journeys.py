"""Patient journey analytics: visit history, retention, follow-ups and doctor handovers.

Visits can be heavily skewed towards one patient key, such as the key for unnamed patients. To avoid
putting all of that key's raw visits into one window partition, these operators pre-aggregate them
by day or month, or use the block-wise running aggregates in `ordering`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from visitlake.functions import wall_clock
from visitlake.operators.graphs import page_rank
from visitlake.operators.ordering import with_preceding_min
from visitlake.operators.star import join_doctors
from visitlake.schema import VISIT_KEY


def patient_visit_history(appointments: DataFrame) -> DataFrame:
    """Summarise each patient: visits, most visited doctor, longest gap, and any open follow-up."""
    visits = appointments.filter(col("patient_id").isNotNull())
    doctor_id = col("doctor_id")
    doctor_sort_key = when(doctor_id.isNotNull(), struct(-col("count"), doctor_id))
    doctor_stats = (
        visits.groupBy("patient_id", "doctor_id")
        .count()
        .groupBy("patient_id")
        .agg(
            F.sum("count").alias("visit_count"),
            count(doctor_id).alias("doctor_count"),
            min_by(doctor_id, doctor_sort_key).alias("usual_doctor_id"),
        )
    )

    visit_time = col("appointment_datetime")
    previous_day = lag("day").over(Window.partitionBy("patient_id").orderBy("day"))
    timeline = (
        visits.filter(visit_time.isNotNull())
        .groupBy("patient_id", visit_time.cast("date").alias("day"))
        .agg(
            count("*").alias("visits"),
            F.min(visit_time).alias("earliest"),
            F.max(struct(visit_time, "appointment_id", "follow_up")).alias("latest"),
        )
        .withColumn("gap", datediff("day", previous_day))
        .groupBy("patient_id")
        .agg(
            F.min("earliest").alias("first_visit"),
            F.max("latest").alias("latest"),
            F.max("gap").alias("gap"),
            F.sum("visits").alias("dated_visits"),
        )
    )
    return doctor_stats.join(timeline, "patient_id", "left").select(
        *doctor_stats.columns,
        "first_visit",
        col("latest.appointment_datetime").alias("last_visit"),
        when(col("dated_visits") > 1, zeroifnull("gap")).alias("longest_gap_days"),
        coalesce("latest.follow_up", lit(False)).alias("follow_up_open"),
    )


def patient_cohort_retention(appointments: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first visit."""
    month = wall_clock.month_start(col("appointment_datetime"))
    active_month, cohort_month = (
        wall_clock.month_number(col(name)) for name in ("month", "cohort")
    )
    # Every patient is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort"))
    return (
        appointments.dropna(subset=list(VISIT_KEY))
        .groupBy("patient_id")
        .agg(collect_set(month).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", (active_month - cohort_month).alias("months_since"))
        .agg(count("*").alias("active_patients"))
        .select(
            wall_clock.month_label(col("cohort")).alias("cohort_month"),
            "months_since",
            "active_patients",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", col("active_patients") / col("cohort_size"))
    )


def follow_up_return_rates(
    appointments: DataFrame, doctors: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute, per specialty, the share of required follow-ups that occur within `within_days`.

    A return is the patient's earliest strictly later visit, with any doctor. It is found with an
    as-of join pattern: each visit needing a follow-up adds a probe row to the patient's timeline.
    Rows are sorted newest first, with probes before visits at the same timestamp, and each probe
    takes the minimum visit time of the preceding rows.
    """
    visit_time = col("appointment_datetime")
    probe_flags = when(col("follow_up"), lit([False, True])).otherwise(lit([False]))
    timeline = appointments.dropna(subset=list(VISIT_KEY)).select(
        *VISIT_KEY,
        "appointment_id",
        "doctor_id",
        explode(probe_flags).alias("is_probe"),
    )
    due_visits = with_preceding_min(
        timeline,
        "patient_id",
        [visit_time.desc(), desc("is_probe"), "appointment_id"],
        returned_at=when(~col("is_probe"), visit_time),
    ).filter("is_probe")

    gap_seconds = wall_clock.seconds_between(visit_time, col("returned_at"))
    on_time_gap = when(
        gap_seconds <= within_days * wall_clock.SECONDS_PER_DAY, gap_seconds
    )
    total_days_to_return = F.sum("seconds").cast("double") / wall_clock.SECONDS_PER_DAY
    return (
        due_visits.groupBy("doctor_id")
        .agg(
            count("*").alias("due"),
            count(on_time_gap).alias("returned"),
            F.sum(on_time_gap).alias("seconds"),
        )
        .join(doctors, "doctor_id")
        .groupBy("specialty")
        .agg(
            F.sum("due").alias("due_visits"),
            F.sum("returned").alias("returned_visits"),
            (F.sum("returned") / F.sum("due")).alias("return_rate"),
            try_divide(total_days_to_return, F.sum("returned")).alias(
                "mean_days_to_return"
            ),
        )
    )


def doctor_handovers(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count, per doctor pair, the visits needing a follow-up whose patient next saw another doctor."""
    order_by = ("appointment_datetime", "appointment_id")
    visits = join_doctors(
        appointments.dropna(subset=list(VISIT_KEY)), doctors, "left_semi"
    )
    with_next_visit = with_preceding_min(
        visits.select("patient_id", *order_by, "doctor_id", "follow_up"),
        "patient_id",
        [desc(name) for name in order_by],
        next_visit=struct(*order_by, "doctor_id"),
    )
    from_doctor = col("doctor_id")
    to_doctor = col("next_visit.doctor_id")
    return (
        with_next_visit.filter(col("follow_up") & (from_doctor != to_doctor))
        .groupBy(from_doctor.alias("from_doctor_id"), to_doctor.alias("to_doctor_id"))
        .agg(count("*").alias("handovers"))
    )


def doctor_handover_rank(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Score every doctor by PageRank over the `doctor_handovers` graph."""
    edges = doctor_handovers(appointments, doctors).toDF("source", "target", "weight")
    return page_rank(doctors.select(col("doctor_id").alias("node")), edges).select(
        col("node").alias("doctor_id"),
        col("weight_in").alias("handovers_in"),
        col("weight_out").alias("handovers_out"),
        "score",
    )
