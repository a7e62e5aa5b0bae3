"""Overlap detection and utilisation metrics for doctors' schedules.

Both operators use a sweep line over booking start and end events, which avoids a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, hour, lead, lit, minute, when

from visitlake.functions import wall_clock
from visitlake.operators.ordering import with_preceding_sums


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Return the bookings that overlap others for the same doctor, with an `overlap_count`.

    A booking overlaps every booking that starts before it ends, except itself and those that have
    ended by the time it starts. End events sort before start events, so back-to-back bookings do
    not count as overlapping.
    """
    start = col("appointment_datetime")
    end = wall_clock.add_minutes(start, col("duration_minutes"))
    is_start = col("is_start")
    events = _explode_booking_events(appointments).select(
        "doctor_id",
        "appointment_id",
        is_start,
        when(is_start, start).otherwise(end).alias("at"),
    )
    running_counts = with_preceding_sums(
        events,
        "doctor_id",
        ["at", "is_start", "appointment_id"],
        started=is_start.cast("int"),
        ended=(~is_start).cast("int"),
    )
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("started"))) - 1
    return (
        running_counts.groupBy("appointment_id", "doctor_id")
        .agg(
            F.min("at").alias("start_time"),
            F.max("at").alias("end_time"),
            overlap_count.alias("overlap_count"),
        )
        .filter(col("overlap_count") > 0)
    )


def doctor_daily_utilization(appointments: DataFrame) -> DataFrame:
    """Compute booked minutes, busy minutes and peak concurrent visits per doctor and day.

    A booking is attributed entirely to its start date. Events are pre-aggregated by minute, so each
    window partition has at most one row per minute regardless of the number of visits.
    """
    start = col("appointment_datetime")
    is_start = col("is_start")
    start_minute = (hour(start) * 60 + minute(start)).cast("bigint")
    event_minute = start_minute + when(is_start, 0).otherwise(col("duration_minutes"))
    daily_window = Window.partitionBy("doctor_id", "visit_date").orderBy("minute")
    return (
        _explode_booking_events(appointments)
        .groupBy(
            "doctor_id",
            start.cast("date").alias("visit_date"),
            event_minute.alias("minute"),
        )
        .agg(count_if(is_start).alias("starts"), count_if(~is_start).alias("ends"))
        .withColumns(
            {
                "running": F.sum(col("starts") - col("ends")).over(daily_window),
                "lasts": lead("minute").over(daily_window) - col("minute"),
            }
        )
        .groupBy("doctor_id", "visit_date")
        .agg(
            F.sum("starts").alias("appointment_count"),
            F.sum(col("running") * col("lasts")).alias("booked_minutes"),
            F.sum(when(col("running") > 0, col("lasts"))).alias("busy_minutes"),
            F.max("running").alias("peak_concurrent"),
        )
    )


def _explode_booking_events(appointments: DataFrame) -> DataFrame:
    """Explode each booking into a start and an end event, distinguished by `is_start`.

    Bookings that lack a doctor, a start time or a positive duration are dropped.
    """
    return (
        appointments.dropna(subset=["doctor_id", "appointment_datetime"])
        .filter(col("duration_minutes") > 0)
        .withColumn("is_start", explode(lit([True, False])))
    )
