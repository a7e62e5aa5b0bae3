"""Analytics queries on demand, patient journeys and doctor schedules."""

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators import diaries, journeys, trends
from visitlake.sources.dataset import Dataset


def weekly_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each specialty's weekly volume across years, with its change and moving average."""
    dataset = Dataset(spark, data_dir)
    return trends.weekly_growth_trend(
        dataset.read("appointments"), dataset.read("doctors")
    )


def top_reasons_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most common reasons for a visit in each specialty."""
    dataset = Dataset(spark, data_dir)
    return trends.top_reasons_by_specialty(
        dataset.read("appointments"), dataset.read("doctors")
    )


def follow_up_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up rate by specialty, gender and age band, with all subtotals."""
    return trends.follow_up_by_demographics(Dataset(spark, data_dir).star())


def follow_up_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day return rate of patients who need a follow-up, by specialty."""
    dataset = Dataset(spark, data_dir)
    return journeys.follow_up_return_rates(
        dataset.read("appointments"), dataset.read("doctors")
    )


def patient_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's visits, usual doctor, and whether a follow-up is still open."""
    return journeys.patient_visit_history(Dataset(spark, data_dir).read("appointments"))


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by month of first visit."""
    return journeys.patient_cohort_retention(
        Dataset(spark, data_dir).read("appointments")
    )


def doctor_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers of follow-up patients for each ordered pair of doctors."""
    dataset = Dataset(spark, data_dir)
    return journeys.doctor_handovers(
        dataset.read("appointments"), dataset.read("doctors")
    )


def doctor_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by PageRank centrality in the graph of follow-up handovers."""
    dataset = Dataset(spark, data_dir)
    return journeys.doctor_handover_rank(
        dataset.read("appointments"), dataset.read("doctors")
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping appointments for the same doctor."""
    return diaries.double_bookings(Dataset(spark, data_dir).bookings())


def doctor_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's booked time, busy time and peak concurrent visits per day."""
    return diaries.doctor_daily_utilization(Dataset(spark, data_dir).bookings())
