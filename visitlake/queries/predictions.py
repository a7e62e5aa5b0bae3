"""ML queries on the star schema. Cutoff dates hold out the latest visits for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitlake.models import demand, follow_up, routing, segments, topics
from visitlake.queries.dashboard import TODAY
from visitlake.scratch import new_scratch_path
from visitlake.sources.dataset import Dataset

TRAINING_CUTOFF = date(2023, 1, 1)
FIRST_FORECAST_MONDAY = date(2023, 10, 9)


def follow_up_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict follow-up probability and score the held-out visits."""
    star = Dataset(spark, data_dir).star()
    model_path = new_scratch_path(spark, "model")
    scores_df, _ = follow_up.train_and_score(star, TRAINING_CUTOFF, model_path)
    return scores_df


def specialty_from_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a specialty classifier on visit reasons to route visits and impute missing values."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    predictions_df, _ = routing.train_and_predict(
        dataset.read("appointments"),
        dataset.read("doctors"),
        TRAINING_CUTOFF,
        model_path,
    )
    return predictions_df


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weeks of appointment counts per specialty for staff planning."""
    dataset = Dataset(spark, data_dir)
    return demand.weekly_demand_forecast(
        dataset.read("appointments"), dataset.read("doctors"), FIRST_FORECAST_MONDAY
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by age, visit frequency and need for follow-up."""
    dataset = Dataset(spark, data_dir)
    return segments.patient_segments(
        dataset.read("patients"), dataset.read("appointments"), TODAY
    )


def visit_note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to visit notes and assign a topic to each appointment that has notes."""
    return topics.note_topics(Dataset(spark, data_dir).read("appointments"))
