"""Predict the probability that a visit needs a follow-up.

A logistic regression on the doctor's specialty, the patient's age band and gender, and tokens from
the reason and notes. Feature hashing avoids having to collect or cap a vocabulary.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
    year,
    zeroifnull,
)

from visitlake.functions import wall_clock
from visitlake.functions.text import words
from visitlake.operators.skew import join_on
from visitlake.operators.star import join_doctors, join_patients, patient_profiles
from visitlake.schema import Star
from visitlake.scratch import materialize

log = logging.getLogger(__name__)

HASH_BUCKETS = 1 << 16
MAX_ITERATIONS = 100
# Prior precision (L2 penalty). Keeps a term's weight near zero until many visits support it.
SHRINKAGE = 9
# Specialty effects vary more than word effects. Repeating the term weakens its regularization.
SPECIALTY_REPEATS = 3


def build_visit_features(star: Star) -> DataFrame:
    """Return each appointment with its specialty and the `terms` used as model features."""

    def encode_category(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("?")))

    age = year("appointment_datetime") - year("date_of_birth")
    categorical_terms = array(
        *[encode_category("specialty", col("specialty"))] * SPECIALTY_REPEATS,
        encode_category("age", wall_clock.bin_start(age, 10)),
        encode_category("gender", col("gender")),
    )
    text_terms = sort_array(array_distinct(words(concat_ws(" ", "reason", "notes"))))
    visits = join_doctors(star.appointments, star.doctors, "left")
    return join_patients(visits, patient_profiles(star.patients), "left").select(
        "appointment_id",
        "appointment_datetime",
        "specialty",
        "follow_up",
        concat(categorical_terms, text_terms).alias("terms"),
    )


def train(visits: DataFrame, model_path: str) -> PipelineModel:
    """Fit the model on labelled `build_visit_features` rows and save it to a new directory.

    Returns the reloaded model, which, unlike the fitted one, does not reference the training data.
    """
    # One pseudo-observation per class keeps the fit defined for single-class or empty data.
    pseudo_observations = visits.sparkSession.range(2, numPartitions=1).select(
        lit(["prior="]).alias("terms"), col("id").alias("label"), lit(1).alias("count")
    )
    label = col("follow_up").cast("double").alias("label")
    observed_counts = visits.dropna(subset="follow_up").groupBy("terms", label).count()
    training_data = materialize(observed_counts.unionByName(pseudo_observations))
    total_weight = training_data.agg(F.sum("count")).first()[0]

    encoder = HashingTF(
        numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=SHRINKAGE / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(encoder.transform(training_data))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The follow-up model had not settled after %d iterations", MAX_ITERATIONS
        )
    PipelineModel([encoder, model]).save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Add the `probability` of a follow-up to `build_visit_features` rows."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(visits).select(*visits.drop("terms").columns, probability)


def evaluate(predictions: DataFrame, history: DataFrame) -> dict:
    """Return the mean squared error of the model and of a baseline.

    The baseline predicts each specialty's follow-up rate in `history`.
    """
    label = col("follow_up").cast("int")
    residual = col("probability") - label
    specialty_rates = history.groupBy("specialty").agg(avg(label).alias("rate"))
    baseline_rate = coalesce("rate", history.agg(avg(label)).scalar())
    grouped_errors = (
        predictions.dropna(subset="follow_up")
        .groupBy("specialty", "follow_up")
        .agg(count("*").alias("rows"), F.sum(residual**2).alias("model"))
    )
    metrics = (
        join_on(grouped_errors, specialty_rates, ["specialty"], nulls_match=True)
        .withColumn("baseline", col("rows") * (baseline_rate - label) ** 2)
        .agg(
            zeroifnull(F.sum("rows")).alias("flagged_rows"),
            (F.sum("model") / F.sum("rows")).alias("model_error"),
            (F.sum("baseline") / F.sum("rows")).alias("baseline_error"),
        )
    )
    return metrics.first().asDict()


def train_and_score(
    star: Star, cutoff: date, model_path: str
) -> tuple[DataFrame, dict]:
    """Train on visits before `cutoff` and score the rest, including undated visits.

    The model is saved for `PipelineModel.load`. Returns the scores and their `evaluate` metrics.
    """
    visits = build_visit_features(star)
    is_train = col("appointment_datetime") < wall_clock.timestamp_ntz_literal(cutoff)
    model = train(visits.filter(is_train), model_path)
    predictions = materialize(
        score(model, visits.filter(~is_train | is_train.isNull()))
    )
    metrics = evaluate(predictions, visits.filter(is_train))
    log.info("Follow-up model saved at %s: %s", model_path, metrics)
    return predictions.select("appointment_id", "probability"), metrics
