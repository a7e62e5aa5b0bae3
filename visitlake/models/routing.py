"""Predict the specialty for an appointment from its visit reason.

The model is a table of votes per term and specialty. An exact reason match contributes one vote
per training visit, and its individual words contribute up to one more vote in total, which handles
rare and unseen reasons. Since the model is a table and scoring is a join, neither is limited by
the size of the vocabulary.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from visitlake.functions import wall_clock
from visitlake.functions.text import words
from visitlake.operators.skew import skew_aware_join
from visitlake.operators.star import join_doctors
from visitlake.schema import STRING, build_schema
from visitlake.scratch import materialize
from visitlake.sources.tables import Table

log = logging.getLogger(__name__)

MODEL_SCHEMA = build_schema(term=STRING, specialty=STRING, votes=DoubleType())

_PHRASE_PREFIX = "="
# The model stores the class priors under this term, as a fallback for reasons with no known terms.
_WILDCARD_TERM = "*"


def train(visit_counts: DataFrame) -> DataFrame:
    """Build the model table from a `count` of visits per `reason` and `specialty`."""
    term, visits = col("term"), col("visits")
    share = visits / F.sum(visits).over(Window.partitionBy(term))
    votes = when(term.startswith(_PHRASE_PREFIX), visits).otherwise(share)
    return (
        visit_counts.withColumn(
            "term", explode(array_append(_extract_terms(), _WILDCARD_TERM))
        )
        .groupBy(term, "specialty")
        .agg(F.sum("count").alias("visits"))
        .select(term, "specialty", votes.alias("votes"))
    )


def predict(model: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return the `predicted_specialty` for each distinct `reason`, breaking ties alphabetically."""
    terms = (
        reasons.select("reason")
        .distinct()
        .withColumn("terms", _extract_terms())
        .select(
            "reason", size("terms").alias("term_count"), explode("terms").alias("term")
        )
    )
    weight = when(col("term").startswith(_PHRASE_PREFIX), 1).otherwise(
        1 / col("term_count")
    )
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    votes = F.sum((col("votes") * weight).cast("decimal(28,12)"))
    grouped_votes = skew_aware_join(terms, model, "term", spread_by="reason").groupBy(
        "reason", "specialty"
    )
    scores = grouped_votes.agg(coalesce(votes, lit(-1)).alias("count")).groupBy(
        "reason"
    )
    priors = model.filter(col("term") == _WILDCARD_TERM).withColumnRenamed(
        "votes", "count"
    )
    prediction = coalesce(
        "winner", priors.agg(_most_frequent_specialty("commonest")).scalar()
    )
    return scores.agg(_most_frequent_specialty("winner")).select(
        "reason", prediction.alias("predicted_specialty")
    )


def evaluate(predictions: DataFrame, training: DataFrame, held_out: DataFrame) -> dict:
    """Compute model and baseline accuracy on the `held_out` counts.

    The baseline predicts the most frequent training specialty for each exact reason.
    """
    baseline = training.groupBy("reason").agg(_most_frequent_specialty("usual"))
    fallback = (
        training.groupBy("specialty")
        .agg(F.sum("count").alias("count"))
        .agg(_most_frequent_specialty("usual"))
    )

    def accuracy(prediction_col: str) -> Column:
        correct_count = when(
            col(prediction_col) == col("specialty"), col("count")
        ).otherwise(0)
        return F.sum(correct_count) / F.sum("count")

    metrics = (
        held_out.dropna(subset="specialty")
        .join(predictions, "reason", "left")
        .join(baseline, "reason", "left")
        .withColumn("usual", coalesce("usual", fallback.scalar()))
        .agg(
            zeroifnull(F.sum("count")).alias("labelled_rows"),
            accuracy("predicted_specialty").alias("model_accuracy"),
            accuracy("usual").alias("baseline_accuracy"),
        )
    )
    return metrics.first().asDict()


def train_and_predict(
    appointments: DataFrame, doctors: DataFrame, cutoff: date, model_path: str
) -> tuple[DataFrame, dict]:
    """Train on the visits before `cutoff` that have a specialty, and predict for all the others.

    The model is saved as a table with MODEL_SCHEMA. Returns the predictions and `evaluate` metrics.
    """
    is_before_cutoff = col("appointment_datetime") < wall_clock.timestamp_ntz_literal(
        cutoff
    )
    visits = join_doctors(
        appointments.dropna(subset="reason"), doctors, "left"
    ).withColumn(
        "teaches", coalesce(is_before_cutoff & col("specialty").isNotNull(), lit(False))
    )
    visit_counts = materialize(visits.groupBy("teaches", "reason", "specialty").count())
    training = visit_counts.filter("teaches")
    held_out = visit_counts.filter("NOT teaches")

    model_table = Table(appointments.sparkSession, model_path, MODEL_SCHEMA)
    model_table.replace(train(training))
    predictions = materialize(predict(model_table.read(), held_out))
    metrics = evaluate(predictions, training, held_out)
    log.info("Routing model saved at %s: %s", model_path, metrics)
    scored_visits = skew_aware_join(
        visits.filter("NOT teaches"), predictions, "reason", spread_by="appointment_id"
    )
    return (
        scored_visits.select("appointment_id", "specialty", "predicted_specialty"),
        metrics,
    )


def _extract_terms() -> Column:
    reason = col("reason")
    phrase_term = array(concat(lit(_PHRASE_PREFIX), reason))
    return concat(phrase_term, array_distinct(words(reason)))


def _most_frequent_specialty(output_col: str) -> Column:
    return min_by("specialty", struct(-col("count"), "specialty")).alias(output_col)
