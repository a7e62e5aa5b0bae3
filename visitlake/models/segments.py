"""Patient segmentation by age, visit frequency and follow-up rate."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
)

from visitlake.models.clustering import fit_best_kmeans
from visitlake.operators.panels import patient_age
from visitlake.operators.star import patient_profiles
from visitlake.scratch import materialize

_FEATURE_COLUMNS = ("age", "visit_count", "follow_up_share")


def build_patient_features(
    patients: DataFrame, appointments: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute features for each patient who has a birth date and at least one appointment."""
    visit_stats = appointments.groupBy("patient_id").agg(
        count("*").alias("visit_count"),
        (count_if("follow_up") / count("*")).alias("follow_up_share"),
    )
    ages = patient_age(patient_profiles(patients), as_of_date).dropna(subset="age")
    return ages.join(visit_stats, "patient_id").select("patient_id", *_FEATURE_COLUMNS)


def patient_segments(
    patients: DataFrame,
    appointments: DataFrame,
    as_of_date: date,
    num_segments: int = 5,
) -> DataFrame:
    """Return the patient features with a k-means `segment`, numbered from youngest to oldest.

    Many patients have identical features, so the model is fitted on distinct, weighted points.
    """
    patient_features = materialize(
        build_patient_features(patients, appointments, as_of_date)
    )
    feature_exprs = [col("age"), log("visit_count"), col("follow_up_share")]
    stats = patient_features.agg(
        *(array(avg(expr), stddev_pop(expr)) for expr in feature_exprs)
    ).first()
    if stats[0][0] is None:
        return patient_features.withColumn("segment", lit(0))
    scaled = (
        (expr - mean) / (stddev or 1.0)
        for expr, (mean, stddev) in zip(feature_exprs, stats)
    )
    feature_vector = array_to_vector(array(*scaled)).alias("features")

    weighted_points = materialize(
        patient_features.groupBy(*_FEATURE_COLUMNS).count().orderBy(*_FEATURE_COLUMNS)
    )
    model = fit_best_kmeans(
        weighted_points.select(feature_vector, "count"), num_segments
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(patient_features.select("*", feature_vector))
    return predictions.select(
        *patient_features.columns, get(segment_ids, "prediction").alias("segment")
    )
