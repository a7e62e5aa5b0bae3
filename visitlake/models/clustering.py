"""Weighted k-means clustering."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from visitlake.session import run_concurrently

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# k-means can converge to a poor local optimum, so run it with several seeds.
SEEDS = (1, 2, 3)


def fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means on `features` weighted by `count`, and return the lowest-cost model.

    Features should be roughly unit scale. Centroid initialization depends on row order, so sort
    the points first to make the result independent of storage order.
    """
    # The block solver fails when there are fewer distinct points than clusters.
    make_estimator = partial(
        KMeans,
        k=num_clusters,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=0.005,
        solver="row",
    )
    fit_jobs = {
        f"seed {seed}": partial(make_estimator(seed=seed).fit, points) for seed in SEEDS
    }
    models = run_concurrently(points.sparkSession, fit_jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("k-means had not settled after %d iterations", MAX_ITERATIONS)
    return best_model
