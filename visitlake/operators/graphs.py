"""PageRank and connected components as iterative joins, with checkpoints to truncate lineage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from visitlake.operators.frames import union_all
from visitlake.operators.skew import hot_key_shards, skew_aware_join, salted_join
from visitlake.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 7
_ORDERED_PASSES = 3


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each `node` over (source, target, weight) edges.

    Dangling nodes distribute their score evenly across all nodes, so the scores sum to 1. Returns
    the columns node, weight_in, weight_out and score.
    """
    edges = materialize(edges)
    degree_endpoints = {"weight_in": "target", "weight_out": "source"}
    weights = (
        edges.select(endpoint, "weight").toDF("node", name)
        for name, endpoint in degree_endpoints.items()
    )
    weight_sums = (zeroifnull(F.sum(name)).alias(name) for name in degree_endpoints)
    degrees = materialize(
        union_all([nodes, *weights]).groupBy("node").agg(*weight_sums)
    )

    transitions = materialize(_build_edges_with_hub(edges, degrees))
    shards = hot_key_shards(transitions, ["source"])
    is_from_hub = col("source").isNull()
    damped_score = damping * col("score") + when(is_from_hub, 1 - damping).otherwise(0)
    scores = (
        transitions.filter(is_from_hub)
        .select("target", "share")
        .toDF("source", "score")
    )
    for iteration in range(1, iterations + 1):
        contributions = salted_join(
            transitions,
            scores,
            ["source"],
            "inner",
            shards,
            spread_by="target",
            nulls_match=True,
        )
        scores = (
            contributions.groupBy("target")
            .agg(F.sum(col("share") * damped_score))
            .toDF("source", "score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return degrees.join(scores.withColumnRenamed("source", "node"), "node")


def _build_edges_with_hub(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (`share`) and add a virtual hub with a null ID.

    The hub links uniformly to every node and receives a copy of all contributions to dangling
    nodes. Its score therefore always equals their total, so an iteration needs one join and no
    separate global aggregation.
    """
    out_degrees = degrees.select(col("node").alias("source"), "weight_out")
    normalized_edges = skew_aware_join(
        edges, out_degrees, "source", spread_by="target"
    ).select("source", "target", (col("weight") / col("weight_out")).alias("share"))
    uniform_share = try_divide(lit(1), degrees.agg(count("*")).scalar())
    edges_from_hub = degrees.select(
        col("node").alias("target"), uniform_share.alias("share")
    )
    transitions = union_all([normalized_edges, edges_from_hub])

    dangling_flags = degrees.select(
        col("node").alias("target"), (col("weight_out") == 0).alias("stuck")
    )
    edges_to_hub = (
        skew_aware_join(transitions, dangling_flags, "target", spread_by="source")
        .groupBy("source")
        .agg(F.sum(when(col("stuck"), col("share")).otherwise(0)).alias("share"))
    )
    return union_all([transitions, edges_to_hub])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the undirected (a, b) edges to the smallest node ID in its component.

    Each pass merges every node into the node with the lowest hash among itself and its neighbours.
    Reseeding the hash shrinks even a long chain by a constant factor per pass, so the number of
    passes is logarithmic in the size of the largest component, and each runs on a smaller graph
    (randomised contraction: Boegeholz, Brand and Todor, ICDE 2020). The first few passes order by
    node ID instead, which contracts a star graph centred on its smallest node in a single pass.

    Returns the columns node, component and size (the number of nodes in the component).
    """
    label_mappings = []
    edges = materialize(edges)
    for seed in itertools.count():
        incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        hashes = (
            xxhash64(lit(seed), endpoint) * int(seed >= _ORDERED_PASSES)
            for endpoint in "ab"
        )
        sort_keys = (
            struct(rank, col(endpoint).alias("id"))
            for rank, endpoint in zip(hashes, "ab")
        )
        label_mapping = incident_edges.groupBy("node").agg(
            F.min(least(*sort_keys))["id"].alias("label")
        )
        label_mappings.append(materialize(label_mapping))
        edges = _relabel(
            _relabel(edges, "a", label_mappings[-1], "b"), "b", label_mappings[-1], "a"
        )
        edges = materialize(
            edges.filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    while label_mappings:
        labels = materialize(_relabel(label_mappings.pop(), "label", labels, "node"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_aware_join(labels, components, "label", spread_by="node").drop("label")


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    labelled = skew_aware_join(rows, label_lookup, column, spread_by=spread_by)
    return labelled.withColumn(column, coalesce("_new", column)).drop("_new")
