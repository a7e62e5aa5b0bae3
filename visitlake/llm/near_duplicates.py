"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on HyperMinHash sketches.

Identical shingle sets are deduplicated into one node, and nodes with a matching band share a
bucket. Candidate pairs are generated in two stages to avoid expanding buckets into all pairs:

1. Each node is compared with the most central node of each of its buckets, and each resulting
   connected component gets one label. A large cluster thus costs a few comparisons per document.
2. Only pairs with different labels remain. Small buckets generate them directly. Nodes in oversized
   buckets, which typically share boilerplate, are re-bucketed by their rarest shingles instead,
   which loses no matches (prefix filtering: Xiao, Wang, Lin and Yu, 2008).

Each candidate pair is filtered by estimated similarity, then verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    when,
)

from visitlake.llm import hyperminhash
from visitlake.llm.columns import row_key
from visitlake.operators.frames import first_per_key
from visitlake.operators.graphs import connected_components
from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize

# Pairs estimated this many standard errors below the threshold are dropped without an exact check.
_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_width) ** (128 /
    band_width): by default 5 in a million at 75%, and 5 in 100 million at 80%. Use narrower bands
    with a lower `percent`. Buckets with more than `crowd` nodes use prefix filtering.
    """

    percent: int = 75
    shingle_words: int = 5
    band_width: int = 4
    crowd: int = 8

    def reached(self, overlap, left_size, right_size):
        """Return whether sets of these sizes that share `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the lowest doc_id in its connected component of near duplicates.

    Expects doc_id and text. Texts are compared by their sets of ASCII-lowercased word shingles; a
    text with too few words forms a single shingle. Returns one row per input row with doc_id,
    `row_key`, n_shingles, component_id and kept, which is true where doc_id equals component_id.

    A null or blank text has no shingles and matches nothing. Duplicate rows get the same result.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(row_key("text").alias("row_key"), "text")
    sketch = hyperminhash.sketch(col("text"), similarity.shingle_words)
    rows = materialize(
        texts.select("row_key", sketch.alias("of")).select("row_key", "of.*")
    )

    doc_id = col("row_key.doc_id")
    sort_key = struct(doc_id.isNull(), "row_key")
    distinct_sets = first_per_key(rows.filter("n_shingles > 0"), ["digest"], sort_key)
    bands = hyperminhash.compute_band_keys(col("registers"), similarity.band_width)
    nodes = materialize(
        distinct_sets.withColumns(
            {"node": monotonically_increasing_id(), "bands": bands}
        )
    )

    components = nodes.select("digest", doc_id, col("node").alias("component"))
    for merges in _iter_component_merges(nodes, texts, similarity):
        components = _relabel_nodes(components, "component", merges, spread_by="digest")
    components = materialize(components)
    canonical_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = skew_aware_join(
        components.drop("doc_id"), canonical_ids, "component", spread_by="digest"
    )
    component_id = coalesce("component_id", doc_id)
    return skew_aware_join(rows, assignments, "digest", spread_by="row_key").select(
        doc_id,
        "row_key",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Documents with no words are retained. Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(documents, similarity)
    canonical_keys = groups.filter("kept").select("row_key").distinct()
    keyed = documents.select(
        row_key("text").alias("row_key"), struct("*").alias("document")
    )
    deduplicated = keyed.join(canonical_keys, "row_key", "left_semi").dropDuplicates(
        ["row_key"]
    )
    return deduplicated.select("document.*")


def _iter_component_merges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield component mappings from edges to bucket centres, then from edges between components."""
    banded = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    sizes = materialize(
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    collisions = skew_aware_join(
        banded, sizes, "bucket", "inner", spread_by="node", counted_in="size"
    )
    members = materialize(collisions.withColumn("centrality", centrality))

    centrality_key = struct(-F.max("centrality"), "node").alias("standing")
    suspects = materialize(
        nodes.join(members.groupBy("node").agg(centrality_key), "node")
        .join(texts, "row_key")
        .dropDuplicates(["row_key"])
        .select(
            "node",
            "standing",
            struct("n_shingles", "registers").alias("sketch"),
            "text",
        )
    )
    # Using `standing` as the node id sorts central nodes first, so components converge quickly.
    centre_edges = _confirmed(_pair_with_centres(members), suspects, similarity)
    centre_edges = _join_pair_attributes(centre_edges, suspects, "standing").select(
        "a_standing", "b_standing"
    )
    labels = connected_components(centre_edges.toDF("a", "b")).select(
        "node.node", "component.node"
    )
    labels = materialize(labels.toDF("node", "component"))
    yield labels

    remaining = members.filter("size > 2")
    labelled = _relabel_nodes(
        remaining.withColumn("label", col("node")), "label", labels, "bucket"
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    mixed_buckets = materialize(bucket_flags.filter("mixed"))
    unresolved = materialize(
        skew_aware_join(
            labelled, mixed_buckets, "bucket", "left_semi", spread_by="node"
        )
    )

    is_oversized = col("size") > similarity.crowd
    entries = (
        unresolved.filter(~is_oversized)
        .drop("size")
        .withColumn("reach", col("n_shingles"))
    )
    entries = entries.unionByName(
        _build_prefix_index(unresolved.filter(is_oversized), suspects, similarity)
    )
    pairs = _pair_across_labels(materialize(entries), similarity)
    edges = materialize(_confirmed(pairs, suspects, similarity))
    yield connected_components(
        _relabel_nodes(_relabel_nodes(edges, "a", labels, "b"), "b", labels, "a")
    )


def _relabel_nodes(
    rows: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    mapping = components.select("node", "component").toDF(column, "merged")
    joined = skew_aware_join(rows, mapping, column, spread_by=spread_by)
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each node with the most central node of each of its buckets."""
    centre = F.max(struct("centrality", "node"))["node"].alias("centre")
    joined = skew_aware_join(
        members, members.groupBy("bucket").agg(centre), "bucket", spread_by="node"
    )
    return joined.select("node", "centre").toDF("a", "b").filter("a != b").distinct()


def _build_prefix_index(
    members: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each node under every shingle that could be the rarest one it shares with a match.

    `reach` is an upper bound on the overlap: the number of the node's shingles from that one
    onward, ordered from rarest to most frequent.
    """
    nodes = members.select("node", "n_shingles", "centrality", "label").distinct()
    hashes = hyperminhash.hash_shingles(col("text"), similarity.shingle_words)
    texts = suspects.join(nodes, "node", "left_semi")
    shingles = materialize(texts.select("node", explode(hashes).alias("bucket")))
    counts = materialize(shingles.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    max_overlap = col("reach")
    return (
        skew_aware_join(
            shingles, counts, "bucket", "inner", spread_by="node", counted_in="count"
        )
        .select(
            "node",
            "bucket",
            row_number().over(frequency_window).cast("long").alias("reach"),
        )
        .join(nodes, "node")
        .filter(similarity.reached(max_overlap, col("n_shingles"), max_overlap))
    )


def _pair_across_labels(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair nodes in a bucket whose labels differ and whose sizes and overlap bounds allow a match.

    Nodes that share the bucket centre's label are already connected, so only the others probe for
    matches. An entry is `strong` if its overlap bound meets the threshold against a set of its own
    size. This holds for the smaller node of any match, so pairs with no `strong` entry are skipped.
    """
    size = col("n_shingles")
    max_overlap = col("reach")
    entries = entries.withColumn("strong", similarity.reached(max_overlap, size, size))
    bucket_stats = (
        entries.filter("strong")
        .groupBy("bucket")
        .agg(
            F.max(struct("centrality", "label"))["label"].alias("main"),
            F.min(size).alias("least"),
        )
    )
    candidates = materialize(
        skew_aware_join(entries, bucket_stats, "bucket", "inner", spread_by="node")
        .filter(similarity.reached(max_overlap, size, col("least")))
        .withColumn("outsider", col("label") != col("main"))
    )
    compatible_flags = when(col("strong"), lit([True, False])).otherwise(lit([True]))
    probes = candidates.filter("outsider").select(
        "bucket",
        struct("node", "label", "n_shingles", "reach").alias("seeker"),
        explode(compatible_flags).alias("strong"),
    )
    joined = skew_aware_join(
        candidates, probes, ["bucket", "strong"], "inner", spread_by="node"
    ).filter(
        (col("label") != col("seeker.label"))
        & similarity.reached(
            least(max_overlap, "seeker.reach"), size, col("seeker.n_shingles")
        )
    )
    endpoints = least("node", "seeker.node").alias("a"), greatest(
        "node", "seeker.node"
    ).alias("b")
    return joined.select(*endpoints).distinct()


def _confirmed(
    pairs: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs (a, b) by estimated Jaccard similarity, then verify them exactly."""
    threshold = similarity.percent / 100
    sample_size = least(col("a_sketch.n_shingles"), lit(hyperminhash.BUCKETS))
    margin = _STANDARD_ERRORS * sqrt(threshold * (1 - threshold) / sample_size)
    estimate = hyperminhash.estimate_jaccard(col("a_sketch"), col("b_sketch"))
    candidates = _join_pair_attributes(pairs, suspects, "sketch").filter(
        estimate >= threshold - margin
    )
    is_match = _shingle_sets_match(col("a_text"), col("b_text"), similarity)
    return (
        _join_pair_attributes(candidates, suspects, "text")
        .filter(is_match)
        .select("a", "b")
    )


def _join_pair_attributes(
    pairs: DataFrame, suspects: DataFrame, column: str
) -> DataFrame:
    """Join `column` from `suspects` onto both nodes of each pair, as a_<column> and b_<column>."""
    pairs = materialize(pairs.select("a", "b"))
    for side, other_side in ("ab", "ba"):
        attributes = suspects.select("node", column).toDF(side, f"{side}_{column}")
        pairs = skew_aware_join(pairs, attributes, side, "inner", spread_by=other_side)
    return pairs


def _shingle_sets_match(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two texts meet the Jaccard threshold, using their shingles rather than hashes."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(similarity.shingle_words))
        return set(zip(*shifted)) or {tuple(words)}

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        cached_shingles = lru_cache(maxsize=4)(extract_shingles)
        sets = (
            (cached_shingles(a.as_py()), cached_shingles(b.as_py()))
            for a, b in zip(left_texts, right_texts)
        )
        matches = [similarity.reached(len(a & b), len(a), len(b)) for a, b in sets]
        return pa.array(matches, pa.bool_())

    return arrow_udf(compare_batch, "boolean")(
        left.cast("binary"), right.cast("binary")
    )
