"""Test source targets against iterative redistribution, and check the rounding invariants."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.mixing import apply_mix, plan_mix, assign_round_robin_weights
from visitlake.llm.queries import source_mix


def build_mix_plan(docs_df, **options):
    return plan_mix(docs_df, assign_round_robin_weights(docs_df), **options)


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def check_plan(plan_df, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(tokenize(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(tokenize(text)))
    targets = reference_targets(source_sizes)
    plan_rows = plan_df.collect()
    assert sort_rows((row.doc_id, row.size) for row in plan_rows) == sort_rows(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in rows
    )
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / row.source_size if row.size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
        assert row.taken == row.copies * row.size
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def make_skewed_rows():
    sources = (
        ["hot"] * 400
        + ["B", "a", "\uffff", "😀", None] * 40
        + ["tiny", "small", "small"]
    )
    rows = [(n, "w " * (1 + n * 7 % 23), source) for n, source in enumerate(sources)]
    edge_case_rows = [(None, text, "a") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *edge_case_rows,
        (900, None, "empty"),
        (901, "x y", "B"),
        (901, "x y", "B"),
    ]


def test_source_totals_are_within_half_a_document_of_target(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_skewed_rows()), "size", "weight", "rate", "row_key"
    )
    check_plan(build_mix_plan(docs_df, fan_in=5), make_skewed_rows())


def test_plan_depends_on_seed_but_not_partitioning(spark, as_if_large):
    def collect_copy_counts(partitions, seed):
        docs_df = documents(spark, make_skewed_rows(), partitions)
        return collect_sorted_rows(
            build_mix_plan(docs_df, seed=seed), "doc_id", "size", "copies"
        )

    assert (
        collect_copy_counts(1, seed=0)
        == collect_copy_counts(7, seed=0)
        != collect_copy_counts(1, seed=1)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = documents(
        spark, [(n, "w " * (1, 10, 100)[n % 3], "only") for n in range(9000)]
    )
    rates_df = (
        build_mix_plan(docs_df, share=0.3, fan_in=16).groupBy("size").avg("copies")
    )
    assert [rate for _, rate in collect_sorted_rows(rates_df)] == pytest.approx(
        [0.3] * 3, abs=0.03
    )


def test_apply_mix_replicates_rows_and_preserves_columns(spark):
    long_text = "w " * 100_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (2, long_text * 2, "unlisted"),
        (3, None, "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "copy", "row", "copies")
    weights_df = spark.sql("SELECT 'a' AS source, 5 AS weight")
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, weights_df))
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "copy", "row")
        == [(1, 1, "junk")] * 2 + [(1, 2, "junk")] * 2
    )


def test_handles_empty_input_and_null_text(spark):
    assert build_mix_plan(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        build_mix_plan(documents(spark, [(1,)])), "target", "taken"
    ) == [(0.0, 0)]


def test_query_matches_reference_on_sample_data(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text", "source")
    check_plan(source_mix(spark, f"{data_root}/sf0.001"), rows)
