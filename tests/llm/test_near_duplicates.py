"""Test near-duplicate groups against all-pairs comparison, and sketches against exact Jaccard."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, sequence

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    ascii_lower,
    prose,
    sample_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm import hyperminhash, near_duplicates
from visitlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from visitlake.llm.queries import minhash_near_dedup


def reference_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(ascii_lower(text))
        shingles[doc_id] = {
            (*words[start : start + 5],)
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 75 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc: min_label if label == max_label else label
                for doc, label in components.items()
            }
    return sort_rows(
        (doc, len(shingles[doc]), label, doc == label)
        for doc, label in components.items()
    )


def collect_groups(docs_df, config=SimilarityConfig()):
    return collect_sorted_rows(group_near_duplicates(docs_df, config).drop("row_key"))


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    Covers duplicates, a transitive chain, variants whose original is not in the corpus, shared
    boilerplate, and pairs at the similarity threshold.
    """
    original = prose(1, 200)
    omitted_original = prose(2, 150)
    boilerplate = prose(3, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("A b", "a\tB", "a b c", "É x", "é x"),
        *(original, original.upper(), original.replace(" ", "\n")),
        *(edited(original, seed, seed % 9) for seed in range(45)),
        *(edited(omitted_original, seed, 2 + seed % 2) for seed in range(45)),
        *(f"{boilerplate} {prose(seed, 4 + seed % 25)}" for seed in range(10, 80)),
        *(make_numbered_words(start, start + 100) for start in range(0, 130, 13)),
        *(
            make_numbered_words(1000, 1079),
            make_numbered_words(1000, 1104),
            make_numbered_words(2000, 2078),
            make_numbered_words(2000, 2104),
        ),
        *(make_numbered_words(3000, 3007), make_numbered_words(3000, 3008)),
    ]
    random.Random(4).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs_reference(spark):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "row_key", "kept", "digest"
    )
    assert collect_groups(docs_df) == reference_groups(rows)


def test_oversized_buckets_preserve_connectivity(spark, as_if_large):
    rows = make_edge_case_corpus()
    assert collect_groups(
        documents(spark, rows), SimilarityConfig(crowd=1)
    ) == reference_groups(rows)


def test_comparisons_are_bounded_for_large_clusters_and_boilerplate(spark, monkeypatch):
    original = prose(1, 200)
    boilerplate = prose(2, 60)
    variant = edited(original, -1, 9)
    near_duplicate_texts = [
        edited(original if seed < 350 else variant, seed, 2) for seed in range(600)
    ]
    boilerplate_texts = [f"{boilerplate} {prose(seed, 30)}" for seed in range(10, 610)]
    pair_counts = []
    confirm_pairs = near_duplicates._confirmed

    def confirm_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return confirm_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_pairs_spy)
    result = collect_groups(
        documents(spark, enumerate(near_duplicate_texts + boilerplate_texts))
    )
    assert [row[2] for row in result] == [*[0] * 350, *[350] * 250, *range(600, 1200)]
    centre_pair_count, cross_label_pair_count = pair_counts
    assert centre_pair_count < 8 * 1200 and cross_label_pair_count < 1200


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    long_text = prose(1, 60_000)
    other_text = prose(2, 30)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, edited(long_text, 1, 50)),
        (None, long_text),
        (None, other_text),
        (5, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (7, None), (8, None)]), "row_key", "document"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(None, other_text), (5, long_text), (5, "x"), (7, None), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_groups(documents(spark, [])) == []


@pytest.mark.parametrize(
    ("shift", "expected", "tolerance"), [(0, 1, 0.001), (500, 0.6, 0.01), (3000, 0, 0)]
)
def test_jaccard_estimate_is_unbiased(spark, shift, expected, tolerance):
    def build_sketch(start):
        words = sequence(start, start + 2003).cast("array<string>")
        return hyperminhash.sketch(array_join(words, " "), 5)

    start = col("id") * 10_000
    estimate = hyperminhash.estimate_jaccard(
        build_sketch(start), build_sketch(start + shift)
    )
    mean_estimate, min_estimate = (
        spark.range(400).select(estimate.alias("j")).agg(avg("j"), F.min("j")).first()
    )
    assert mean_estimate == pytest.approx(expected, abs=tolerance + 0.0002)
    assert min_estimate < expected


def test_query_matches_reference_on_sample_data(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        minhash_near_dedup(spark, f"{data_root}/sf0.001")
    ) == reference_groups(rows)
