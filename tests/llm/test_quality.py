"""Test quality metrics against a Python reference, and predictions against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.quality import drop_low_quality, fit_quality_model, evaluate_quality
from visitlake.llm.queries import quality_verdicts, read_table, load_trust_labels

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [(*words[start : start + 5],) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def ids(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "true AS trusted")


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\n", "a b\n", "\r\n", " \n", "<é> ", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    five_gram = "v w x y z"
    texts += [
        f"{five_gram} {prose(1, num_filler_words)} {five_gram}"
        for num_filler_words in (39, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(2, 9), prose(2, 10), prose(3, 150_000) * 2]
    rows = [*enumerate(texts), (None, five_gram), (7, texts[7])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "kept", "trusted"
    )
    scored_df = evaluate_quality(docs_df, fit_quality_model(docs_df, ids(spark, 50)))
    assert collect_sorted_rows(scored_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    docs_df = documents(spark, [(0, "a" * 13), (1, "b" * 33)])
    scored_df = evaluate_quality(
        docs_df, fit_quality_model(docs_df, ids(spark, 1), prior=1e-9)
    )
    trusted_score, unlabelled_score = (
        ratio for _, ratio in collect_sorted_rows(scored_df, "doc_id", "log_ratio")
    )
    assert trusted_score == pytest.approx(np.log((10 / 10) / (10 / 40)))
    assert unlabelled_score < -20


def test_drops_low_quality_text_and_keeps_unlabelled_clean_duplicates(spark):
    clean_texts = [prose(seed, 150) for seed in range(300)]
    low_quality_texts = [
        prose(seed, 150).replace(" ", "!! ").upper() for seed in range(30)
    ]
    docs_df = documents(
        spark, enumerate([*clean_texts, *[clean_texts[-1]] * 160, *low_quality_texts])
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "log_ratio")
    filtered_df = drop_low_quality(docs_df, fit_quality_model(docs_df, ids(spark, 100)))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(460)]


def test_rejects_out_of_domain_word_but_allows_single_out_of_domain_ngram(spark):
    clean_texts = [prose(seed, 150) for seed in range(200)]
    untrusted_texts = [f"{prose(seed, 150)} zwyxq" for seed in range(200, 300)]
    unlabelled_texts = [f"{prose(300, 30)} {word}" for word in ("zwyxq", "azwyxa")]
    docs_df = documents(
        spark, enumerate([*clean_texts, *untrusted_texts, *unlabelled_texts])
    )
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id < 200 AS trusted")
    filtered_df = drop_low_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in (*range(200), 301)
    ]


def test_detects_out_of_domain_words_whose_ngrams_all_occur_in_clean_text(spark):
    # "réeuxpa" is a synthetic placeholder for a toxic word.
    clean_texts = [f"{prose(seed, 150)} réeuxon leuxpa la" for seed in range(200)]
    toxic_texts = [
        f"{prose(seed, 150)} réeuxpa la réeuxpa la" for seed in range(200, 240)
    ]
    variant_text = f"{prose(300, 60)} «Réeuxpa», la RÉEUXPA!"
    single_hit_text = f"{prose(301, 60)} réeuxpa la"
    low_density_text = f"{prose(302, 600)} réeuxpa la réeuxpa la"
    docs_df = documents(
        spark,
        enumerate(
            [
                *clean_texts,
                *toxic_texts,
                variant_text,
                single_hit_text,
                low_density_text,
            ]
        ),
    )
    labels_df = spark.range(240).selectExpr("id AS doc_id", "id < 200 AS trusted")
    scored_df = evaluate_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert collect_sorted_rows(scored_df.filter("kept"), "doc_id") == [
        (n,) for n in (*range(200), 241, 242)
    ]
    unlabelled_metrics = collect_sorted_rows(
        scored_df.filter("doc_id >= 240"),
        "doc_id",
        "n_foreign_words",
        "foreign_log_ratio",
    )
    assert unlabelled_metrics == [(240, 2, 0), (241, 1, 0), (242, 2, 0)]


def test_detects_rare_toxic_variants_of_a_benign_stem(spark):
    # The suffixed forms of "bomente" are synthetic placeholders for toxic words.
    clean_texts = [
        f"{prose(seed, 150)} bomente mente{seed % 50} la" for seed in range(200)
    ]
    toxic_texts = [
        f"{prose(200 + n, 100)} bomente{n} la bomente{n} la" for n in range(50)
    ]
    docs_df = documents(spark, enumerate([*clean_texts, *toxic_texts]))
    labels_df = spark.range(240).selectExpr("id AS doc_id", "id < 200 AS trusted")
    filtered_df = drop_low_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(200)]


def test_falls_back_to_rules_without_trusted_documents(spark):
    docs_df = documents(spark, [(1, prose(1, 50)), (2, "short")])
    empty_df = documents(spark, [])
    filtered_df = drop_low_quality(docs_df, fit_quality_model(docs_df, ids(spark, 0)))
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]
    assert (
        evaluate_quality(empty_df, fit_quality_model(empty_df, ids(spark, 5))).count()
        == 0
    )


def test_held_out_accuracy(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    docs_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, load_trust_labels(spark, sf_dir).filter("doc_id % 2 = 0")
    )
    held_out_df = evaluate_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = held_out_df.filter("NOT base_failed").selectExpr(
        "quality", "toxic", "int(kept) AS kept"
    )
    keep_rates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            predictions_df.groupBy("quality", "toxic").avg("kept")
        )
    }
    assert (
        keep_rates[1, 0] > 0.99 and keep_rates[0, 0] < 0.05 and keep_rates[1, 1] < 0.1
    )
    toxic_df = held_out_df.filter("toxic = 1").selectExpr("lang", "int(kept) AS kept")
    keep_rates_by_language = dict(
        collect_sorted_rows(toxic_df.groupBy("lang").avg("kept"))
    )
    assert max(keep_rates_by_language.values()) < 0.3, keep_rates_by_language
    abusive_df = held_out_df.filter("text RLIKE 'idiot|moron|stupid'")
    assert abusive_df.filter("kept").count() < 0.05 * abusive_df.count()


def test_query_matches_reference_on_sample_data(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    result_df = quality_verdicts(spark, f"{data_root}/sf0.001")
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
