"""Test the GRU against finite differences and a reference forward pass, and check held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    sample_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm import gru
from visitlake.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from visitlake.llm.queries import language_model_scores

WIDTH = 4
MODEL_SHAPE = gru.NetworkShape(WIDTH, classes=9, members=11)


@pytest.fixture
def network():
    num_weights = len(
        gru.initialize_weights(np.ones(MODEL_SHAPE.symbols), MODEL_SHAPE, 0)
    )
    return gru.Network(
        np.random.default_rng(1).normal(0, 0.7, num_weights), MODEL_SHAPE
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 4, (6, 3))
    targets = rng.integers(0, 70, (6, 3))
    targets[-1, 0], state = -1, rng.normal(size=(WIDTH, 3))
    gradient = network.backpropagate(inputs, targets, state)[1]

    def compute_perturbed_loss(index, delta):
        perturbed_network = gru.Network(network.weights, MODEL_SHAPE)
        perturbed_network.weights[index] += delta
        return perturbed_network.backpropagate(inputs, targets, state)[0]

    for index in [*np.flatnonzero(gradient), *rng.integers(0, len(gradient), 100)]:
        numerical_gradient = (
            compute_perturbed_loss(index, 1e-6) - compute_perturbed_loss(index, -1e-6)
        ) / 2e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def reference_log_likelihoods(layers, sequence):
    state, prev_symbol = np.zeros(WIDTH), gru.END
    for symbol in sequence:
        input_proj = (
            layers.from_input @ layers.embedding[:, prev_symbol]
            + layers.gate_bias[:, 0]
        )
        hidden_proj = layers.from_state @ state
        update_gate, reset_gate, _ = np.split(
            1 / (1 + np.exp(-input_proj - hidden_proj)), 3
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[-WIDTH:] + reset_gate * hidden_proj[-WIDTH:]
        )
        class_id, member_id = divmod(symbol, MODEL_SHAPE.members)
        class_scores = np.exp(layers.to_class @ state + layers.class_bias[:, 0])
        member_scores = np.exp(
            layers.to_member[class_id] @ state + layers.member_bias[class_id, :, 0]
        )
        yield math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        prev_symbol = symbol


def test_hidden_state_persists_across_windows_and_resets_between_documents(network):
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(1, MODEL_SHAPE.symbols, n), gru.END]
        for n in (3000, 0, 9, 2500, 700, 1)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        score
        for sequence in sequences
        for score in reference_log_likelihoods(network.layers, sequence)
    ]
    assert network.log_likelihoods(np.concatenate(sequences), offsets) == pytest.approx(
        expected
    )


def check_counts(scored_df, train_rows, rows):
    def tokenize_with_eos(text):
        return [*tokenize(ascii_lower(text)), None]

    train_counts = Counter(
        token for _, text in train_rows for token in tokenize_with_eos(text)
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [train_counts[token] for token in tokenize_with_eos(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    result = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert [row[:4] for row in result] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[4] < 0 for row in result)
    return [row[4] for row in result]


def test_scores_edge_case_rows_and_words_outside_common_vocabulary(spark):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, prose(1, 30_000)),
        *[(8, "Twice twice")] * 2,
    ]
    rows = [*train_rows, (None, prose(2, 500)), (None, "never seen")]

    def train_and_score(common_words):
        config = TrainingConfig(common_words=common_words)
        model = train_language_model(documents(spark, train_rows), config)
        docs_df = with_conflicting_columns(documents(spark, rows), "row", "score", "of")
        return check_counts(score_documents(docs_df, model), train_rows, rows)

    assert train_and_score(800) == pytest.approx(train_and_score(100_000), rel=1e-4)


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(documents(spark, []))
    rows = list(enumerate(EDGE_CASE_TEXTS))
    check_counts(score_documents(documents(spark, rows), model), [], rows)
    assert score_documents(documents(spark, []), model).count() == 0


def test_model_learns_long_range_dependencies(spark):
    def generate_text(seed, closing_matches):
        rng = random.Random(seed)
        tag_ids = [rng.randrange(2) for _ in range(20)]
        return " ".join(
            f"open{k} so to say close{k if closing_matches else 1 - k}" for k in tag_ids
        )

    train_df = documents(
        spark, [(n, generate_text(n, True)) for n in range(1500)], partitions=2
    )
    model = train_language_model(train_df, TrainingConfig(lanes=8))
    held_out_df = documents(
        spark, [(1, generate_text(-1, True)), (2, generate_text(-1, False))]
    )
    (_, base_score, matched_score), (_, _, mismatched_score) = collect_sorted_rows(
        score_documents(held_out_df, model), "doc_id", "base_score", "score"
    )
    assert base_score / 5 < matched_score < 20 * math.log10(0.5)
    assert mismatched_score < matched_score - 20


def test_query_matches_reference_and_beats_baseline_on_sample_data(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_df = language_model_scores(spark, f"{data_root}/sf0.001")
    check_counts(scored_df, train_rows, rows)
    num_train_tokens = sum(len(tokenize(text)) + 1 for _, text in train_rows)
    assert collect_sorted_rows(
        scored_df.filter("NOT held_out"), "doc_id", "train_tokens"
    ) == sorted((doc_id, num_train_tokens) for doc_id, _ in train_rows)
    base_score, score = (
        scored_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > base_score
