"""Compare pattern spans with Python's `re` and evaluate the Markov model on held-out strings.

All keys and passwords in this module are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import size

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_udf,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from visitlake.llm.queries import read_table, secret_spans
from visitlake.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    build_self_labelled_samples,
    train_randomness_model,
)

FAKE_HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_RANDOM_TOKEN = "q7ZxK2vP9wLm4TgY8bRc3JfN"

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
PATTERNS = [
    (
        "assign",
        rf"""(?ai){SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_root):
    sample_df = read_table(spark, f"{data_root}/sf0.001", "documents")
    return train_randomness_model(build_self_labelled_samples(sample_df))


def collect_secret_spans(spark, model, texts):
    df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "secrets", "_once"
    )
    result_df = find_secrets(df, model)
    assert result_df.columns == df.columns and not uses_python_udf(result_df)
    return [spans for _, spans in collect_sorted_rows(result_df, "doc_id", "secrets")]


def test_pattern_spans_match_python_regex(spark, model):
    fragments = [
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:31],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:15],
        "Token",
        "API_key",
        "paſſword",
        "abcdefg",
        "😀é",
    ]
    fragments += ["=", ":", " ", '"', "'", "\n", "secret=", "passwd : '", "toKen="]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET,
        "token:token:abcdefghi",
        "f" * 300_000,
    ]
    texts += [f"😀 token={FAKE_HEX_SECRET} " * count for count in (255, 256, 257, 3000)]
    for text, spans in zip(
        texts, collect_secret_spans(spark, model, texts), strict=True
    ):
        assert [
            span for span in spans if span.kind != "random"
        ] == reference_secret_spans(text)


def test_model_adds_only_spans_not_matched_by_patterns(spark, model):
    assert collect_secret_spans(
        spark,
        model,
        [f'é token = "{FAKE_HEX_SECRET}" {FAKE_RANDOM_TOKEN} internationalization'],
    ) == [[("assign", 2, 51), ("hex", 11, 51), ("random", 53, 77)]]


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(300)
    ]
    english_words = "get user account balance default config value max retry count buffer window".split()
    phrases = [" ".join(rng.sample(english_words, 4)) for _ in range(100)]
    phrases += [prose(seed, 5) for seed in range(100)]
    identifiers = [
        phrase.replace(" ", separator)
        for phrase in phrases
        for separator in ("", "_", "-", "/")
    ]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases]
    identifiers += [phrase.upper().replace(" ", "_") for phrase in phrases]
    predictions = [
        bool(spans) for spans in collect_secret_spans(spark, model, keys + identifiers)
    ]
    assert sum(predictions[: len(keys)]) >= 0.95 * len(keys)
    assert sum(predictions[len(keys) :]) <= 0.01 * len(identifiers)


def test_model_predictions_follow_training_labels(spark):
    labelled_rows = [("xy" * 500, True), ("ab" * 500, False), ("ab" * 900, None)]
    labelled_rows += [(None, True), ("", True)]
    model = train_randomness_model(
        spark.createDataFrame(labelled_rows, "text string, random boolean")
    )
    assert collect_secret_spans(spark, model, ["xy" * 10, "ab" * 10]) == [
        [("random", 0, 20)],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f"😀 token='{FAKE_HEX_SECRET}.tail' and {FAKE_RANDOM_TOKEN}!": "😀 token='[SECRET]' and [SECRET]!",
        f"{FAKE_HEX_SECRET} {FAKE_ACCESS_KEY}": "[SECRET] [SECRET]",
        f"é {FAKE_HEX_SECRET}" * 600: "é [SECRET]" * 600,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    df = with_conflicting_columns(
        documents(spark, enumerate(cases)), "secrets", "_once"
    )
    redacted_df = redact_secrets(df, model)
    assert redacted_df.columns == df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )
    assert find_secrets(redacted_df, model).filter(size("secrets") > 0).isEmpty()


def test_empty_training_corpus_yields_only_pattern_matches(spark):
    model = train_randomness_model(build_self_labelled_samples(documents(spark, [])))
    assert collect_secret_spans(spark, model, [FAKE_RANDOM_TOKEN, FAKE_HEX_SECRET]) == [
        [],
        [("hex", 0, 40)],
    ]
    assert collect_secret_spans(spark, model, []) == []


def test_query_matches_reference_on_sample_data(spark, data_root):
    actual = collect_sorted_rows(secret_spans(spark, f"{data_root}/sf0.001"))
    rows = sorted(sample_rows(data_root, "documents", "doc_id", "text"))
    for (doc_id, text), (*summary, spans) in zip(rows, actual, strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in PATTERNS
        ]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(spans.split(","))
