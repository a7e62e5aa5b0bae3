"""Filter documents with heuristic rules and a score of their similarity to trusted text.

Byte 4-grams are hashed into buckets and counted over the trusted documents and over the whole raw
corpus. A document's score is the mean log-likelihood ratio of its n-grams between these two
multinomials (based on Xie et al., Data Selection via Importance Resampling, 2023). Byte n-grams need
no tokenizer, work in any script, and capture stray markup and all-caps text as well as unwanted words.

An unwanted word may consist entirely of 4-grams that also occur in clean text, so whole words are
hashed and counted too, to find those that occur in untrusted documents but almost never in trusted
ones. Word stems (the first 4 to 8 bytes) are also counted, to pool forms that are individually rare.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bool_and, broadcast, xxhash64

from visitlake.llm import batches

_NGRAM_BYTES = 4
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 1 << 18
_LABELS = (True, False, None)
_FOREIGN_THRESHOLD = -2.0

_WORD_BUCKETS = 1 << 22
_WORD_LABELS = (True, False)
_STEM_BYTES = range(4, 9)
_MIN_DISTRUSTED_TEXTS = 4
_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’…–—"

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_foreign_words",
)
_SCORE_COLUMNS = ("log_ratio", "foreign_log_ratio")


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log(P in trusted text / P in the raw corpus) and `foreign` flags.

    An n-gram bucket is foreign if it occurs in labelled documents but almost never in trusted ones.
    `foreign_words` holds the equivalent flags for word buckets.
    """

    log_ratios: np.ndarray
    foreign: np.ndarray
    foreign_words: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Log ratios are in nats per n-gram, near 0 for typical text.

    The overall score also varies with language, topic and duplicate count, so its threshold is
    lenient and a few slurs barely affect it. The contribution of two or more consecutive foreign
    n-grams is 0 for almost all clean text, so it has a separate, strict threshold. Clean text has
    occasional foreign words, so one is always allowed; beyond that, a percentage limit applies.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.5
    min_foreign_log_ratio: float = -0.005
    max_foreign_percent: float = 1.0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 250_000,
    prior: float = 2.0,
) -> QualityModel:
    """Fit the model in one pass, counting n-grams in all texts and by (doc_id, trusted) label.

    The `max_labels` labels with the lowest doc_id hashes are broadcast to avoid shuffling the texts;
    raw counts always cover every document. Counts are scaled to the trusted total and smoothed with
    a pseudocount of `prior` per bucket. N-grams that are rare everywhere thus carry little weight,
    and all log ratios are 0 if there is no trusted text. Words are counted once per labelled text,
    and must occur in several untrusted texts to be flagged as foreign.

    Labels containing a null are ignored, and conflicting labels resolve to untrusted. Null text is
    treated as empty, and duplicate documents are counted each time.
    """
    valid_labels = labels.select("doc_id", "trusted").dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        bool_and("trusted").alias("trusted")
    )
    label_sample = broadcast(
        resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(label_sample, "doc_id", "left")
        .drop("doc_id")
    )
    ngram_slots = len(_LABELS) * _BUCKETS
    word_slots = len(_WORD_LABELS) * _WORD_BUCKETS
    counts = batches.sum_partition_vectors(
        texts, _count_features, ngram_slots + word_slots
    )
    trusted, untrusted, unlabelled = counts[:ngram_slots].reshape(
        len(_LABELS), _BUCKETS
    )
    trusted_words, untrusted_words = counts[ngram_slots:].reshape(
        len(_WORD_LABELS), _WORD_BUCKETS
    )

    def compute_log_ratios(observed: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        expected = baseline * observed.sum() / max(baseline.sum(), 1)
        return np.log((observed + prior) / (expected + prior))

    has_min_support = untrusted_words >= _MIN_DISTRUSTED_TEXTS
    return QualityModel(
        log_ratios=compute_log_ratios(trusted, trusted + untrusted + unlabelled),
        foreign=compute_log_ratios(trusted, trusted + untrusted) < _FOREIGN_THRESHOLD,
        foreign_words=has_min_support
        & (compute_log_ratios(trusted_words, untrusted_words) < _FOREIGN_THRESHOLD),
    )


def evaluate_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for the `text` column, in one shuffle-free pass.

    Adds n_words; word_chars (code points in words); n_symbols; n_dup_lines (non-blank lines that
    duplicate an earlier line); n_repeat_words (words in a 5-gram that occurs more than once in the
    text); n_foreign_words; log_ratio; foreign_log_ratio; base_failed (the text is too short or
    repetitive); and kept (the text passes the base rules, both score thresholds and the foreign
    word limit).

    Null or empty text gets 0 for every metric and fails. Each row is evaluated independently, on
    its full text. Existing columns with the same names as the output columns are overwritten.
    """
    return documents.withColumns(_build_quality_columns(model, thresholds))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with the input columns unchanged."""
    return documents.filter(_build_quality_columns(model, thresholds)["kept"])


def _build_quality_columns(
    model: QualityModel, thresholds: QualityThresholds
) -> dict[str, Column]:
    bucket_log_ratios = np.append(model.log_ratios, 0).astype(np.float32)
    lookup_tables = (
        bucket_log_ratios,
        np.append(model.foreign, False),
        model.foreign_words,
    )

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunks = batches.iter_batch_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_metrics(texts[chunk], *lookup_tables) for chunk in chunks]
        )

    schema = ", ".join(
        [
            *map("{} long".format, _COUNT_COLUMNS),
            *map("{} double".format, _SCORE_COLUMNS),
        ]
    )
    metrics = arrow_udf(compute_batch_metrics, schema)("text")
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    passes_score = metrics["log_ratio"] >= thresholds.min_log_ratio
    passes_foreign_score = (
        metrics["foreign_log_ratio"] >= thresholds.min_foreign_log_ratio
    )
    n_foreign = metrics["n_foreign_words"]
    exceeds_foreign_limit = (n_foreign > 1) & (
        100 * n_foreign > thresholds.max_foreign_percent * n_words
    )
    return {
        **{name: metrics[name] for name in (*_COUNT_COLUMNS, *_SCORE_COLUMNS)},
        "base_failed": base_failed,
        "kept": ~base_failed
        & passes_score
        & passes_foreign_score
        & ~exceeds_foreign_limit,
    }


def _ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bucket of the n-gram at each byte, or `_BUCKETS` if it runs past the end of its text."""
    ngrams = batches.sliding_uint64_view(data)[:-1] & np.uint64(
        (1 << 8 * _NGRAM_BYTES) - 1
    )
    ngrams *= batches.GOLDEN_RATIO_64
    ngrams >>= np.uint64(64 - _BUCKET_BITS)
    tail_lengths = np.minimum(np.diff(offsets), _NGRAM_BYTES - 1)
    ngrams[batches.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = _BUCKETS
    return ngrams.view(np.int64)


def _word_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of buckets for each word and its stems, ignoring case and surrounding punctuation.

    Stems are strictly shorter than the word, so a harmless word does not count as trusted evidence
    for every word that starts with it.
    """
    raw_words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    casefolded = (
        raw_word.decode(errors="replace").casefold() for raw_word in raw_words
    )
    normalized = [(word.strip(_PUNCTUATION) or word).encode() for word in casefolded]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
    )
    data, offsets = batches.utf8_bytes(pa.array(normalized, pa.large_binary()))
    prefixes = batches.sliding_uint64_view(data)[offsets[:-1]]
    lengths = np.diff(offsets)
    stem_hashes = (
        np.where(
            lengths > size,
            batches.mix64(prefixes & np.uint64((1 << 8 * size) - 1)),
            word_hashes,
        )
        for size in _STEM_BYTES
    )
    return (
        np.column_stack([word_hashes, *stem_hashes]) % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)


def _distinct_word_buckets(texts: pa.Array) -> np.ndarray:
    """Return word buckets deduplicated per text, so that no single text can inflate a word's count."""
    words = batches.split_words(texts, lower=False)
    text_ids = batches.offsets_to_segment_ids(words.offsets).astype(np.int64)
    buckets = _word_buckets(words.vocabulary)[words.ids]
    keys = np.sort(text_ids[:, None] * _WORD_BUCKETS + buckets, axis=None)
    run_starts, _ = batches.find_runs(keys)
    return keys[run_starts] % _WORD_BUCKETS


def _count_features(rows: Iterator[pa.RecordBatch]) -> np.ndarray:
    ngram_counts = np.zeros((len(_LABELS), _BUCKETS + 1), np.int64)
    word_counts = {label: np.zeros(_WORD_BUCKETS, np.int64) for label in _WORD_LABELS}
    for batch in rows:
        for bucket_counts, label in zip(ngram_counts, _LABELS):
            texts = batch["text"].filter(
                pc.is_in(batch["trusted"], pa.array([label], pa.bool_()))
            )
            for chunk in batches.iter_batch_slices(texts, _SLICE_BYTES):
                np.add.at(
                    bucket_counts, _ngram_buckets(*batches.utf8_bytes(texts[chunk])), 1
                )
                if label in word_counts:
                    np.add.at(
                        word_counts[label], _distinct_word_buckets(texts[chunk]), 1
                    )
    return np.concatenate([*ngram_counts[:, :_BUCKETS], *word_counts.values()])


def _compute_metrics(
    texts: pa.Array,
    bucket_log_ratios: np.ndarray,
    foreign_ngrams: np.ndarray,
    foreign_words: np.ndarray,
) -> pa.StructArray:
    data, offsets = batches.utf8_bytes(texts)
    words = batches.split_words(texts, lower=False)
    byte_values = np.arange(256)
    is_word_char_start = ~np.isin(byte_values, list(_WHITE_SPACE)) & (
        byte_values >> 6 != 0b10
    )
    n_ngrams = np.maximum(np.diff(offsets) - _NGRAM_BYTES + 1, 1)
    buckets = _ngram_buckets(data, offsets)
    log_ratios = bucket_log_ratios.take(buckets)
    foreign_log_ratios = log_ratios * _drop_isolated_flags(foreign_ngrams.take(buckets))
    is_foreign = foreign_words.take(_word_buckets(words.vocabulary)).any(axis=1)
    fields = {
        "n_words": np.diff(words.offsets),
        "word_chars": batches.totals(is_word_char_start.take(data), offsets),
        "n_symbols": batches.totals(
            np.isin(byte_values, list(_SYMBOLS)).take(data), offsets
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text.tobytes())
            for text in np.split(data, offsets[1:-1])
        ],
        "n_repeat_words": batches.totals(_mark_repeated_runs(words), words.offsets),
        "n_foreign_words": batches.totals(is_foreign.take(words.ids), words.offsets),
        "log_ratio": batches.totals(log_ratios, offsets) / n_ngrams,
        "foreign_log_ratio": batches.totals(foreign_log_ratios, offsets) / n_ngrams,
    }
    return pa.record_batch(fields).to_struct_array()


def _drop_isolated_flags(flags: np.ndarray) -> np.ndarray:
    """Clear isolated n-gram flags: a foreign word sets several in a row, a hash collision only one."""
    padded = np.pad(flags, 1)
    return flags & (padded[:-2] | padded[2:])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _mark_repeated_runs(words: batches.TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a word n-gram that repeats within the same text.

    Hashes identify candidate duplicates. Only those are sorted and compared word by word.
    """
    text_ids = batches.offsets_to_segment_ids(words.offsets)
    hashes = batches.hash_windows(batches.mix64(words.ids), _REPEAT_WORDS)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[_REPEAT_WORDS - 1 :])
    hashes = (hashes[starts].view(np.int64) >> 32) + text_ids[starts]
    keys = np.sort(hashes << 32 | starts)
    _, counts = batches.find_runs(keys >> 32)
    candidates = keys[np.repeat(counts > 1, counts)] & 0xFFFFFFFF

    sort_keys = [
        text_ids[candidates],
        *(words.ids[candidates + shift] for shift in range(_REPEAT_WORDS)),
    ]
    order = np.lexsort(sort_keys)
    _, counts = batches.find_runs(*(column[order] for column in sort_keys))
    repeat_starts = candidates[order][np.repeat(counts > 1, counts)]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return is_repeated
