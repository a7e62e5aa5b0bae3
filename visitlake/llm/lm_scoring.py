"""Train a GRU language model on a full corpus and use it to score documents.

A text is tokenized into words (ASCII-lowercased) followed by one end token. The network predicts
symbols. The most frequent words each have a dedicated symbol; the rest are hashed by suffix into
shared symbols, and split their symbol's probability in proportion to count + 1. The vocabulary is
never pruned and remains a distributed table.

Training makes one pass over all texts, split into phases. In each phase, every task runs truncated
backpropagation from the same weights, and the results are averaged (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from visitlake.llm import batches, gru
from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize

# Large enough to score many documents in one batch.
_SLICE_BYTES = 4 << 20
# Longer words are always looked up with a join, which bounds the size of the lexicon sent to tasks.
_MAX_LEXICON_WORD_LENGTH = 64
_SCORE_SCHEMA = "n_tokens long, n_common long, log_counts double, log_weights double, rare array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Language model training settings.

    Each step trains on `lanes` sequences of `window` tokens, with backpropagation truncated to that
    window. Counts for the `common_words` most frequent words are sent to every task and the rest
    are looked up with a join, so that setting affects performance but not results.
    """

    shape: gru.NetworkShape = gru.NetworkShape()
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.04
    phases: int = 2
    common_words: int = 1 << 17
    seed: int = 0


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent words and their counts, in descending order of frequency.

    Half of the `symbols` are dedicated to END and the top words, one each. The rest are shared.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        ranks = (
            pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy() + 1
        )
        data, offsets = batches.utf8_bytes(words)
        padded = np.append(np.zeros(2, np.uint8), data)
        ends = offsets[1:]
        suffixes = padded[ends + 1] + 256 * (np.diff(offsets) > 1) * padded[
            ends
        ].astype(np.int64)
        n_dedicated = self.symbols // 2
        shared = n_dedicated + (
            batches.mix64(suffixes) % (self.symbols - n_dedicated)
        ).astype(np.int64)
        symbols = np.where((ranks > 0) & (ranks < n_dedicated), ranks, shared)
        return symbols.astype(np.int16), np.append(0, self.counts)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its (word, count) `vocabulary` and corpus totals.

    `masses` holds, for each symbol, the sum of count + 1 over its words. Each shared symbol gets
    an extra pseudocount for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    masses: np.ndarray
    weights: np.ndarray
    shape: gru.NetworkShape


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` column. Nulls are treated as empty and duplicate rows all count.

    Empty input produces a model with no known tokens. Counts are exact; the network weights also
    depend on how the input is partitioned.
    """
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = vocabulary.agg(zeroifnull(F.sum("count")), count("*")).first()
    n_texts = texts.count()
    lexicon = _build_lexicon(vocabulary, config)
    masses = _compute_symbol_masses(vocabulary, lexicon, n_texts)

    weights = gru.initialize_weights(masses, config.shape, config.seed)
    assigned_phase = pmod(xxhash64("text"), lit(config.phases))
    for phase in range(config.phases):
        learning_rate = config.learning_rate / (phase + 1)
        weights = _train_phase(
            texts.filter(assigned_phase == phase),
            lexicon,
            weights,
            config,
            learning_rate,
        )
    return LanguageModel(
        vocabulary=vocabulary,
        texts=n_texts,
        tokens=n_words + n_texts,
        distinct_tokens=n_distinct + (n_texts > 0),
        lexicon=lexicon,
        masses=masses,
        weights=weights,
        shape=config.shape,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability, carrying the hidden state across the full text.

    Expects doc_id and text. Returns one row per input row with doc_id, n_tokens, n_known (tokens
    seen in training), base_score (a unigram baseline with add-one smoothing) and the model's score.

    A null or blank text consists of only the end token. Rows are scored independently, regardless
    of doc_id. Other columns are ignored, and empty input produces empty output.
    """
    lexicon = model.lexicon
    masses = model.masses
    weights = model.weights
    shape = model.shape

    def score_batch(texts: pa.Array) -> pa.Array:
        network = gru.Network(weights, shape)
        parts = batches.iter_batch_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_score_texts(texts[part], network, lexicon, masses) for part in parts]
        )

    scored = documents.select(
        "doc_id", arrow_udf(score_batch, _SCORE_SCHEMA)("text").alias("of")
    )
    row_id = monotonically_increasing_id().alias("row")
    scored = materialize(scored.select("doc_id", "of.*", row_id))
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_word_stats = (
        skew_aware_join(rare_words, model.vocabulary, "word", "inner", spread_by="row")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = (
        col("log_counts") + zeroifnull("log_rare") + math.log10(model.texts + 1)
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_weights")).alias("score"),
    )


def _tokenize_batches(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[batches.TokenizedTexts]:
    for batch in rows:
        for part in batches.iter_batch_slices(batch["text"], _SLICE_BYTES):
            yield batches.split_words(batch["text"][part], lower=True)


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words, _ in _tokenize_batches(rows):
        counts = np.bincount(ids, minlength=len(words))
        yield pa.record_batch({"word": words, "count": counts}).filter(counts > 0)


def _build_lexicon(vocabulary: DataFrame, config: TrainingConfig) -> _Lexicon:
    """Collect the most frequent words, filtering by a minimum count first to keep the sort small."""
    max_words = max(config.common_words, config.shape.symbols)
    vocabulary = vocabulary.filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    min_count, cumulative_words = 1, 0
    # Safe to collect: counts that sum to N have fewer than sqrt(2N) + 1 distinct values.
    for min_count, n_words in sorted(
        vocabulary.groupBy("count").agg(count("*")).collect()
    )[::-1]:
        if (cumulative_words := cumulative_words + n_words) >= max_words:
            break
    frequent = vocabulary.filter(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    top_words = frequent.limit(max_words).toArrow()
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    return _Lexicon(words, counts, config.shape.symbols)


def _compute_symbol_masses(
    vocabulary: DataFrame, lexicon: _Lexicon, n_texts: int
) -> np.ndarray:
    def sum_partition_masses(rows: Iterator[pa.RecordBatch]) -> np.ndarray:
        masses = np.zeros(lexicon.symbols)
        for batch in rows:
            np.add.at(
                masses,
                lexicon.look_up(batch["word"])[0],
                batch["count"].to_numpy() + 1.0,
            )
        return masses

    masses = batches.sum_partition_vectors(
        vocabulary, sum_partition_masses, lexicon.symbols
    )
    masses[gru.END] = n_texts + 1
    masses[lexicon.symbols // 2 :] += 1
    # A small vocabulary leaves some symbols unused. Give them a near-zero initial probability.
    return np.maximum(masses, 1e-6)


def _train_phase(
    texts: DataFrame,
    lexicon: _Lexicon,
    weights: np.ndarray,
    config: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(rows: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = gru.Network(weights, config.shape)
        streams = (
            _encode_symbol_stream(part, lexicon.look_up(part.vocabulary)[0])
            for part in _tokenize_batches(rows)
        )
        n_tokens = network.train(streams, config.lanes, config.window, learning_rate)
        return np.append(network.weights.astype(np.float64), 1) * n_tokens

    total = batches.sum_partition_vectors(texts, train_partition, len(weights) + 1)
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else weights


def _encode_symbol_stream(
    words: batches.TokenizedTexts, symbols: np.ndarray
) -> np.ndarray:
    return np.insert(symbols[words.ids], words.offsets[1:], gru.END)


def _score_texts(
    texts: pa.Array, network: gru.Network, lexicon: _Lexicon, masses: np.ndarray
) -> pa.StructArray:
    """Compute partial scores that exclude the counts of `rare` words (those not in the lexicon).

    A token's probability is (count + 1) * weight, where weight = symbol probability / symbol mass.
    """
    words = batches.split_words(texts, lower=True)
    symbols, counts = lexicon.look_up(words.vocabulary)
    stream = _encode_symbol_stream(words, symbols)
    offsets = words.offsets + np.arange(len(words.offsets))
    log_weights = network.log_likelihoods(stream, offsets) - np.log(masses)[stream]
    rare_idx = np.flatnonzero((counts == 0)[words.ids])
    rare_offsets = rare_idx.searchsorted(words.offsets)
    fields = {
        "n_tokens": np.diff(offsets),
        "n_common": np.diff(words.offsets - rare_offsets),
        "log_counts": batches.totals(np.log10(counts + 1)[words.ids], words.offsets),
        "log_weights": batches.totals(log_weights, offsets) / math.log(10),
        "rare": batches.to_list_array(
            rare_offsets[:-1], words.vocabulary.take(words.ids[rare_idx])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
