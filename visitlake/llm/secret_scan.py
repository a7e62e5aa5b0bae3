"""Detect and redact credentials in text using native Spark expressions, without a shuffle.

Three regex patterns match well-known credential formats. In addition, every long token is scored
under two character-level Markov chains, one for random strings and one for ordinary identifiers,
and is flagged if it is much more likely under the first.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    md5,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from visitlake.llm.columns import slice_with_null_padding, let, running
from visitlake.operators.frames import with_columns_evaluated_once

REDACTED = "[SECRET]"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


class _SecretPattern(NamedTuple):
    """A regex, the trailing capture group that holds the secret, and its minimum length."""

    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns for password or key assignments, cloud access key IDs, and hexadecimal keys.
_SECRET_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    "access": _SecretPattern("AKIA[A-Z0-9]{12,}"),
    "hex": _SecretPattern("[0-9a-f]{32,}"),
}
MODEL_KIND = "random"
SECRET_KINDS = (*_SECRET_PATTERNS, MODEL_KIND)


@dataclass(frozen=True)
class RandomnessModel:
    """Natural-log likelihood ratios (random vs. ordinary text) for each character bigram.

    A token is flagged if it has at least `min_length` characters and its log-likelihood ratio is
    at least `min_evidence` in total and `min_mean` per bigram.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_evidence: float = 10.0
    min_mean: float = 0.4

    def log_ratio(self, token: Column) -> Column:
        """Sum the log-likelihood ratios of a token's character bigrams."""
        # A single string, constant-folded into an array, is far cheaper than 4,356 literals.
        ratios_csv = lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        lookup = split(ratios_csv, ",").cast("array<double>")
        return aggregate(
            _encode_bigrams(token), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )

    def looks_random(self, token: Column) -> Column:
        """Return whether a token's log-likelihood ratio meets both thresholds."""
        threshold = greatest(
            lit(self.min_evidence), self.min_mean * (length(token) - 1)
        )
        return self.log_ratio(token) >= threshold


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to (text, random) rows, where `random` is the boolean label.

    Rows with a null are skipped, and duplicates are counted. If either label has no examples, the
    model flags nothing. At most 2 * 66 * 66 counts are collected to the driver.
    """
    tokens = regexp_extract_all("text", lit(f"{_TOKEN_CHARACTER}{{2,}}"), 0)
    bigrams = (
        samples.filter(col("random").isNotNull())
        .select("random", explode(tokens).alias("token"))
        .select("random", explode(_encode_bigrams(col("token"))).alias("pair"))
    )
    counts = {True: Counter(), False: Counter()}
    for label, bigram, count in bigrams.groupBy("random", "pair").count().collect():
        counts[label][
            tuple(_ALPHABET[code] for code in divmod(bigram, len(_ALPHABET)))
        ] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    return RandomnessModel(
        tuple(
            map(
                operator.sub,
                _transition_log_probs(counts[True]),
                _transition_log_probs(counts[False]),
            )
        )
    )


def build_self_labelled_samples(
    documents: DataFrame, max_documents: int = 300
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no labelled secrets.

    Phrases of up to three words or numbers are extracted from the `max_documents` texts with the
    lowest hashes. Negative samples are these phrases in common identifier and path styles.
    Positive (random) samples are their digests in common key encodings.
    """
    texts = documents.filter(col("text").isNotNull()).select("text")
    sorted_hashes = (
        texts.select(xxhash64("text").alias("hash")).distinct().orderBy("hash")
    )
    hash_cutoff = sorted_hashes.limit(max_documents).agg(F.max("hash")).first()[0]
    phrase_pattern = lit("[A-Za-z0-9]+(?:[^A-Za-z0-9]{1,2}[A-Za-z0-9]+){0,2}")
    phrases = (
        texts.filter(xxhash64("text") <= lit(hash_cutoff))
        .distinct()
        .select(explode(regexp_extract_all("text", phrase_pattern, 0)).alias("phrase"))
        .filter(
            ~col("phrase").rlike(
                "|".join(spec.pattern for spec in _SECRET_PATTERNS.values())
            )
        )
        .select(regexp_replace("phrase", "[^A-Za-z0-9]+", " ").alias("words"))
    )
    words = col("words")
    phrase_hash = pmod(xxhash64("words"), lit(10**8))
    identifier_styles = [
        *(translate(words, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(words), " ", ""),
        translate(upper(words), " ", "_"),
        concat(translate(words, " ", "-"), lit("-"), phrase_hash.cast("string")),
    ]
    digest = md5(words)
    base64 = F.base64(unhex(digest))
    key_encodings = [
        digest,
        upper(digest),
        base64,
        base64,
        translate(base64, "+/", "-_"),
    ]
    samples = (
        struct(
            array(*variants)[phrase_hash % len(variants)].alias("text"),
            lit(label).alias("random"),
        )
        for label, variants in ((False, identifier_styles), (True, key_encodings))
    )
    return phrases.select(inline(array(*samples)))


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Scan `text` and add `secrets`, an array of (kind, start, end) spans.

    Spans are sorted by start, then in SECRET_KINDS order. Offsets are zero-based code points, and
    the end is exclusive. An assignment's span starts at its key name. Spans of different kinds may
    overlap, but model spans that duplicate a pattern match are dropped.

    Null or empty text has no secrets. Each row is scanned independently and in full. An existing
    `secrets` column is replaced.
    """
    return with_columns_evaluated_once(
        documents, secrets=_detect_secret_spans(coalesce("text", lit("")), model)
    )


def redact_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each range of `text` covered by `find_secrets` spans with REDACTED.

    Assignments keep their key name. All rows and columns are preserved, and text that is null or
    has no secrets is unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        redacted_text = let(
            split(text, ""), lambda characters: _redact_spans(characters, spans)
        )
        return when(size(spans) > 0, redacted_text).otherwise(text)

    secrets = _detect_secret_spans(coalesce(text, lit("")), model, values_only=True)
    return with_columns_evaluated_once(documents, text=let(secrets, redact))


def _encode_bigrams(token: Column) -> Column:
    """Encode a token's bigrams as integers. It must be two or more characters from _ALPHABET."""
    char_codes = transform(
        split(token, ""), lambda char: position(char, lit(_ALPHABET)) - 1
    )
    positions = sequence(lit(1), length(token) - 1)
    base = len(_ALPHABET)
    return let(
        char_codes,
        lambda codes: transform(positions, lambda i: codes[i - 1] * base + codes[i]),
    )


def _transition_log_probs(counts: Counter) -> list[float]:
    """Return log P(second | first) for every character bigram.

    Interpolates equally between the bigram estimate and a character-class estimate, so words in an
    unseen language still score as ordinary letter sequences.
    """
    class_by_char = {
        char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_totals = Counter()
    class_bigram_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[class_by_char[first]] += count
        class_bigram_counts[class_by_char[first], class_by_char[second]] += count

    def transition_prob(first: str, second: str) -> float:
        from_class = class_by_char[first]
        to_class = class_by_char[second]
        class_prob = (class_bigram_counts[from_class, to_class] / len(to_class) + 1) / (
            class_totals[from_class] + len(_ALPHABET)
        )
        return (
            class_prob + (counts[first, second] + class_prob) / (char_totals[first] + 1)
        ) / 2

    return [
        math.log(transition_prob(first, second))
        for first in _ALPHABET
        for second in _ALPHABET
    ]


def _detect_secret_spans(
    text: Column, model: RandomnessModel, *, values_only: bool = False
) -> Column:
    def to_spans(matches: Column, kind: str) -> Column:
        def to_span(match: Column) -> Column:
            start = (
                match["end"] - length(match["value"]) if values_only else match["start"]
            )
            rank = lit(SECRET_KINDS.index(kind))
            return struct(
                start.alias("start"), rank.alias("rank"), match["end"].alias("end")
            )

        return transform(matches, to_span)

    def add_model_spans(spans: Column) -> Column:
        tokens = _find_pattern_matches(
            text, _SecretPattern(f"{_TOKEN_CHARACTER}{{{model.min_length},}}")
        )
        random_tokens = F.filter(
            tokens, lambda token: model.looks_random(token["value"])
        )
        return sort_array(concat(spans, to_spans(random_tokens, MODEL_KIND)))

    def deduplicate_spans(spans: Column) -> Column:
        def is_distinct(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1).withField(
                "rank", lit(SECRET_KINDS.index(MODEL_KIND))
            )
            return ~span.eqNullSafe(previous)

        return F.filter(spans, is_distinct)

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    pattern_spans = concat(
        *(
            to_spans(_find_pattern_matches(text, spec), kind)
            for kind, spec in _SECRET_PATTERNS.items()
        )
    )
    return transform(
        let(add_model_spans(pattern_spans), deduplicate_spans), resolve_kind
    )


def _find_pattern_matches(text: Column, spec: _SecretPattern) -> Column:
    """Return (start, end, value) for each leftmost match whose value meets the minimum length.

    Spark does not return match offsets, so they come from a running sum of match and gap lengths.
    """

    def add_offsets(raw_matches: Column) -> Column:
        gaps = F.slice(split(text, spec.pattern), 1, size(raw_matches))
        segment_lengths = zip_with(
            gaps, raw_matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(running(segment_lengths, operator.add), 2, size(raw_matches))
        return when(
            size(raw_matches) > 0, zip_with(raw_matches, ends, to_match_struct)
        ).otherwise(array())

    def to_match_struct(match: Column, end: Column) -> Column:
        value = regexp_extract(match, spec.pattern, spec.group) if spec.group else match
        start = end - length(match)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    matches = let(regexp_extract_all(text, lit(spec.pattern), 0), add_offsets)
    return F.filter(matches, lambda match: length(match["value"]) >= spec.min_length)


def _redact_spans(characters: Column, spans: Column) -> Column:
    """Rebuild the text with one REDACTED per merged range of spans, which must be sorted."""

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(slice_with_null_padding(characters, start, end), "")

    def rebuild_text(max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            starts_new_range = (index == 0) | (span["start"] > max_ends[index])
            return when(
                starts_new_range,
                concat(slice_text(max_ends[index], span["start"]), lit(REDACTED)),
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    return let(running(spans["end"], greatest), rebuild_text)
