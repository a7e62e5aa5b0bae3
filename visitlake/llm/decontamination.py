"""Detect benchmark contamination in a training corpus using a positional inverted index.

Each benchmark item is split into sliding windows of words (n-grams). A window can only match where
its two rarest terms occur at the expected distance, so only their posting lists are shifted and
intersected. The few remaining candidates are verified word by word. Posting lists of frequent words
are never shuffled for a window that contains rarer ones.

Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from visitlake.llm.columns import ascii_lower, slice_with_null_padding, let
from visitlake.operators.skew import join_on, skew_aware_join, apply_bloom_filter
from visitlake.scratch import materialize, new_scratch_path

# Excludes ASCII controls, spaces and punctuation, written in the form that Java matches fastest.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class PositionalIndex:
    """The (doc_id, text) rows of a corpus, and their stored (term, doc_id, position) postings.

    A term is the 64-bit hash of a word. A document without words has one posting, with a null term
    and position.
    """

    texts: DataFrame
    postings: DataFrame


def build_index(documents: DataFrame, path: str | None = None) -> PositionalIndex:
    """Write a posting for every word of every document to a new `path` or to scratch space.

    Each task indexes its own partition into files sorted by term. This avoids a shuffle and
    distributes even the most frequent word's posting list evenly across files.

    Null text has no words. Rows with the same id, including null, are treated as versions of one
    document, with the length of the longest and the union of their matches. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "postings")
    texts = documents.select("doc_id", "text")
    words = texts.select(
        "doc_id", posexplode_outer(_tokenize("text")).alias("position", "word")
    )
    term = when(col("word").isNotNull(), xxhash64(ascii_lower(col("word"))))
    postings = words.select(
        term.alias("term"), "doc_id", "position"
    ).sortWithinPartitions("term")
    postings.write.parquet(path, compression="zstd")
    return PositionalIndex(texts, spark.read.schema(postings.schema).parquet(path))


def find_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 13, slop: int = 2
) -> DataFrame:
    """Find exact and near matches in the corpus for windows of the (item_id, text) `benchmark`.

    An item with fewer than `window_words` words forms one window; an item with no words or null
    text has none. Returns doc_id, item_id, the start and length in words, and `distance`, the
    maximum displacement of any word from its expected position. Distance is 0 for an exact match
    and at most `slop`, which allows for an inserted word or two transposed words.

    Duplicate items are counted once. An empty corpus or benchmark returns no rows.
    """
    item_windows = materialize(_windows(benchmark, window_words))
    unique_windows = materialize(
        item_windows.dropDuplicates(["window"]).drop("item_id")
    )
    candidates = materialize(
        _intersect_rarest_postings(index.postings, unique_windows, slop)
    )

    candidate_texts = apply_bloom_filter(index.texts, candidates.select("doc_id"))
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("window", "start")).alias("at")
    )

    def extract_contexts(words: Column) -> Column:
        def add_context(candidate: Column) -> Column:
            context = slice_with_null_padding(
                words,
                candidate["start"] - slop,
                candidate["start"] + window_words + slop,
            )
            return candidate.withField("nearby", transform(context, ascii_lower))

        return transform("at", add_context)

    excerpts = join_on(
        candidate_texts, candidates_by_doc, ["doc_id"], "inner", nulls_match=True
    ).select("doc_id", inline(let(_tokenize("text"), extract_contexts)))
    distance = _max_word_shift(col("words"), col("nearby"), slop).alias("distance")
    return (
        skew_aware_join(
            materialize(excerpts), item_windows, "window", "inner", spread_by="doc_id"
        )
        .select("doc_id", "item_id", "start", size("words").alias("length"), distance)
        .filter(col("distance") <= slop)
        .distinct()
    )


def summarize_contamination(
    index: PositionalIndex, matches: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Aggregate the output of `find_matches` for every document in the index.

    Returns doc_id; n_words; n_hit, the number of words covered by exact matches; the sorted ids of
    `items` with exact matches and `near_items` with only near matches; and contaminated, which is
    true if n_hit is positive and at least `min_percent` percent of n_words. Matches with a null
    item id count toward n_hit but are not listed.
    """
    doc_lengths = index.postings.groupBy("doc_id").agg(
        zeroifnull(F.max("position") + 1).cast("long").alias("n_words")
    )
    is_exact = col("distance") == 0
    matched_positions = sequence(col("start"), col("start") + col("length") - 1)
    match_stats = matches.groupBy("doc_id").agg(
        size(
            array_distinct(flatten(collect_set(when(is_exact, matched_positions))))
        ).alias("n_hit"),
        collect_set(when(is_exact, col("item_id"))).alias("items"),
        collect_set("item_id").alias("any_items"),
    )
    n_hit = zeroifnull("n_hit").cast("long")
    near_items = array_except("any_items", "items")
    return join_on(doc_lengths, match_stats, ["doc_id"], nulls_match=True).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
        sort_array(coalesce(near_items, array())).alias("near_items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    index = build_index(documents)
    report = summarize_contamination(index, find_matches(index, benchmark, slop=0))
    contaminated_ids = materialize(
        report.filter("contaminated").select(col("doc_id").alias("id"))
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["id"]),
        "left_anti",
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_WORD_PATTERN), 0)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (item_id, words) n-grams, with a hash of the words as the `window` key."""

    def build_ngrams(words: Column) -> Column:
        length = least(size(words), lit(window_words))
        starts = when(size(words) > 0, sequence(lit(0), size(words) - length))
        return transform(
            starts, lambda start: slice_with_null_padding(words, start, start + length)
        )

    windows = explode(
        let(transform(_tokenize("text"), ascii_lower), build_ngrams)
    ).alias("words")
    digest = unhex(md5(array_join("words", " ")))
    return benchmark.select("item_id", windows).distinct().withColumn("window", digest)


def _intersect_rarest_postings(
    postings: DataFrame, windows: DataFrame, slop: int
) -> DataFrame:
    """Find (window, doc_id, start) candidates by intersecting the two rarest terms' posting lists.

    A window's rarest term determines the start; the second may be displaced by up to `slop`.
    """
    terms = windows.select("window", posexplode("words").alias("offset", "word"))
    terms = terms.select("window", "offset", xxhash64("word").alias("term"))
    term_counts = materialize(
        apply_bloom_filter(postings, terms.select("term")).groupBy("term").count()
    )

    frequency_key = struct(zeroifnull("count").alias("count"), "term", "offset")
    ranked_terms = (
        skew_aware_join(terms, term_counts, "term", spread_by="window")
        .groupBy("window")
        .agg(sort_array(collect_list(frequency_key)).alias("terms"))
    )
    # A single-word window uses the same term for both probes.
    rarest = col("terms")[0]
    second_rarest = coalesce(get("terms", 1), col("terms")[0])
    probes = materialize(
        ranked_terms.filter(rarest["count"] > 0)
        .select(
            "window", posexplode(array(rarest, second_rarest)).alias("rank", "probe")
        )
        .select("window", "rank", "probe.term", "probe.offset")
    )
    probe_postings = materialize(apply_bloom_filter(postings, probes.select("term")))

    def find_candidate_starts(rank: int) -> DataFrame:
        rank_probes = probes.filter(col("rank") == rank)
        hits = skew_aware_join(
            probe_postings, rank_probes, "term", "inner", spread_by="doc_id"
        )
        return hits.select(
            "window", "doc_id", (col("position") - col("offset")).alias("start")
        )

    allowed_starts = explode(sequence(col("start") - slop, col("start") + slop))
    candidates = join_on(
        find_candidate_starts(0).withColumn("other", allowed_starts),
        find_candidate_starts(1).withColumnRenamed("start", "other"),
        ["window", "doc_id", "other"],
        "left_semi",
        nulls_match=True,
    )
    return candidates.drop("other").distinct()


def _max_word_shift(words: Column, context: Column, slop: int) -> Column:
    """Return the maximum displacement of `words` in `context`, which starts `slop` words earlier."""

    def find_min_shift(word: Column, offset: Column) -> Column:
        shifts = sorted(range(-slop, slop + 1), key=abs)
        distances = (
            when(context[offset + slop + shift] == word, abs(shift)) for shift in shifts
        )
        return coalesce(*distances, lit(slop + 1))

    return array_max(transform(words, find_min_shift))
