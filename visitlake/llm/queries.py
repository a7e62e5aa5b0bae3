"""Queries that apply each text operator to a whole table, as functions of (spark, data_dir).

`data_dir` contains `<name>.parquet` for documents (doc_id, text, source), labels (doc_id, quality,
toxic), benchmark (item_id, text), pages (page_id, url, html) and conversations (conv_id, turn,
role, text). The queries report counts and digests; call the operators to get the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from visitlake.llm import (
    capture_index,
    chat,
    decontamination,
    lm_scoring,
    mixing,
    near_duplicates,
    quality,
    repeats,
    secret_scan,
    warc,
)
from visitlake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from visitlake.scratch import new_scratch_path

SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

FOLDS, HELD_OUT_FOLD = 7, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trust_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, marking high-quality, non-toxic documents as trusted."""
    is_trusted = (col("quality") == 1) & (col("toxic") == 0)
    return read_table(spark, data_dir, "labels").select(
        "doc_id", is_trusted.alias("trusted")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and report per-document statistics."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by shingle Jaccard similarity >= 75%."""
    groups = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the spam patterns."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "fallback")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, with source weights of 1, 2 and 3 assigned round-robin."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(documents, mixing.assign_round_robin_weights(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a recurrent language model trained on six of the seven folds."""
    documents = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = lm_scoring.train_language_model(documents.filter(~is_held_out))
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, without exposing their values."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.build_self_labelled_samples(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    pattern_kinds = [
        kind for kind in secret_scan.SECRET_KINDS if kind != secret_scan.MODEL_KIND
    ]
    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the rules and resemble trusted text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(documents, load_trust_labels(spark, data_dir))
    evaluated = quality.evaluate_quality(documents, model)
    score_columns = "log_ratio", "foreign_log_ratio", "n_foreign_words"
    return evaluated.select(
        *evaluated.drop("text", *score_columns).columns, *score_columns
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with revisit records for duplicate payloads, then read and index them."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_path(spark, "archives"))
    return capture_index.index_captures(archives).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark items."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )
