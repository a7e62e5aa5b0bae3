"""Test each pipeline stage on a synthetic corpus of known cases. The embedded secret is fake."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from visitlake.scratch import materialize

FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 120) for doc_id in range(90)} | {
    None: prose("long", 20_000)
}
LOW_QUALITY_DOCS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, "spam " * 99, prose("junk", 400).replace(" ", "### ")], 100
    )
)
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: edited(CLEAN_DOCS[4], 1, 2)}
CONTAMINATED_DOCS = {300: f"{prose(300, 100)} {BENCHMARK_ITEM}"}
DOCS_WITH_SECRETS = {400: f"{prose(400, 200)} token = {FAKE_SECRET}"}


def write_tables(spark, output_dir, texts_by_id):
    rows = [
        (doc_id, text, ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in texts_by_id.items()
    ]
    conflicting_columns = "kept", "row_key", "secrets", "size", "id", "n_chars", "_once"
    with_conflicting_columns(
        documents(spark, rows + rows[:2]), *conflicting_columns
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    labels_df = spark.range(50).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    sf_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS,
    )
    stage_dfs = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sf_dir)))
    raw_df, filtered_df, deduplicated_df, decontaminated_df, redacted_df, mixed_df = (
        stage_dfs
    )

    def collect_texts(df):
        return dict(collect_sorted_rows(df, "doc_id", "text"))

    assert all(df.columns == raw_df.columns for df in stage_dfs[:-1])
    assert (
        collect_texts(filtered_df)
        == CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
    )
    assert (
        collect_texts(deduplicated_df)
        == CLEAN_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
        and deduplicated_df.count() == len(CLEAN_DOCS) + 2
    )
    assert collect_texts(decontaminated_df) == CLEAN_DOCS | DOCS_WITH_SECRETS
    assert collect_texts(redacted_df) == CLEAN_DOCS | {
        400: DOCS_WITH_SECRETS[400].replace(FAKE_SECRET, "[SECRET]")
    }
    assert redacted_df.filter("n_chars != length(text)").isEmpty()

    assert collect_texts(mixed_df).items() <= collect_texts(redacted_df).items()
    total_words = sum(len(text.split()) for text in collect_texts(redacted_df).values())
    sampled_words = sum(
        len(text.split())
        for text, in collect_sorted_rows(mixed_df.filter("source = 'b'"), "text")
    )
    assert sampled_words == pytest.approx(min(total_words * 2 / 6, 3 * 3803), rel=0.15)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).count() == 0
