"""Compare queries with brute-force reference SQL on sample data and synthetic edge-case rows."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    edited,
    create_df,
    prose,
)
from tests.support import SPARK_TYPES, sort_rows, collect_sorted_rows
from visitlake.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.suffix_array_dedup: queries_sql.SUFFIX_ARRAY_DEDUP,
    queries.minhash_near_dedup: queries_sql.MINHASH_NEAR_DEDUP,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
    queries.warc_round_trip: queries_sql.ARCHIVE_RECORDS,
    queries.benchmark_contamination: queries_sql.EXACT_CONTAMINATION,
}

ITEM = prose("item", 20)
PASSAGE = prose("passage", 80)
REPEATED_TEXTS = [
    PASSAGE,
    edited(PASSAGE, 1, 1),
    f"{ITEM.upper()}\n\n" * 3,
    "é" * 60,
    "é" * 25,
]
TEXTS = [*EDGE_CASE_TEXTS * 2, *REPEATED_TEXTS]
URLS = [
    None,
    "",
    "example.net/en/",
    "a://NET/",
    "a://net",
    "a://X.Example.NET/en/?b://org/fr/",
]
EDGE_CASE_ROWS = {
    "documents": (DOCUMENTS_SCHEMA, list(enumerate(TEXTS, -len(TEXTS)))),
    "benchmark": (
        BENCHMARK_SCHEMA,
        list(enumerate([*EDGE_CASE_TEXTS, ITEM, ITEM], -20)),
    ),
    "pages": (PAGES_SCHEMA, list(zip(range(-20, 0), URLS * 2, EDGE_CASE_TEXTS * 2))),
}


def loosely(value):
    return pytest.approx(value, rel=1e-10) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in (*EDGE_CASE_ROWS, "labels"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name in EDGE_CASE_ROWS:
            df = df.unionByName(
                create_df(spark, *EDGE_CASE_ROWS[name]), allowMissingColumns=True
            )
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.read_parquet(f"{folder}/{name}.parquet/*.parquet").create_view(
                name
            )
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        yield connection


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, database, query):
    sql_result = database.execute(SQL_BY_QUERY[query])
    expected_types = {
        name: SPARK_TYPES[str(sql_type)]
        for name, sql_type, *_ in sql_result.description
    }
    result_df = query(spark, folder).select(*expected_types)
    assert dict(result_df.dtypes) == expected_types
    assert collect_sorted_rows(result_df) == [
        tuple(map(loosely, row)) for row in sort_rows(sql_result.fetchall())
    ]
