"""Test WARC archives with round trips and independent parsing, and verify the index sort order."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_df,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.capture_index import index_captures, merge_sorted, url_key
from visitlake.llm.queries import warc_round_trip
from visitlake.llm.warc import read_archives, write_archives

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = prose(1, 200_000)
EDGE_CASE_PAGES = [
    (1, "http://a/", "same"),
    (1, "http://a/", "same"),
    (2, "http://b/\r\nWARC-Type: response", "same"),
    (None, "http://0/", "same"),
    (3, None, None),
    (4, "", ""),
    (5, "http://é/", WARC_LIKE_PAYLOAD),
    (7, "http://c/", LONG_TEXT),
    (6, "http://d/", LONG_TEXT),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def create_archive_paths_df(spark, *paths):
    return spark.createDataFrame([(str(path),) for path in paths], "archive string")


def test_round_trip_preserves_pages(spark, as_if_large, tmp_path):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), "key", "page", "payload"
    )
    records_df = read_archives(write_archives(pages_df, str(tmp_path / "new folder")))
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (None, "revisit", 1, "http://0/", None),
        *[(1, "response", None, "http://a/", b"same")] * 2,
        (2, "revisit", 1, "http://b/%0D%0AWARC-Type:%20response", None),
        (3, "response", None, None, b""),
        (4, "revisit", 3, "", None),
        (5, "response", None, "http://%C3%A9/", WARC_LIKE_PAYLOAD.encode()),
        (6, "response", None, "http://d/", LONG_TEXT.encode()),
        (7, "revisit", 6, "http://c/", None),
    ]
    assert collect_sorted_rows(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ) == sort_rows(
        (page_id, len((html or "").encode()), digest(html))
        for page_id, _, html in EDGE_CASE_PAGES
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archives_df = write_archives(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    assert collect_sorted_rows(
        read_archives(archives_df).filter("record_type = 'revisit'"), "page_id"
    ) == [(7,)]


def test_index_offsets_point_to_valid_warc_records(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a/", "x"), (2, "http://b/", "x")],
        partitions=1,
    )
    index_df = index_captures(write_archives(pages_df, str(tmp_path)))
    response, revisit = (
        gzip.decompress(
            Path(archive.removeprefix("file:")).read_bytes()[offset : offset + length]
        ).decode()
        for _, archive, offset, length in collect_sorted_rows(
            index_df, "page_id", "archive", "offset", "length"
        )
    )
    header, block = response.split("\r\n\r\n", 1)
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert header.endswith(f"Content-Length: {len(block) - 4}") and block.endswith(
        "\r\nx\r\n\r\n"
    )
    assert (
        "WARC-Refers-To: " + re.search("WARC-Record-ID: (<urn:uuid:.*>)", header)[1]
        in revisit
    )


def test_index_sorts_skewed_urls_across_archives_and_tasks(spark, tmp_path):
    rows = [
        (n, f"http://{'hot' if n % 3 else n % 40}.org/", f"page {n}")
        for n in range(600)
    ]
    captured_at = timestamp_seconds(1_710_036_000 + col("page_id") * 7919 % 250)
    archives_df = write_archives(
        create_df(spark, PAGES_SCHEMA, rows),
        str(tmp_path),
        captured_at=captured_at,
        archive_bytes=9000,
    )
    assert archives_df.count() > 15
    index_df = index_captures(archives_df.union(archives_df), captures_per_task=50)
    sorted_rows = collect_sorted_rows(
        index_df, "url_key", "timestamp", "page_id", "position"
    )
    assert [row[3] for row in sorted_rows] == list(range(600))
    assert sorted_rows[0][:3] == ("org,0)/", "20240310020000", 0)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:8080/A/b?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org": "org,example,blog)/",
        "example.org/x?": "org,example)/x",
        None: ")/",
    }
    pages_df = create_df(spark, PAGES_SCHEMA, enumerate(expected_keys))
    assert collect_sorted_rows(pages_df, "page_id", url_key(col("url"))) == list(
        enumerate(expected_keys.values())
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=20))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(value for run in runs for value in run)


def test_corrupt_archive_raises_error(spark, tmp_path):
    write_archives(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a/", "intact")]), str(tmp_path)
    )
    original_bytes = next(tmp_path.glob("*.warc.gz")).read_bytes()
    # Deliberately corrupt the archive in two ways: truncate it and modify its payload.
    modified_bytes = gzip.compress(
        gzip.decompress(original_bytes).replace(b"intact", b"broken")
    )
    for content, expected_error in (
        (original_bytes[:-9], "ends inside"),
        (modified_bytes, "contradicts"),
    ):
        (tmp_path / "damaged.gz").write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_archives(
                create_archive_paths_df(spark, tmp_path / "damaged.gz")
            ).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        index_captures(
            write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_query_matches_reference_on_sample_data(spark, data_root):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(sample_rows(data_root, "pages", "page_id", "html")):
        original_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest(html), *record_fields))
    assert [
        row[:5]
        for row in collect_sorted_rows(warc_round_trip(spark, f"{data_root}/sf0.001"))
    ] == expected
