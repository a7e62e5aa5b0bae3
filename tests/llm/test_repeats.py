"""Compare suffix arrays with naive sorting and repeat removal with a sliding-window reference."""

import hashlib
import math
import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.queries import suffix_array_dedup
from visitlake.llm.repeats import remove_repeats
from visitlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def check_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"ab", b"\xff", b"abaab" * 9]),
        max_size=40,
    )
)
def test_suffix_arrays_of_short_texts(fragments):
    check_suffix_array(b"".join(fragments))


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 1500,
        b"ab" * 700 + b"\x00" * 500,
        random.Random(1).randbytes(5000),
        (prose(1, 900) + prose(2, 100) * 2).encode(),
    ],
    ids=["one run", "periodic", "random", "prose"],
)
def test_suffix_arrays_of_long_texts(text):
    check_suffix_array(text)


def reference_remove_repeats(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in encoded_docs:
        for start in range(len(text) - width + 1 if doc_id is not None else 0):
            window = text[start : start + width]
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    for doc_id, text in encoded_docs:
        removal_mask, rank = bytearray(len(text)), (
            math.inf if doc_id is None else doc_id
        )
        for start in range(len(text) - width + 1):
            if min_doc_id_by_window.get(text[start : start + width], math.inf) < rank:
                removal_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduplicated


def check_removal(spark, rows, width=50, **partition_options):
    df = with_conflicting_columns(documents(spark, rows), "shard", "kept", "route")
    assert collect_sorted_rows(
        remove_repeats(df, width, **partition_options)
    ) == sort_rows(reference_remove_repeats(rows, width))


def test_removal_requires_full_window_match_in_one_earlier_document(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "abc-abcd-efghabcd"),
        (5, "wxyzwxyz"),
    ]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), 4), "doc_id", "removed", "kept"
    ) == [
        (1, [], b"abcd"),
        (2, [], b"efgh"),
        (3, [], b"cdef"),
        (4, [(4, 8), (9, 17)], b"abc--"),
        (5, [], b"wxyzwxyz"),
    ]


@pytest.mark.parametrize("division", [{}, {"crowd": 3, "shard_bytes": 2000}])
def test_removal_handles_duplicates_shared_passages_and_edge_cases(spark, division):
    original, passage = prose(1, 120), prose(2, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 5,
        *(edited(original, seed, 3) for seed in range(20)),
        *(f"{prose(seed % 9, 6)} {passage} {prose(seed, 12)}" for seed in range(40)),
        *("é" * size for size in (24, 25, 26, 300)),
    ]
    random.Random(3).shuffle(texts)
    duplicate_text = prose(4, 30)
    edge_case_rows = [
        (None, original),
        (None, duplicate_text),
        (None, duplicate_text),
        (-7, passage),
        (-7, passage),
    ]
    check_removal(
        spark, [*enumerate(texts), *edge_case_rows, (5, prose(5, 40))], **division
    )


@pytest.mark.parametrize("width", [2, 7, 17])
def test_removal_supports_custom_window_widths(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(40)
    ]
    check_removal(spark, rows, width, crowd=20)


def test_removal_handles_very_long_texts(spark):
    long_text = prose(1, 40_000)
    check_removal(
        spark,
        [
            (1, long_text),
            (2, edited(long_text, 1, 5)),
            (4, "z" * 1_200_000),
            (3, "z" * 50),
        ],
    )


def test_removal_handles_empty_and_null_input(spark):
    check_removal(spark, [])
    check_removal(spark, [(1, None), (2, "")])


def test_texts_are_shuffled_once(spark, data_root):
    result_df = suffix_array_dedup(spark, f"{data_root}/sf0.001")
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_query_matches_reference_on_sample_data(spark, data_root):
    reference_rows = reference_remove_repeats(
        sample_rows(data_root, "documents", "doc_id", "text"), 50
    )
    assert collect_sorted_rows(
        suffix_array_dedup(spark, f"{data_root}/sf0.001")
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    )
