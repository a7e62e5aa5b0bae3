"""Test phrase and proximity matching against a brute-force sliding-window search."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    ascii_lower,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    find_matches,
)
from visitlake.llm.queries import benchmark_contamination

BENCHMARK_ITEM = " ".join(f"q{number}" for number in range(15))


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_windows(items, window_size):
    return {
        (item_id, words[start : start + window_size])
        for item_id, text in items
        if (words := extract_terms(text))
        for start in range(max(len(words) - window_size + 1, 1))
    }


def reference_matches(rows, items, window_size, slop):
    for doc_id, text in rows:
        terms_by_position = dict(enumerate(extract_terms(text)))
        for item_id, window in build_windows(items, window_size):
            for start in range(-window_size - slop, len(terms_by_position) + slop):
                shifts = [
                    [
                        abs(shift)
                        for shift in range(-slop, slop + 1)
                        if terms_by_position.get(start + offset + shift) == word
                    ]
                    for offset, word in enumerate(window)
                ]
                if all(shifts):
                    yield doc_id, item_id, start, len(window), max(map(min, shifts))


def index_and_match(spark, rows, items, **options):
    index = build_index(
        with_conflicting_columns(documents(spark, rows), "term", "position", "at")
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, items), "doc_id", "window", "words"
    )
    return index, find_matches(index, benchmark_df, **options)


def test_finds_matches_with_high_frequency_terms(spark, as_if_large):
    rng = random.Random(1)

    def generate_text(word_limit):
        words = rng.choices(
            ["the", "The", "a", "É", "é", "7"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", "_", ", ", "\x7f"]) for word in words)

    rows = [
        *enumerate([*(generate_text(60) for _ in range(30)), *EDGE_CASE_TEXTS]),
        (None, "the a the the"),
    ]
    items = [*enumerate([*(generate_text(8) for _ in range(12)), *EDGE_CASE_TEXTS])]
    items += [(None, "a"), (40, "a"), (40, "a")]
    actual_matches = set(
        collect_sorted_rows(
            index_and_match(spark, rows, items, window_words=4, slop=1)[1]
        )
    )
    possible_matches = set(reference_matches(rows, items, 4, 1))
    assert (
        {match for match in possible_matches if match[4] == 0}
        < actual_matches
        <= possible_matches
    )


@pytest.mark.parametrize("slop, near", [(0, []), (2, [5])])
def test_summarizes_contamination_per_document(spark, slop, near):
    first_window = BENCHMARK_ITEM.rsplit(" ", 2)[0]
    rows = [
        (1, f"{first_window.upper()}! {prose(1, 247)}"),
        (2, f"{prose(1, 248)} {first_window}"),
        (3, first_window.rsplit(" ", 1)[0]),
        (4, BENCHMARK_ITEM.replace("q7", "q7 um")),
        (5, BENCHMARK_ITEM.replace("q7", "q7 um um um")),
        *[(6, f"{prose(2, 100_000)} {BENCHMARK_ITEM} {BENCHMARK_ITEM}")] * 2,
        (7, None),
    ]
    assert collect_sorted_rows(
        summarize_contamination(
            *index_and_match(spark, rows, [(5, BENCHMARK_ITEM)], slop=slop)
        )
    ) == [
        (1, 260, 13, [5], [], True),
        (2, 261, 13, [5], [], False),
        (3, 12, 0, [], [], False),
        (4, 16, 0, [], near, False),
        (5, 18, 0, [], [], False),
        (6, 100_030, 30, [5], [], False),
        (7, 0, 0, [], [], False),
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "id", "contaminated")
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[2:]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            summarize_contamination(*index_and_match(spark, [], [(1, BENCHMARK_ITEM)]))
        )
        == []
    )
    assert collect_sorted_rows(
        summarize_contamination(*index_and_match(spark, [(1, BENCHMARK_ITEM)], []))
    ) == [(1, 15, 0, [], [], False)]


def test_query_matches_reference_on_sample_data(spark, data_root):
    item_ids_by_window = {}
    for item_id, window in build_windows(
        sample_rows(data_root, "benchmark", "item_id", "text"), 13
    ):
        item_ids_by_window.setdefault(window, set()).add(str(item_id))
    expected = []
    for doc_id, text in sample_rows(data_root, "documents", "doc_id", "text"):
        words = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                is_contaminated,
            )
        )
    result = collect_sorted_rows(benchmark_contamination(spark, f"{data_root}/sf0.001"))
    assert [row[:6] for row in result] == sort_rows(expected)
    assert any(row[5] for row in expected)
