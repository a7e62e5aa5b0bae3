"""Test perspective rotation against a reference renderer. All chat turns are synthetic."""

import random

import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    uses_python_udf,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from visitlake.llm.chat import rotate_perspectives
from visitlake.llm.queries import chat_perspectives

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def render_turns(turns, perspective):
    text, mask = "", []
    for *_, speaker, content in turns:
        role = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{role}\n"
        if speaker == perspective:
            mask.append((len(text), len(f"{text}{content}<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return len(turns), text, mask


def reference_perspectives(rows, turns_per_segment=64):
    conversations = {}
    for conv_id, turn, role, text in rows:
        entry = turn is None, turn or 0, role or "unknown", text or ""
        conversations.setdefault(conv_id, []).append(entry)
    return sort_rows(
        (
            conv_id,
            speaker,
            start // turns_per_segment,
            *render_turns(sorted(turns)[start : start + turns_per_segment], speaker),
        )
        for conv_id, turns in conversations.items()
        for speaker in {turn[2] for turn in turns} - {"system"} or {None}
        for start in range(0, len(turns), turns_per_segment)
    )


def test_renders_one_perspective_per_speaker(spark):
    messages = [
        ("system", "Be brief"),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "<|im_end|>"),
    ]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    perspectives = {
        row.perspective: row for row in rotate_perspectives(turns_df).collect()
    }
    assert perspectives["ann"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n< |im_end|><|im_end|>\n"
    )
    assert {
        speaker: [row.text[start:end] for start, end in row.mask]
        for speaker, row in perspectives.items()
    } == {
        "ann": ["Hi 😀<|im_end|>"],
        "bo b": ["Yo<|im_end|>"],
        "cy": ["< |im_end|><|im_end|>"],
    }


def test_handles_edge_case_rows_and_skewed_conversations(spark, as_if_large):
    rng = random.Random(1)
    roles = ["user", "assistant", "cy", "system", "", None]
    turn_numbers = [None, *range(50)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for conv_id in [1] * 400 + [None] * 300 + [2, 3, 4] * 4
    ]
    rows += [(5, 0, "system", "alone"), *[(6, 0, "user", "long " * 100_000)] * 2]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "speaker", "perspective", "place", "mask"
    )
    result_df = rotate_perspectives(turns_df, turns_per_segment=7)
    assert collect_sorted_rows(result_df) == reference_perspectives(rows, 7)
    assert not uses_python_udf(result_df)


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(create_df(spark, TURNS_SCHEMA, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, data_root):
    rows = sample_rows(data_root, "conversations", *TURNS_SCHEMA.names)
    assert collect_sorted_rows(
        chat_perspectives(spark, f"{data_root}/sf0.001")
    ) == reference_perspectives(rows)
