"""Render multi-speaker conversations as chat training text from each participant's perspective."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from visitlake.llm.columns import running
from visitlake.operators.frames import with_columns_evaluated_once
from visitlake.operators.ordering import with_preceding_sums
from visitlake.operators.skew import hot_key_shards, salted_join

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing message markers. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape any markers in the text by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 64,
) -> DataFrame:
    """Render conversations with each participant in turn as assistant and the rest as named users.

    Expects conv_id, turn, text and the column named by `speaker_col`. Turns from the speaker
    `system` remain system messages. Returns conv_id, perspective, segment, n_turns, text and
    `mask`, the loss mask: (start, end) spans, in code points, covering the participant's message
    content and closing markers. Long conversations are split into segments numbered from 0, so no
    row or task holds an entire one. Concatenating the segments in order gives the full dialogue.

    Turns are ordered by number (nulls last), then speaker and text. Duplicate rows are kept as
    separate turns. Null text is treated as empty, a null or empty speaker becomes `unknown`, and
    rows with a null conv_id form one conversation. A conversation with only system turns has a null
    perspective and an empty mask. Other columns are ignored. Empty input returns no rows.
    """
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce(nullif(speaker_col, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("text"),
    )
    sort_keys = [asc_nulls_last("turn"), "speaker", "text"]
    segments = (
        with_preceding_sums(turns, "conversation", sort_keys, place=lit(1))
        .groupBy(
            "conversation", floor(col("place") / turns_per_segment).alias("segment")
        )
        .agg(
            sort_array(collect_list(struct("place", "speaker", "text"))).alias("turns")
        )
    )
    participants = turns.filter(col("speaker") != SYSTEM_ROLE).select(
        "conversation", "speaker"
    )
    perspectives = salted_join(
        segments,
        participants.distinct().withColumnRenamed("speaker", "perspective"),
        ["conversation"],
        "left",
        hot_key_shards(turns, ["conversation"]),
        spread_by="segment",
        nulls_match=False,
    )
    messages = transform(
        "turns", lambda turn: _render_message(turn, col("perspective"), template)
    )
    return with_columns_evaluated_once(perspectives, messages=messages).select(
        "conversation.conv_id",
        "perspective",
        "segment",
        size("messages").cast("long").alias("n_turns"),
        array_join("messages.text", "").alias("text"),
        _build_loss_mask(col("messages")).alias("mask"),
    )


def _render_message(
    turn: Column, perspective: Column, template: ChatTemplate
) -> Column:
    """Render a turn as `text`, with `learn` set to the loss span length for assistant turns."""
    is_assistant = turn["speaker"].eqNullSafe(perspective)
    sanitized_name = regexp_replace(turn["speaker"], r"[^\p{L}\p{N}_.-]", "_")
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(concat(lit("user name="), sanitized_name))
    )
    body = concat(turn["text"], lit(template.closing))
    text = concat(lit(template.opening), role, lit("\n"), body, lit("\n"))
    return struct(text.alias("text"), when(is_assistant, length(body)).alias("learn"))


def _build_loss_mask(messages: Column) -> Column:
    def build_span(message: Column, end_offset: Column) -> Column:
        return struct(
            (end_offset - 1 - message["learn"]).alias("start"),
            (end_offset - 1).alias("end"),
        )

    lengths = transform(messages, lambda message: length(message["text"]))
    end_offsets = F.slice(running(lengths, operator.add), 2, size(messages))
    return F.filter(
        zip_with(messages, end_offsets, build_span),
        lambda span: span["start"].isNotNull(),
    )
