"""Reassemble multiline CSV records without reading a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. However, each line either
preserves that state, toggles it, or resets it to a fixed value. The state therefore follows from
the last reset and the number of toggles since, and both can be computed as running aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from visitlake.functions.csv_fields import ends_inside_quotes, split_fields
from visitlake.operators.ordering import with_preceding_min, with_preceding_sums
from visitlake.operators.skew import skew_aware_join
from visitlake.scratch import materialize


def join_continued_lines(lines: DataFrame, max_lines: int = 10_000) -> DataFrame:
    """Merge lines split on LF only into records, each with its first line_no and its line_count.

    A record's trailing CR is dropped, and line breaks inside quotes are preserved. A record whose
    quotes close properly is merged regardless of its length. A quote that is never closed, or that
    only reaches malformed quoting after more than `max_lines`, is treated as a stray quote. Its
    lines are not merged, so the first is quarantined and the rest are classified independently.
    """
    line_key = ["source_file", "line_no"]
    span_lines = materialize(
        _find_multiline_spans(lines)
        .filter(col("well_closed") | (col("last") - col("first") < max_lines))
        .select(
            "source_file", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    sorted_texts = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_records = (
        skew_aware_join(lines, span_lines, line_key, "inner", spread_by="line_no")
        .groupBy("source_file", "first")
        .agg(array_join(sorted_texts, "\n"), count("*").cast("int"))
    )
    single_lines = skew_aware_join(
        lines, span_lines, line_key, "left_anti", spread_by="line_no"
    )
    records = single_lines.select(
        *line_key, "line_text", lit(1).alias("line_count")
    ).union(multiline_records)
    return records.withColumn("line_text", _strip_trailing_cr(col("line_text")))


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record, without shuffling text.

    Malformed quoting terminates a record, so `well_closed` depends only on its last line.
    """
    text = col("line_text")
    line_no = col("line_no")
    open_from_outside = col("from_outside")
    open_from_inside = col("from_inside")
    continuation_text = concat(lit('"'), text)
    transitions = lines.select(
        "source_file",
        line_no,
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(continuation_text).alias("from_inside"),
        split_fields(_strip_trailing_cr(continuation_text))
        .isNotNull()
        .alias("well_closed"),
    )
    state_changes = materialize(
        transitions.filter(open_from_outside | ~open_from_inside)
    )

    toggle_flag = (open_from_outside & ~open_from_inside).cast("int")
    with_toggle_counts = with_preceding_sums(
        state_changes, "source_file", [line_no], flips=toggle_flag
    )
    parity = (open_from_outside.cast("int") + col("flips")).alias("parity")
    state_reset = when(open_from_outside == open_from_inside, struct(-line_no, parity))
    with_last_reset = with_preceding_min(
        with_toggle_counts, "source_file", [line_no], setter=state_reset
    )
    starts_in_quotes = (zeroifnull("setter.parity") + col("flips")) % 2 == 1

    boundaries = with_last_reset.filter(
        when(starts_in_quotes, ~open_from_inside).otherwise(open_from_outside)
    )
    boundaries = materialize(
        boundaries.select(
            "source_file", line_no, "well_closed", starts_in_quotes.alias("closes")
        )
    )
    spans = with_preceding_min(
        boundaries, "source_file", [line_no], opener=-line_no
    ).filter("closes")
    first_line_no = (-col("opener")).alias("first")
    return spans.select(
        "source_file", first_line_no, line_no.alias("last"), "well_closed"
    )
