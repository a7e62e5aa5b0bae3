"""Parse the lines of source CSV files into bronze records.

The input is a table of (source_file, line_no, line_text). Each line is parsed independently, so a
malformed line cannot corrupt adjacent lines and parsing requires no shuffle.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    size,
    struct,
    when,
)

from visitlake.functions import date_text, wall_clock
from visitlake.functions.csv_fields import (
    get_unquoted_field,
    parse_header_names,
    split_fields,
)
from visitlake.operators.cleaning import normalize_null_tokens
from visitlake.operators.frames import with_columns_evaluated_once
from visitlake.operators.multiline import join_continued_lines
from visitlake.operators.ordering import with_global_preceding_sums
from visitlake.operators.skew import skew_aware_join, measured
from visitlake.schema import FEED_HEADERS, MALFORMED_LINES, RECORD_FIELDS

ACCEPTED_STATUSES = ("complete", "padded", "repaired")
MALFORMED_STATUSES = ("broken_quote", "too_many_fields", "refused_file")

_DATE_COLUMN = "appointment_datetime"
_EXPECTED_HEADER = r"\A\x{{FEFF}}?{}\z".format(
    ",".join(f'(?:{header}|"{header}")' for header in FEED_HEADERS.values())
)


@dataclass(frozen=True)
class FeedFormat:
    """Feed parsing options. The default is ten columns, one record per line and hand-entered dates.

    With `by_header`, field positions come from each file's header. Extra columns are ignored, and
    a file missing any of the ten is rejected entirely. With `multiline`, quoted fields may contain
    line breaks. With `machine_times`, dates follow `date_text.MACHINE_GRAMMAR`.
    """

    by_header: bool = False
    multiline: bool = False
    machine_times: bool = False

    @property
    def grammar(self) -> date_text.TimeGrammar:
        return (
            date_text.MACHINE_GRAMMAR
            if self.machine_times
            else date_text.MANUAL_ENTRY_GRAMMAR
        )

    @property
    def line_ending(self) -> str | None:
        """The line separator used to read files; None means any of LF, CR and CRLF."""
        return "\n" if self.multiline else None


def classify_lines(
    lines: DataFrame, feed_format: FeedFormat = FeedFormat()
) -> DataFrame:
    """Parse each line into its ten fields and add a `status`.

    The status is header, blank, or one of `ACCEPTED_STATUSES` or `MALFORMED_STATUSES`.

    A line with one extra field is repaired if that field comes from an unquoted comma inside
    the appointment date, as in `June 21, 2024 10:30`. Such a line also gets a `rejoined_date`. The
    fields are unquoted and untrimmed, with missing values as null.
    """
    expected_count = lit(len(RECORD_FIELDS))
    is_file_rejected = lit(False)
    indexes = {name: lit(index) for index, name in enumerate(RECORD_FIELDS)}
    if feed_format.by_header:
        lines = skew_aware_join(
            lines,
            measured(_parse_header_layouts(lines)),
            "source_file",
            spread_by="line_no",
        )
        expected_count = col("width")
        is_file_rejected = col("width").isNull()
        indexes = {name: col("places")[name] for name in RECORD_FIELDS}

    def is_datetime(text: Column) -> Column:
        return date_text.is_datetime(text, feed_format.grammar)

    fields = col("fields")
    field_count = array_size("fields")
    date_field = get_unquoted_field(fields, indexes[_DATE_COLUMN])
    next_field = get_unquoted_field(fields, indexes[_DATE_COLUMN] + 1)
    combined_date = concat(date_field, lit(" "), next_field)
    is_split_date = (
        is_datetime(combined_date) & ~is_datetime(date_field) & ~is_datetime(next_field)
    )
    is_repaired = col("rejoined_date").isNotNull()
    status = (
        when(col("line_no") == 1, "header")
        .when((field_count == 1) & col("line_text").rlike(r"\A[ \t]*+\z"), "blank")
        .when(is_file_rejected, "refused_file")
        .when(field_count.isNull(), "broken_quote")
        .when(field_count == expected_count, "complete")
        .when(field_count < expected_count, "padded")
        .when(is_repaired, "repaired")
        .otherwise("too_many_fields")
    )
    values = {
        name: get_unquoted_field(
            fields, index + (is_repaired & (index > indexes[_DATE_COLUMN])).cast("int")
        )
        for name, index in indexes.items()
    }
    values[_DATE_COLUMN] = coalesce("rejoined_date", values[_DATE_COLUMN])
    parsed = with_columns_evaluated_once(lines, fields=split_fields(col("line_text")))
    parsed = with_columns_evaluated_once(
        parsed,
        rejoined_date=when(
            (field_count == expected_count + 1) & is_split_date, combined_date
        ),
    )
    classified = parsed.withColumns(
        {"status": status, "field_count": field_count, **values}
    )
    return normalize_null_tokens(classified, RECORD_FIELDS)


def route_lines(lines: DataFrame, feed_format: FeedFormat = FeedFormat()) -> DataFrame:
    """Parse each line once, adding its target bronze table as `outcome` and that table's columns.

    The target is records, malformed_lines, or changed_headers, where `lacks` lists the missing
    column names. With `by_header`, only the headers of rejected files count as changed. Other
    headers and blank lines are dropped.
    """
    if feed_format.multiline:
        lines = join_continued_lines(lines)
    else:
        lines = lines.withColumn("line_count", lit(1))
    status, text = col("status"), col("line_text")
    is_header_changed = (
        col("width").isNull()
        if feed_format.by_header
        else ~text.rlike(_EXPECTED_HEADER)
    )
    outcome = (
        when(status.isin(*ACCEPTED_STATUSES), "records")
        .when(status.isin(*MALFORMED_STATUSES), "malformed_lines")
        .when((status == "header") & is_header_changed, "changed_headers")
    )
    missing_headers = array_except(
        lit(list(FEED_HEADERS.values())), parse_header_names(text)
    )
    routed = with_columns_evaluated_once(
        classify_lines(lines, feed_format), outcome=outcome
    )
    return routed.filter(col("outcome").isNotNull()).withColumns(
        {
            "line_text": when(~status.isin(*ACCEPTED_STATUSES), text),
            "problem": when(status.isin(*MALFORMED_STATUSES), status),
            "lacks": when(status == "header", array_join(missing_headers, ", ")),
        }
    )


def feed_records(lines: DataFrame) -> DataFrame:
    """Return the ten parsed fields of every accepted line."""
    accepted = classify_lines(lines).filter(col("status").isin(*ACCEPTED_STATUSES))
    return accepted.select("source_file", "line_no", *RECORD_FIELDS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines that `feed_records` excludes, with the reason for each."""
    malformed = classify_lines(lines).filter(col("status").isin(*MALFORMED_STATUSES))
    return malformed.withColumnRenamed("status", "problem").select(
        MALFORMED_LINES.names
    )


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose split appointment date was repaired, with the repaired value."""
    return (
        classify_lines(lines)
        .filter(col("status") == "repaired")
        .select("source_file", "line_no", "line_text", "rejoined_date")
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status and check whether it has the expected header."""
    status = col("status")
    is_expected_header = (status == "header") & col("line_text").rlike(_EXPECTED_HEADER)
    return (
        classify_lines(lines)
        .groupBy("source_file")
        .agg(
            bool_or(is_expected_header).alias("header_ok"),
            count_if(status != "header").alias("data_lines"),
            *(
                count_if(status == kind).alias(f"{kind}_lines")
                for kind in ("blank", *ACCEPTED_STATUSES)
            ),
            count_if(status.isin(*MALFORMED_STATUSES)).alias("malformed_lines"),
        )
    )


def add_audit_columns(
    records: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the same `ingestion_date` to all records: `ingested_at`, defaulting to the current time."""
    return records.withColumn(
        "ingestion_date",
        wall_clock.timestamp_ntz_literal(ingested_at or datetime.now()),
    )


def add_row_order(records: DataFrame, lines: DataFrame, *, after: int = 0) -> DataFrame:
    """Add `row_order`, a unique number above `after` that increases with (source_file, line_no).

    Line numbers are offset by the total line count of the preceding files. The running sum
    processes one row per file, so the records themselves are never sorted.
    """
    line_counts = lines.groupBy("source_file").agg(F.max("line_no").alias("_lines"))
    offsets = with_global_preceding_sums(
        line_counts, ["source_file"], _lines=col("_lines")
    )
    return (
        skew_aware_join(records, measured(offsets), "source_file", spread_by="line_no")
        .withColumn("row_order", col("_lines") + col("line_no") + after)
        .drop("_lines")
    )


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return the column count (`width`) and field indexes (`places`) per file with all ten headers."""
    names = col("names")
    indexes = (
        (array_position(names, header) - 1).cast("int").alias(field)
        for field, header in FEED_HEADERS.items()
    )
    return (
        with_columns_evaluated_once(
            lines.filter(col("line_no") == 1),
            names=parse_header_names(col("line_text")),
        )
        .filter(size(array_except(lit(list(FEED_HEADERS.values())), names)) == 0)
        .select(
            "source_file", size(names).alias("width"), struct(*indexes).alias("places")
        )
        .distinct()
    )
