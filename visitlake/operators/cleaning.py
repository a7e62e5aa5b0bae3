"""Transform raw bronze text into typed, standardised and deduplicated silver records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from visitlake.functions import date_text
from visitlake.functions.codes import standardize_boolean, standardize_gender
from visitlake.functions.date_text import MANUAL_ENTRY_GRAMMAR, TimeGrammar
from visitlake.functions.text import MISSING_TOKENS, null_if_token, strip
from visitlake.operators.frames import with_columns_evaluated_once, first_per_key
from visitlake.schema import DATE_FIELDS, RECORD_KEY, TEXT_FIELDS


def normalize_null_tokens(
    records: DataFrame, columns: Sequence[str], tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace exact missing-value tokens, such as 'N/A', with null."""
    return records.withColumns(
        {name: null_if_token(col(name), tokens) for name in columns}
    )


def trim_text(records: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Trim leading and trailing Unicode whitespace."""
    return records.withColumns({name: strip(col(name)) for name in columns})


def standardize_codes(records: DataFrame) -> DataFrame:
    """Map gender codes to 'Male' or 'Female', and follow-up values to booleans."""
    return records.withColumns(
        {
            "gender": standardize_gender(col("gender")),
            "follow_up": standardize_boolean(col("follow_up")),
        }
    )


def parse_mixed_datetimes(
    records: DataFrame,
    columns: Sequence[str] = DATE_FIELDS,
    *,
    grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR,
    repair_days: bool = True,
    corrections: Mapping[str, str] | None = None,
    swap_year_first: bool = False,
) -> DataFrame:
    """Parse string columns as day-first, timezone-naive timestamps; invalid values become null.

    `repair_days` clamps an out-of-range day, such as 31 June, to its month. `corrections` replaces
    exact strings before parsing. `swap_year_first` parses 2001-07-09 as 7 September, which is
    incorrect but reproduces how legacy loads generated their patient keys.
    """
    if corrections:
        records = records.replace(dict(corrections), subset=list(columns))
    if swap_year_first:
        records = records.withColumns(
            {c: date_text.swap_day_month_year_first(col(c)) for c in columns}
        )
    # Each step references its input many times. As one expression, the generated code would repeat
    # the regex match and exceed the JVM's method size limit for compilation.
    for step in (date_text.datetime_parts, date_text.datetime_numbers):
        records = with_columns_evaluated_once(
            records, **{name: step(col(name), grammar) for name in columns}
        )
    return records.withColumns(
        {
            c: date_text.assemble_datetime(col(c), repair_days=repair_days)
            for c in columns
        }
    )


def standardize_fields(records: DataFrame) -> DataFrame:
    """Standardise the codes and the six text fields of every record. Dates are left as strings."""
    return normalize_null_tokens(trim_text(standardize_codes(records)), TEXT_FIELDS)


def normalize_for_dedup(
    bronze: DataFrame, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR
) -> DataFrame:
    """Normalise records so that duplicates of a visit have the same RECORD_KEY.

    A name that only matches a null token after trimming is not nulled yet: a blank name and a
    missing name are distinct values, and are not treated as duplicates.
    """
    normalized = normalize_null_tokens(bronze, ["patient_name"])
    return trim_text(
        standardize_codes(parse_mixed_datetimes(normalized, grammar=grammar))
    )


def dedup_keep_first(records: DataFrame, **totals: Column) -> DataFrame:
    """Keep the record with the lowest `row_order` per visit, then null any missing-value tokens.

    Expects the output of `normalize_for_dedup`. `totals` are extra aggregates over all the records
    of a visit, for callers that reconcile counts.
    """
    deduplicated = first_per_key(records, RECORD_KEY, "row_order", **totals)
    return normalize_null_tokens(
        deduplicated, [name for name in TEXT_FIELDS if name in deduplicated.columns]
    )


def build_silver(
    bronze: DataFrame, grammar: TimeGrammar = MANUAL_ENTRY_GRAMMAR, **totals: Column
) -> DataFrame:
    """Clean bronze records and deduplicate them with `dedup_keep_first`, using a single shuffle."""
    return dedup_keep_first(normalize_for_dedup(bronze, grammar), **totals)


def rejected_records(
    silver: DataFrame, required_columns: Sequence[str] = ("patient_name",)
) -> DataFrame:
    """Return the records missing a required value. They are copied for review, not removed."""
    return silver.filter(" OR ".join(f"`{name}` IS NULL" for name in required_columns))
