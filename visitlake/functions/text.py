"""Whitespace trimming, missing-value handling and normalization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Every character with the Unicode White_Space property. Spark's trim() only removes spaces.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Missing-value placeholders used by spreadsheets and exports. Matching is case-sensitive.
MISSING_TOKENS = (
    "",
    "NULL",
    "null",
    "None",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_token(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace exact matches of a missing-value token with null, without trimming first."""
    return when(~text.isin(*tokens), text)


def fold(text: Column) -> Column:
    """Lowercase and trim free text for consistent grouping; blank text becomes null."""
    return nullif(lower(strip(text)), lit(""))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing consecutive whitespace to a single space."""
    return trim(regexp_replace(lower(name), r"\p{IsWhite_Space}+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)
