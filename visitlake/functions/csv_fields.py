"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader silently drops extra fields and accepts malformed quoting. Ingestion needs to
detect those lines, so it counts the fields itself. Higher-order array functions are avoided
because they would disable whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes; null if a quoted field is not closed properly.

    A quote is only special at the start of a field. Inside an unquoted field it is literal text.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_FIELD_PATTERN}),"), 1
    )
    no_quotes_case = when(~line.contains('"'), split(line, ","))
    return no_quotes_case.when(line.rlike(_VALID_LINE_PATTERN), raw_fields)


def get_unquoted_field(fields: Column, index: Column) -> Column:
    """Unquote the field at a zero-based index of `split_fields` output; null if out of range."""
    field = get(fields, index)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_header_names(line: Column) -> Column:
    """Parse header names, stripping outer quotes and any BOM; empty if the quoting is malformed."""
    header = regexp_replace(line, r"\A\x{FEFF}", "")
    names = regexp_extract_all(
        concat(header, lit(",")), lit(f"{_FIELD_CONTENT_PATTERN},"), 1
    )
    return when(header.rlike(_VALID_LINE_PATTERN), names).otherwise(array())


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
    )
