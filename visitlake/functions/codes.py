"""Standardization of gender codes and yes/no flags."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, map_from_arrays, try_element_at

# Accepted gender codes mapped to their canonical values.
GENDER_CODES = {
    "M": "Male",
    "m": "Male",
    "Male": "Male",
    "F": "Female",
    "f": "Female",
    "Female": "Female",
}

# Accepted yes/no values, in lowercase.
BOOLEAN_CODES = {"yes": True, "true": True, "no": False, "false": False}


def standardize_gender(code: Column, codes: Mapping[str, str] = GENDER_CODES) -> Column:
    """Map a gender code to its canonical value; null unless it matches exactly, untrimmed."""
    return translate(code, codes)


def standardize_boolean(
    answer: Column, answers: Mapping[str, bool] = BOOLEAN_CODES
) -> Column:
    """Parse a boolean, ignoring case. Stricter than a cast, which accepts 'y', '1' and padding."""
    return translate(lower(answer), answers)


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small literal map, returning null if there is no match."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, value)
