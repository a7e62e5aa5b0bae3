"""Exact percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, nullifzero


def percentage(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to two decimals, or null if `total` is 0.

    Uses integer division to avoid floating-point error: with doubles, 23 of 160 rounds to 14.37.
    """
    scaled_numerator = count.cast("decimal(20,0)") * 20_000 + total
    basis_points = call_function(
        "div", scaled_numerator, nullifzero(total).cast("decimal(20,0)") * 2
    )
    return basis_points / 100
