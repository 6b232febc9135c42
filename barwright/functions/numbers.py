"""Null handling, strict numeric parsing and floating-point comparisons with tolerance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Two numbers are considered equal if they differ by at most this fraction of the larger magnitude.
RELATIVE_TOLERANCE = 1e-9

# Matches any character that cannot appear in a plain decimal number with optional space padding.
_NON_NUMERIC_PATTERN = r"[^0-9+.eE -]"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates and comparisons skip it."""
    return F.nanvl(value, F.lit(None))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null unless it is a plain decimal number.

    A cast alone would also accept "NaN", "Infinity", "1d" and hexadecimal floats. Rejecting their
    characters and letting the cast validate the syntax is much cheaper than a full regex match.
    """
    return F.when(~text.rlike(_NON_NUMERIC_PATTERN), text).try_cast(data_type)


def finite_or_null(col_name: str) -> Column:
    """Replace infinities and NaN in a double column with null."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def is_close(left: Column, right: Column) -> Column:
    """Return whether two numbers are equal within the relative tolerance or are both null."""
    within_tolerance = (
        F.abs(left - right)
        <= F.greatest(F.abs(left), F.abs(right)) * RELATIVE_TOLERANCE
    )
    return F.coalesce(within_tolerance, left.eqNullSafe(right))


def exceeds_with_tolerance(left: Column, right: Column) -> Column:
    """Return whether `left` exceeds `right` by more than the relative tolerance."""
    return left - right > F.greatest(F.abs(left), F.abs(right)) * RELATIVE_TOLERANCE
