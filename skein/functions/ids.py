"""Identifier checks for text-typed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eighteen ASCII digits, nothing before or after.
POST_ID_PATTERN = r"\A[0-9]{18}\z"


def valid_parent_id(col: Column | str) -> Column:
    """True when the parent id text is null or exactly 18 ASCII digits.

    Blanks, signs, points, exponents and other digit counts are invalid.
    The id is compared as text, never through a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(POST_ID_PATTERN)


def parent_id(col: Column | str) -> Column:
    """The parent id as a 64-bit number, null when absent or invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(POST_ID_PATTERN), c.cast("long"))
