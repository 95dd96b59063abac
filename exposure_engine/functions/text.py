"""Text comparison rules.

Source systems compare text case-insensitively and ignore trailing blanks, so
flags arrive as ``Y``, ``y`` and ``Y ``. Every rule that tests a flag, a state
code or a label goes through :func:`norm`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State codes outside the continental "US" territory of the profiles, and the
# two that make up the Caribbean ("CB") territory.
NON_US_STATES = ("pr", "vi", "gu")
CARIBBEAN_STATES = ("pr", "vi")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-case text; NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def is_yes(c: str | Column) -> Column:
    """Flag equal to Y, trimmed and case-insensitive (NULL is not yes).

    Written as ``c IS NOT NULL AND ...`` so the null test reaches the Parquet scan.
    """
    return col_of(c).isNotNull() & (norm(c) == F.lit("y"))


def is_no(c: str | Column) -> Column:
    return col_of(c).isNotNull() & (norm(c) == F.lit("n"))


def norm_equals(c: str | Column, value: str) -> Column:
    return F.coalesce(norm(c) == F.lit(value.strip().lower()), F.lit(False))


def norm_contains(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test; NULL text gives NULL (no match)."""
    return F.lower(col_of(c)).contains(needle.lower())


def in_us(state: str | Column = "State") -> Column:
    s = norm(state)
    return F.coalesce(~s.isin(*NON_US_STATES), F.lit(False))


def in_caribbean(state: str | Column = "State") -> Column:
    return F.coalesce(norm(state).isin(*CARIBBEAN_STATES), F.lit(False))


def trimmed_in(c: str | Column, values: tuple[str, ...]) -> Column:
    """Trimmed text is one of ``values`` (exact case)."""
    return F.coalesce(F.trim(col_of(c)).isin(*values), F.lit(False))
