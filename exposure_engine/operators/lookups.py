"""Look up reference values by several ways of matching, the best way first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_best(rows: DataFrame, reference: DataFrame, tiers: Sequence[Mapping[str, str]], values: Mapping[str, str], order: str) -> DataFrame:
    """``rows`` with values of the best match in ``reference``, and in ``tier`` how it was found.

    Each tier names columns of ``rows`` and the columns of ``reference`` they must equal. The first tier with a match counts (1, 2, ...),
    and in it the reference row with the greatest ``order``, such as an id or a date. ``values`` maps new columns to
    columns of ``reference``. They are NULL, like ``tier``, if no tier matches. A NULL key matches nothing.
    """
    found = rows
    for number, tier in enumerate(tiers, 1):
        keys = [F.col(theirs).alias(f"_key_{i}") for i, theirs in enumerate(tier.values())]
        chosen = F.struct(*(F.col(theirs).alias(mine) for mine, theirs in values.items()), F.lit(number).alias("tier"))
        best = reference.groupBy(*keys).agg(F.max_by(chosen, order).alias(f"_match_{number}"))
        same = [F.col(mine) == F.col(f"_key_{i}") for i, mine in enumerate(tier)]
        found = found.join(best, same, "left").drop(*(f"_key_{i}" for i in range(len(tier))))
    match = F.coalesce(*(f"_match_{number}" for number in range(1, len(tiers) + 1)))
    return found.withColumn("_match", match).select(*rows.columns, *(F.col(f"_match.{name}").alias(name) for name in (*values, "tier")))
