"""Money arithmetic over arrays and multiplicities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def sum_present(values: Column) -> Column:
    """Sum of the non-NULL elements of an array of decimals; NULL when none is present."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0).cast(TOTAL), lambda acc, x: (acc + x).cast(TOTAL))
    return F.when(F.size(present) > 0, total)


def times(amount: Column, count: Column) -> Column:
    """``amount`` repeated ``count`` times, as the join of a row to ``count`` copies would sum it."""
    return (amount * count.cast("decimal(20,0)")).cast(TOTAL)
