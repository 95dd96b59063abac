"""Gapless row numbers in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.session import materialize

ROWS_PER_PART = 200_000


def range_parts(rows: DataFrame, rows_per_part: int = ROWS_PER_PART) -> int:
    """How many parts to sort ``rows`` in: the session's number of shuffle partitions, or more for many rows."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_part))


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, their place from 0 in the group, and ``<name>_count``, the size of the group.

    ``group`` is never null. Rows are range-sorted, which spreads a large group over many parts. How many rows
    the parts before hold gives each part its first number. ``rows`` is read twice, so it should be a stored table.
    """
    ordered = rows.repartitionByRange(range_parts(rows), group, *order).sortWithinPartitions(group, *order)
    # An id made of the part and the row's place in it.
    numbered = materialize(ordered.withColumn("sorted_row", F.monotonically_increasing_id()), "sorted")
    numbered = numbered.withColumn("sorted_part", F.shiftright("sorted_row", 33))
    parts = numbered.groupBy(group, "sorted_part").agg(F.count("*").alias("n"), F.min("sorted_row").alias("first_row"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("sorted_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "sorted_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row")).alias("shift"), F.sum("n").over(whole).alias(f"{name}_count"))
    placed = numbered.join(starts, [group, "sorted_part"]).withColumn(name, F.col("sorted_row") + F.col("shift"))
    return placed.select(*rows.columns, name, f"{name}_count")
