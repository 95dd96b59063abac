"""Reconciliation of two control-total tables.

Both sides are full-outer-joined once on the key; each measure becomes a row
with both values, the difference (right minus left) and a status. Values are
compared as ``decimal(38,2)``, so equality is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.money import TOTAL

MATCH, MISMATCH, MISSING = "MATCH", "MISMATCH", "MISSING"


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    measures: list[str],
    left_names: dict[str, str] | None = None,
    right_names: dict[str, str] | None = None,
) -> DataFrame:
    """One row per key and measure present on either side.

    ``left_names`` / ``right_names`` map a measure to the column holding it on
    that side (default: the measure name). Status is ``MISSING`` when a side
    lacks the key, ``MATCH`` when the difference is exactly 0, else ``MISMATCH``.
    """
    left_names = left_names or {}
    right_names = right_names or {}
    lhs = left.select(
        *keys, F.lit(True).alias("_l"),
        *[F.col(left_names.get(m, m)).cast(TOTAL).alias(f"_l_{m}") for m in measures],
    )
    rhs = right.select(
        *keys, F.lit(True).alias("_r"),
        *[F.col(right_names.get(m, m)).cast(TOTAL).alias(f"_r_{m}") for m in measures],
    )
    joined = lhs.join(rhs, keys, "full")
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"_l_{m}").alias("left_value"),
            F.col(f"_r_{m}").alias("right_value"),
        )
        for m in measures
    ])
    long = joined.select(*keys, "_l", "_r", F.inline(rows))
    diff = (F.col("right_value") - F.col("left_value")).cast(TOTAL)
    status = (
        F.when(F.col("_l").isNull() | F.col("_r").isNull(), F.lit(MISSING))
        .when(diff == 0, F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )
    return long.select(*keys, "measure", "left_value", "right_value", diff.alias("Diff"), status.alias("Status"))


def wide_report(long: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per key with ``<measure>_Diff`` columns and an overall status.

    Status is ``MISSING`` if any measure is missing, else ``MISMATCH`` if any
    differs, else ``MATCH``. A pivot over a fixed measure list: one aggregate.
    """
    status = F.col("Status")
    return long.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("Diff"))).cast(TOTAL).alias(f"{m}_Diff") for m in measures],
        F.when(F.bool_or(status == MISSING), F.lit(MISSING))
        .when(F.bool_or(status == MISMATCH), F.lit(MISMATCH))
        .otherwise(F.lit(MATCH)).alias("Status"),
    )


def summary(wide: DataFrame, flood_marker: str = "USFL") -> DataFrame:
    """Matched and unmatched keys for flood, non-flood and all; no rows is a pass.

    A single global aggregate, so all three segment rows exist even for an
    empty input.
    """
    flood = F.col("db_name").contains(flood_marker)
    matched = F.col("Status") == MATCH
    agg = wide.agg(
        F.count_if(flood & matched).alias("fm"), F.count_if(flood & ~matched).alias("fu"),
        F.count_if(~flood & matched).alias("nm"), F.count_if(~flood & ~matched).alias("nu"),
    )
    segments = F.array(
        F.struct(F.lit("flood").alias("segment"), F.col("fm").alias("matched"), F.col("fu").alias("unmatched")),
        F.struct(F.lit("non_flood").alias("segment"), F.col("nm").alias("matched"), F.col("nu").alias("unmatched")),
        F.struct(F.lit("all").alias("segment"), (F.col("fm") + F.col("nm")).alias("matched"),
                 (F.col("fu") + F.col("nu")).alias("unmatched")),
    )
    return agg.select(F.inline(segments)).select(
        "segment", "matched", "unmatched", (F.col("unmatched") == 0).alias("passed")
    )
