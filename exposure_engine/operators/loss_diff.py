"""Baseline against candidate model results, per analysis pair and perspective.

Both sides are tagged with their pair through a broadcast of the (small) pair
list, then one aggregation on ``(pair, perspective, key)`` both resolves
duplicate landings (the highest ``seq`` wins) and lines baseline up with
candidate: a full outer join expressed as a single shuffle with map-side
partial aggregation. Differences are then computed row-locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.render import double_text
from exposure_engine.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, numbers_match, text_match

PAIR = ["baseline_id", "candidate_id"]
PERSPECTIVES = ("GR", "GU", "RL")

# Event loss table: compared fields, the numeric ones first.
ELT_NUMERIC = ("sourceId", "positionValue", "stdDevI", "stdDevC", "expValue", "rate", "oepWUC")
ELT_TEXT = ("peril", "region")
ELT_KEY = ("eventId",)
# Period loss table.
PLT_NUMERIC = ("weight", "positionValue")
PLT_TEXT = ("peril", "region")
PLT_KEY = ("eventId", "periodId", "eventDate", "lossDate")


def align(
    results: DataFrame,
    pairs: DataFrame,
    keys: tuple[str, ...],
    fields: tuple[str, ...],
    order: str = "seq",
) -> DataFrame:
    """One row per (pair, perspective, key) with the latest baseline and candidate record.

    Output columns: pair, ``perspective``, keys, ``b`` and ``c`` (structs of
    ``fields``, NULL when that side lacks the key).
    """
    # Each pair contributes two (analysis_id, side) rows; one broadcast join tags
    # every result row with the pairs it belongs to, so the results are scanned once.
    sides = pairs.select(*PAIR, F.explode(F.array(
        F.struct(F.col("baseline_id").alias("analysis_id"), F.lit(True).alias("is_b")),
        F.struct(F.col("candidate_id").alias("analysis_id"), F.lit(False).alias("is_b")),
    )).alias("s")).select(*PAIR, "s.analysis_id", "s.is_b")
    rec = F.struct(*[F.col(f) for f in fields])
    both = results.join(sides, "analysis_id").select(
        *PAIR, "perspective", *keys, "is_b", F.col(order).alias("_o"), rec.alias("r")
    )
    return both.groupBy(*PAIR, "perspective", *keys).agg(
        F.max_by("r", F.when(F.col("is_b"), F.col("_o"))).alias("b"),
        F.max_by("r", F.when(~F.col("is_b"), F.col("_o"))).alias("c"),
    )


def differences(
    aligned: DataFrame,
    keys: tuple[str, ...],
    numeric: tuple[str, ...],
    text: tuple[str, ...],
    tol: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """One row per difference: ``missing``, ``extra`` or one ``changed`` row per differing field.

    Carries both the text of the values and, for numeric fields, the values
    as doubles (``baseline_num``, ``candidate_num``).
    """
    def entry(f: str, is_numeric: bool) -> Column:
        b, c = F.col(f"b.{f}"), F.col(f"c.{f}")
        same = numbers_match(b, c, tol) if is_numeric else text_match(b, c)
        # Doubles are rendered once, after the explode; integers and text are kept as text here.
        as_text = not is_numeric or f == "sourceId"
        return F.when(~same, F.struct(
            F.lit(f).alias("field"),
            (b.cast("string") if as_text else F.lit(None).cast("string")).alias("b_text"),
            (c.cast("string") if as_text else F.lit(None).cast("string")).alias("c_text"),
            (b.cast("double") if is_numeric else F.lit(None).cast("double")).alias("baseline_num"),
            (c.cast("double") if is_numeric else F.lit(None).cast("double")).alias("candidate_num"),
        ))

    changed = F.array_compact(F.array(
        *[entry(f, True) for f in numeric], *[entry(f, False) for f in text]
    ))
    none = F.lit(None)
    lone = F.array(F.struct(
        none.cast("string").alias("field"), none.cast("string").alias("b_text"),
        none.cast("string").alias("c_text"), none.cast("double").alias("baseline_num"),
        none.cast("double").alias("candidate_num"),
    ))
    kind = (
        F.when(F.col("c").isNull(), F.lit("missing"))
        .when(F.col("b").isNull(), F.lit("extra"))
        .otherwise(F.lit("changed"))
    )
    exploded = aligned.select(
        *PAIR, "perspective", *keys, kind.alias("kind"),
        F.explode(F.when(F.col("b").isNull() | F.col("c").isNull(), lone).otherwise(changed)).alias("d"),
    ).select(*PAIR, "perspective", *keys, "kind", "d.*")
    return exploded.select(
        *PAIR, "perspective", *keys, "kind", "field",
        F.coalesce(F.col("b_text"), double_text(F.col("baseline_num"))).alias("baseline_value"),
        F.coalesce(F.col("c_text"), double_text(F.col("candidate_num"))).alias("candidate_value"),
        "baseline_num", "candidate_num",
    )


def first_events(aligned: DataFrame, n: int, key: str = "eventId") -> DataFrame:
    """Baseline's ``n`` lowest keys per pair and perspective, with the candidate's same keys only.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so each partition sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*PAIR, "perspective").orderBy(key)
    return (
        aligned.filter(F.col("b").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def pair_outcomes(
    pairs: DataFrame, results: DataFrame, diffs: DataFrame, perspectives: tuple[str, ...] = PERSPECTIVES
) -> DataFrame:
    """Per pair and perspective: ``N/A``, ``ERROR``, ``PASS`` or ``FAIL`` with counts.

    ``N/A`` when neither analysis has rows for the perspective, ``ERROR`` when
    exactly one has; an error fails only its own cell.
    """
    # One row per analysis and perspective; small, and broadcast by AQE from its measured size.
    present = results.groupBy("analysis_id", "perspective").agg(F.lit(True).alias("has"))
    grid = pairs.select(*PAIR, F.explode(F.array(*[F.lit(p) for p in perspectives])).alias("perspective"))
    grid = (
        grid.join(present.withColumnRenamed("analysis_id", "baseline_id").withColumnRenamed("has", "has_b"),
                  ["baseline_id", "perspective"], "left")
        .join(present.withColumnRenamed("analysis_id", "candidate_id").withColumnRenamed("has", "has_c"),
              ["candidate_id", "perspective"], "left")
    )
    counts = diffs.groupBy(*PAIR, "perspective").agg(
        F.count_distinct(F.when(F.col("kind") == "changed", F.col("eventId"))).alias("changed"),
        F.count_if(F.col("kind") == "missing").alias("missing"),
        F.count_if(F.col("kind") == "extra").alias("extra"),
    )
    joined = grid.join(counts, [*PAIR, "perspective"], "left")
    has_b = F.coalesce(F.col("has_b"), F.lit(False))
    has_c = F.coalesce(F.col("has_c"), F.lit(False))
    comparable = has_b & has_c
    total = F.coalesce(F.col("changed"), F.lit(0)) + F.coalesce(F.col("missing"), F.lit(0)) \
        + F.coalesce(F.col("extra"), F.lit(0))
    outcome = (
        F.when(~has_b & ~has_c, F.lit("N/A"))
        .when(~comparable, F.lit("ERROR"))
        .when(total == 0, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )

    def count(c: str) -> Column:
        return F.when(comparable, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)

    return joined.select(*PAIR, "perspective", outcome.alias("outcome"), count("changed"), count("missing"),
                         count("extra"))


def scorecard(outcomes: DataFrame, endpoint: str = "ELT", perspectives: tuple[str, ...] = PERSPECTIVES) -> DataFrame:
    """One row per pair with a ``<perspective>_<endpoint>`` cell each and a pass flag."""
    cell = F.when(
        F.col("outcome") == "FAIL",
        F.format_string("FAIL (%d diff, %d miss, %d extra)", "changed", "missing", "extra"),
    ).otherwise(F.col("outcome"))
    cells = outcomes.select(*PAIR, "perspective", cell.alias("cell"), "outcome")
    return cells.groupBy(*PAIR).agg(
        *[F.max(F.when(F.col("perspective") == p, F.col("cell"))).alias(f"{p}_{endpoint}") for p in perspectives],
        (~F.bool_or(F.col("outcome").isin("FAIL", "ERROR"))).alias("passed"),
    )


def largest_difference(diffs: DataFrame) -> DataFrame:
    """Per pair and perspective, the changed numeric field with the largest absolute gap.

    Ties go to the lowest key, then field name. ``pct`` is the gap as a percent
    of the baseline magnitude, NULL for a zero baseline.
    """
    numeric = diffs.filter(
        (F.col("kind") == "changed") & F.col("baseline_num").isNotNull() & F.col("candidate_num").isNotNull()
    ).withColumn("gap", F.col("candidate_num") - F.col("baseline_num"))
    best = numeric.groupBy(*PAIR, "perspective").agg(
        F.min_by(
            F.struct("eventId", "field", "gap", "baseline_num"),
            F.struct((-F.abs(F.col("gap"))).alias("g"), F.col("eventId"), F.col("field")),
        ).alias("m")
    )
    return best.select(
        *PAIR, "perspective", "m.eventId", "m.field", "m.gap",
        F.when(F.col("m.baseline_num") != 0,
               F.lit(100.0) * F.col("m.gap") / F.abs(F.col("m.baseline_num"))).alias("pct"),
    )
