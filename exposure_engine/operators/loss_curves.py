"""Exceedance curves and portfolio statistics derived from event loss tables.

The occurrence exceedance probability of a loss level ``x`` is
``1 - exp(-R(x))`` where ``R(x)`` is the summed annual rate of events whose
mean loss is at least ``x``. The loss at return period ``T`` is the loss of
the event at which ``R`` first reaches ``-ln(1 - 1/T)`` walking from the
largest loss down; ``0`` when the rates never get there.

``R`` is a running sum in descending loss order within each analysis and
perspective. It is computed without a window over a whole analysis: events
are bucketed by the order of magnitude of their loss, bucket rate totals
(a small table) give each bucket its starting offset, and a window inside
each (analysis, perspective, bucket) finishes the sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.render import double_text
from exposure_engine.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, numbers_match
from exposure_engine.operators.loss_diff import PAIR

RETURN_PERIODS = (2.0, 5.0, 10.0, 25.0, 50.0, 100.0, 200.0, 250.0, 500.0, 1000.0, 5000.0, 10000.0)
BUCKETS_PER_DECADE = 20
KEY = ["analysis_id", "perspective"]


def latest_events(results: DataFrame) -> DataFrame:
    """One row per (analysis, perspective, event): the landing with the highest ``seq``."""
    fields = [c for c in results.columns if c not in ("analysis_id", "perspective", "eventId", "seq")]
    return results.groupBy(*KEY, "eventId").agg(
        F.max_by(F.struct(*fields), "seq").alias("r")
    ).select(*KEY, "eventId", "r.*")


def occurrence_curves(
    events: DataFrame, loss: str = "positionValue", return_periods: tuple[float, ...] = RETURN_PERIODS
) -> DataFrame:
    """(analysis_id, perspective, epType='OEP', returnPeriods, positionValues) per analysis and perspective."""
    rows = events.filter(F.col(loss).isNotNull() & (F.col(loss) > 0) & (F.col("rate") > 0)).select(
        *KEY, "eventId", F.col(loss).alias("loss"), "rate",
        F.floor(F.log10(F.col(loss)) * BUCKETS_PER_DECADE).alias("bucket"),
    )
    bucket_rates = rows.groupBy(*KEY, "bucket").agg(F.sum("rate").alias("bucket_rate"))
    above = Window.partitionBy(*KEY).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_rates.select(*KEY, "bucket", F.coalesce(F.sum("bucket_rate").over(above), F.lit(0.0)).alias("offset"))
    inside = Window.partitionBy(*KEY, "bucket").orderBy(F.desc("loss"), "eventId") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("within", F.sum("rate").over(inside)).join(offsets, [*KEY, "bucket"]) \
        .withColumn("cum", F.col("offset") + F.col("within"))
    # Of all losses whose running rate reaches a target, the largest is the curve's point.
    points = [F.max(F.when(F.col("cum") >= -math.log1p(-1.0 / t), F.col("loss"))) for t in return_periods]
    reached = running.groupBy(*KEY).agg(F.array(*[F.coalesce(x, F.lit(0.0)) for x in points]).alias("positionValues"))
    grid = F.array(*[F.lit(t) for t in return_periods])
    analyses = events.select(*KEY).distinct().join(reached, KEY, "left")
    nothing = F.array(*[F.lit(0.0) for _ in return_periods])
    return analyses.select(*KEY, F.lit("OEP").alias("epType"), grid.alias("returnPeriods"), F.coalesce("positionValues", nothing).alias("positionValues"))


def portfolio_statistics(events: DataFrame) -> DataFrame:
    """Per analysis and perspective: pure premium, standard deviation, coefficient of variation, event count.

    Pure premium is ``sum(rate * mean loss)``; the variance adds each event's
    independent and correlated deviations to its mean loss.
    """
    second = F.col("rate") * (F.pow("stdDevI", 2) + F.pow("stdDevC", 2) + F.pow("positionValue", 2))
    agg = events.filter(F.col("positionValue").isNotNull()).groupBy(*KEY).agg(
        F.sum(F.col("rate") * F.col("positionValue")).alias("purePremium"),
        F.sqrt(F.sum(second)).alias("totalStdDev"),
        F.count(F.lit(1)).alias("events"),
        F.sum("rate").alias("totalRate"),
    )
    return agg.withColumn("cv", F.when(F.col("purePremium") != 0, F.col("totalStdDev") / F.col("purePremium")))


def _tag(frame: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = pairs.select(*PAIR)
    base = frame.join(p, frame["analysis_id"] == p["baseline_id"]).drop("analysis_id")
    cand = frame.join(p, frame["analysis_id"] == p["candidate_id"]).drop("analysis_id")
    return base, cand


def compare_curves(curves: DataFrame, pairs: DataFrame, tol: Tolerance = DEFAULT_TOLERANCE,
                   max_points: int = 5) -> DataFrame:
    """Per pair, perspective and curve type: missing, extra, grid mismatch, differing points or match.

    Differing points are counted and the first ``max_points`` of them are
    shown as ``rp: baseline -> candidate`` text.
    """
    base, cand = _tag(curves, pairs)
    b = base.select(*PAIR, "perspective", "epType", F.col("returnPeriods").alias("b_rp"),
                    F.col("positionValues").alias("b_v"))
    c = cand.select(*PAIR, "perspective", "epType", F.col("returnPeriods").alias("c_rp"),
                    F.col("positionValues").alias("c_v"))
    j = b.join(c, [*PAIR, "perspective", "epType"], "full")
    zipped = F.arrays_zip(F.col("b_rp").alias("rp"), F.col("b_v").alias("bv"), F.col("c_v").alias("cv"))
    differing = F.filter(zipped, lambda z: ~numbers_match(z["bv"], z["cv"], tol))
    shown = F.transform(F.slice(differing, 1, max_points), lambda z: F.concat(
        double_text(z["rp"]), F.lit(": "), double_text(z["bv"]), F.lit(" -> "), double_text(z["cv"])
    ))
    status: Column = (
        F.when(F.col("c_rp").isNull(), F.lit("missing"))
        .when(F.col("b_rp").isNull(), F.lit("extra"))
        .when(F.col("b_rp") != F.col("c_rp"), F.lit("grid_mismatch"))
        .when(F.size(differing) > 0, F.lit("differs"))
        .otherwise(F.lit("match"))
    )
    comparable = F.col("b_rp").isNotNull() & F.col("c_rp").isNotNull() & (F.col("b_rp") == F.col("c_rp"))
    return j.select(
        *PAIR, "perspective", "epType", status.alias("status"),
        F.when(comparable, F.size(differing)).otherwise(F.lit(0)).alias("differing_points"),
        F.when(comparable, F.array_join(shown, "; ")).alias("first_points"),
    )


STATISTICS = ("purePremium", "totalStdDev", "cv", "events", "totalRate")


def compare_statistics(stats: DataFrame, pairs: DataFrame, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per pair, perspective and differing statistic; a side without statistics is missing/extra."""
    base, cand = _tag(stats, pairs)
    b = base.select(*PAIR, "perspective", F.struct(*STATISTICS).alias("b"))
    c = cand.select(*PAIR, "perspective", F.struct(*STATISTICS).alias("c"))
    j = b.join(c, [*PAIR, "perspective"], "full")
    entries = F.array_compact(F.array(*[
        F.when(~numbers_match(F.col(f"b.{s}"), F.col(f"c.{s}"), tol), F.struct(
            F.lit(s).alias("field"), F.col(f"b.{s}").cast("double").alias("bv"),
            F.col(f"c.{s}").cast("double").alias("cv"),
        )) for s in STATISTICS
    ]))
    none = F.lit(None)
    lone = F.array(F.struct(none.cast("string").alias("field"), none.cast("double").alias("bv"),
                            none.cast("double").alias("cv")))
    kind = F.when(F.col("c").isNull(), F.lit("missing")).when(F.col("b").isNull(), F.lit("extra")) \
        .otherwise(F.lit("changed"))
    return j.select(
        *PAIR, "perspective", kind.alias("kind"),
        F.explode(F.when(F.col("b").isNull() | F.col("c").isNull(), lone).otherwise(entries)).alias("d"),
    ).select(
        *PAIR, "perspective", "kind", F.col("d.field").alias("field"),
        double_text(F.col("d.bv")).alias("baseline_value"), double_text(F.col("d.cv")).alias("candidate_value"),
    )
