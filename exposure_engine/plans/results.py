"""Model-result jobs: pair loading, event-loss comparison, pass/fail and scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from exposure_engine.operators import loss_diff as ld
from exposure_engine.operators import result_checks as checks
from exposure_engine.session import materialize
from exposure_engine.sources.pairs import accepted_pairs, load_pairs
from exposure_engine.sources.tables import Tables

DIFF_COLUMNS = [*ld.PAIR, "perspective", "eventId", "kind", "field", "baseline_value", "candidate_value"]
QUICK_CHECK_EVENTS = 500


def load_analysis_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-entered pairs with parsed ids, acceptance and rejection reason."""
    return load_pairs(Tables(spark, base_dir).analysis_pairs)


def _event_diffs(spark: SparkSession, base_dir: str, tol: Tolerance, sample: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    pairs = accepted_pairs(load_pairs(t.analysis_pairs))
    fields = ld.ELT_NUMERIC + ld.ELT_TEXT
    aligned = ld.align(t.event_losses, pairs, ld.ELT_KEY, fields)
    if sample is not None:
        aligned = ld.first_events(aligned, sample)
    return ld.differences(aligned, ld.ELT_KEY, ld.ELT_NUMERIC, ld.ELT_TEXT, tol)


def compare_event_losses(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Missing, extra and changed events of every accepted pair over whole tables."""
    return _event_diffs(spark, base_dir, tol).select(*DIFF_COLUMNS)


def compare_period_losses(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Missing, extra and changed period losses of every accepted pair.

    An event counts once for each period, event date and loss date, so a moved loss date gives one missing and one extra row.
    """
    t = Tables(spark, base_dir)
    aligned = ld.align(t.period_losses, accepted_pairs(load_pairs(t.analysis_pairs)), ld.PLT_KEY, ld.PLT_NUMERIC + ld.PLT_TEXT)
    diffs = ld.differences(aligned, ld.PLT_KEY, ld.PLT_NUMERIC, ld.PLT_TEXT, tol)
    return diffs.select(*ld.PAIR, "perspective", *ld.PLT_KEY, "kind", "field", "baseline_value", "candidate_value")


def compare_event_losses_sampled(
    spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE, events: int = QUICK_CHECK_EVENTS
) -> DataFrame:
    """Quick check: the baseline's lowest ``events`` event ids per pair and perspective only."""
    return _event_diffs(spark, base_dir, tol, sample=events).select(*DIFF_COLUMNS)


def largest_event_loss_difference(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Largest absolute numeric change per pair and perspective, with its percentage."""
    return ld.largest_difference(_event_diffs(spark, base_dir, tol))


def validate_analysis_pairs(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Pass/fail of the event-loss comparison per accepted pair and perspective."""
    t = Tables(spark, base_dir)
    pairs = accepted_pairs(load_pairs(t.analysis_pairs))
    return ld.pair_outcomes(pairs, t.event_losses, _event_diffs(spark, base_dir, tol))


def results_scorecard(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per pair with a cell per perspective and an overall pass flag."""
    return ld.scorecard(validate_analysis_pairs(spark, base_dir, tol))


def _pairs(t: Tables) -> DataFrame:
    return accepted_pairs(load_pairs(t.analysis_pairs))


def exceedance_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence exceedance curve of every analysis and perspective at standard return periods."""
    from exposure_engine.operators import loss_curves as lc

    return lc.occurrence_curves(lc.latest_events(Tables(spark, base_dir).event_losses))


def compare_ep_curves(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Baseline against candidate exceedance curves per pair, perspective and curve type."""
    from exposure_engine.operators import loss_curves as lc

    t = Tables(spark, base_dir)
    curves = lc.occurrence_curves(lc.latest_events(t.event_losses))
    return lc.compare_curves(curves, _pairs(t), tol)


def compare_statistics_and_settings(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Baseline against candidate portfolio statistics per pair and perspective (differing fields only)."""
    from exposure_engine.operators import loss_curves as lc

    t = Tables(spark, base_dir)
    stats = lc.portfolio_statistics(lc.latest_events(t.event_losses))
    return lc.compare_statistics(stats, _pairs(t), tol)


def write_validation_reports(
    spark: SparkSession, base_dir: str, out_dir: str, tol: Tolerance = DEFAULT_TOLERANCE
) -> dict[str, str]:
    """Write the pair lists, the scorecard with its pass rate and the nested failure samples."""
    from exposure_engine.sources.reports import write_failures, write_pairs, write_scorecard

    t = Tables(spark, base_dir)
    pairs = load_pairs(t.analysis_pairs)
    diffs = _event_diffs(spark, base_dir, tol)
    outcomes = ld.pair_outcomes(accepted_pairs(pairs), t.event_losses, diffs)
    paths = write_pairs(pairs, out_dir)
    paths["scorecard"] = write_scorecard(ld.scorecard(outcomes), out_dir)
    paths["failures"] = write_failures(diffs, outcomes, out_dir)
    return paths


def compare_analysis_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings that differ between the analyses of each workbook pair."""
    t = Tables(spark, base_dir)
    return checks.compare_settings(t.config_rows, t.platform_catalogue)


def compare_losses_by_position(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Period losses of baseline and candidate row by row, in the order they were exported."""
    t = Tables(spark, base_dir)
    return checks.compare_by_position(t.period_losses, _pairs(t), ("eventId", "periodId", *ld.PLT_NUMERIC), ld.PLT_TEXT, tol=tol)


def validate_analysis_results(spark: SparkSession, base_dir: str, tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """One verdict for each accepted pair over settings, statistics, exceedance curves, event losses and period losses."""
    t = Tables(spark, base_dir)
    pairs = materialize(_pairs(t).select(*ld.PAIR).distinct(), "pairs")
    found = {
        "settings": checks.compare_result_settings(t.event_losses, pairs),
        "statistics": compare_statistics_and_settings(spark, base_dir, tol),
        "curves": compare_ep_curves(spark, base_dir, tol).where("status <> 'match'"),
        "event_losses": compare_event_losses(spark, base_dir, tol),
        "period_losses": compare_period_losses(spark, base_dir, tol),
    }
    losses = {name: t.period_losses if name == "period_losses" else t.event_losses for name in found}
    return checks.verdicts(pairs, losses, found)
