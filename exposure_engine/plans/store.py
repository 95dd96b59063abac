"""Exposure-store jobs: checkpoints 3d and 3e, their reconciliation, and store checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import reconcile as rec
from exposure_engine.operators import store
from exposure_engine.operators.store_checks import BASE_PORTFOLIO_ID, children_checks, reference_checks
from exposure_engine.operators.store_trace import store_differences
from exposure_engine.sources.tables import Tables

P, C = store.DEFAULT_PERIOD, store.DEFAULT_CYCLE


def select_current_stores(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """Exposure databases of one period and cycle type, flagged flood or non-flood."""
    t = Tables(spark, base_dir)
    return store.current_databases(t.edm_portfolio, store.store_filter(period, cycle_type))


def store_policy_totals(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d policy totals per portfolio of the current databases."""
    t = Tables(spark, base_dir)
    totals = store.policy_totals(t.edm_portfolio, t.edm_portacct, t.edm_policy, store.store_filter(period, cycle_type))
    return totals.select(
        "db_name", "PORTNAME", "PolicyCount", "PolicyLimit", "PolicyPremium", "Attachment", "PolicyDeductible"
    )


def store_location_totals(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d location totals per portfolio of the current databases."""
    t = Tables(spark, base_dir)
    totals = store.location_totals(t.edm_portfolio, t.edm_portacct, t.edm_location, store.store_filter(period, cycle_type))
    return totals.select("db_name", "PORTNAME", "DistinctLocations", "LocationRows", "TotalValue", "TotalLimit")


def store_deductibles(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d deductible totals per portfolio of the current databases."""
    t = Tables(spark, base_dir)
    return store.deductible_totals(
        t.edm_portfolio, t.edm_portacct, t.edm_location, store.store_filter(period, cycle_type)
    )


def geocode_summary(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3e per database, portfolio and geocode resolution."""
    t = Tables(spark, base_dir)
    return store.geocode_summary(t.edm_portfolio, t.edm_portacct, t.edm_location, store.store_filter(period, cycle_type))


def geocode_distribution_check(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """Share of each geocode level in a portfolio against the default thresholds."""
    return store.distribution_check(geocode_summary(spark, base_dir, period, cycle_type))


STORE_VS_GEOCODE_MEASURES = ["LocationCount", "Limit", "Value"]


def reconcile_store_vs_geocode(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d location totals against 3e summed over levels, for base portfolios."""
    t = Tables(spark, base_dir)
    db_filter = store.store_filter(period, cycle_type)
    base = t.edm_portfolio.filter(db_filter & (F.col("PORTINFOID") == BASE_PORTFOLIO_ID)).select("db_name", "PORTNAME")
    # One location aggregate and one membership count feed both checkpoints.
    portfolio, portacct, location = t.edm_portfolio, t.edm_portacct, t.edm_location
    shared = store.location_per_account_level(location, db_filter)
    left = store.location_totals(portfolio, portacct, location, db_filter, per_account_level=shared).join(
        base, ["db_name", "PORTNAME"], "left_semi"
    )
    right = (
        store.geocode_summary(portfolio, portacct, location, db_filter, per_account_level=shared)
        .groupBy("db_name", "PORTNAME")
        .agg(F.sum("RiskCount").alias("RiskCount"), F.sum("TIV").alias("TIV"), F.sum("TRV").alias("TRV"))
        .join(base, ["db_name", "PORTNAME"], "left_semi")
    )
    return rec.reconcile(
        left, right, ["db_name", "PORTNAME"], STORE_VS_GEOCODE_MEASURES,
        left_names={"LocationCount": "DistinctLocations", "Limit": "TotalLimit", "Value": "TotalValue"},
        right_names={"LocationCount": "RiskCount", "Limit": "TIV", "Value": "TRV"},
    )


def reconciliation_wide_report(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """The store-vs-geocode reconciliation pivoted to one row per portfolio."""
    long = reconcile_store_vs_geocode(spark, base_dir, period, cycle_type)
    return rec.wide_report(long, ["db_name", "PORTNAME"], STORE_VS_GEOCODE_MEASURES)


def reconciliation_summary(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """Matched and unmatched portfolios of the wide report, by flood segment, with a verdict."""
    return rec.summary(reconciliation_wide_report(spark, base_dir, period, cycle_type))


POLICY_MEASURES = ["PolicyCount", "PolicyLimit", "PolicyPremium", "Attachment", "PolicyDeductible"]


def reconcile_store_periods(
    spark: SparkSession, base_dir: str, prior: str = store.DEFAULT_PRIOR_PERIOD, current: str = P,
    cycle_type: str = C,
) -> DataFrame:
    """Policy totals of each portfolio, prior period against current, per profile."""
    t = Tables(spark, base_dir)

    def side(period: str) -> DataFrame:
        prefix = f"EDM_{period}_{cycle_type}_"
        totals = store.policy_totals(t.edm_portfolio, t.edm_portacct, t.edm_policy, store.period_filter(period, cycle_type))
        return totals.withColumn("profile", F.substr(F.col("db_name"), F.lit(len(prefix) + 1)))

    return rec.reconcile(side(prior), side(current), ["profile", "PORTNAME"], POLICY_MEASURES)


def store_reference_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows whose account or portfolio reference has no parent in the same database."""
    t = Tables(spark, base_dir)
    return reference_checks(t.edm_portfolio, t.edm_portacct, t.edm_account, t.edm_policy, t.edm_location)


def store_children_checks(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """Base portfolio, member and location presence per current database."""
    t = Tables(spark, base_dir)
    dbs = select_current_stores(spark, base_dir, period, cycle_type)
    return children_checks(dbs, t.edm_portfolio, t.edm_portacct, t.edm_location)


def store_control_totals(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d merged per portfolio: eleven measures, flood databases folded and overridden."""
    t = Tables(spark, base_dir)
    return store.store_checkpoint(
        t.edm_portfolio, t.edm_portacct, t.edm_policy, t.edm_location, store.store_filter(period, cycle_type)
    )


def store_commercial_terms(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """3d commercial flood terms: blanket limit and coverage plus wind site deductible."""
    t = Tables(spark, base_dir)
    return store.commercial_terms(
        t.edm_portfolio, t.edm_portacct, t.edm_policy, t.edm_location, store.store_filter(period, cycle_type)
    )


def trace_store_differences(spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C) -> DataFrame:
    """Locations that the exposure store lacks, has besides, or holds with other amounts than the working table."""
    t = Tables(spark, base_dir)
    return store_differences(t.exposure_working, t.edm_portfolio, t.edm_portacct, t.edm_account, t.edm_policy, store.store_filter(period, cycle_type), cycle_type)
