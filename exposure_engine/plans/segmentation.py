"""Sub-portfolio jobs over the exposure store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import rule_sets
from exposure_engine.operators import segment as seg
from exposure_engine.operators import store
from exposure_engine.sources.tables import Tables

P, C = store.DEFAULT_PERIOD, store.DEFAULT_CYCLE
DEFAULT_CUTOFF = dt.date(2024, 1, 1)


def _profile(period: str, cycle_type: str):
    """Profile part of a database name ``EDM_<period>_<cycle>_<profile>``."""
    marker = f"{period}_{cycle_type}_"
    return F.substring_index(F.col("db_name"), marker, -1)


def _plan(t: Tables, period: str, cycle_type: str, rules):
    db_filter = store.store_filter(period, cycle_type)
    dbs = t.edm_portfolio.filter(db_filter).select("db_name").distinct()
    ports = seg.new_portfolios(dbs, t.edm_portfolio.filter(db_filter), rules, _profile(period, cycle_type))
    candidates = seg.located_base_accounts(t.edm_portacct, t.edm_location, db_filter)
    matched = seg.matched_rules(candidates, t.edm_account.filter(db_filter), t.edm_policy.filter(db_filter), rules)
    members = seg.number_members(matched, t.edm_portacct.filter(db_filter))
    return ports, members


def create_sub_portfolios(
    spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C,
    client_patterns: tuple[str, str] = seg.DEFAULT_CLIENT_PATTERNS,
) -> DataFrame:
    """New membership rows (db_name, PORTINFOID, PORTNAME, PORTACCTID, ACCGRPID)."""
    t = Tables(spark, base_dir)
    ports, members = _plan(t, period, cycle_type, seg.default_rules(client_patterns))
    return members.join(ports, ["db_name", "rule_pos"]).select(
        "db_name", "PORTINFOID", "PORTNAME", "PORTACCTID", "ACCGRPID"
    )


def sub_portfolio_summary(
    spark: SparkSession, base_dir: str, period: str = P, cycle_type: str = C,
    client_patterns: tuple[str, str] = seg.DEFAULT_CLIENT_PATTERNS,
) -> DataFrame:
    """Accounts and memberships per new sub-portfolio, empty ones included."""
    t = Tables(spark, base_dir)
    ports, members = _plan(t, period, cycle_type, seg.default_rules(client_patterns))
    counts = members.groupBy("db_name", "rule_pos").agg(
        F.count_distinct("ACCGRPID").alias("Accounts"), F.count_distinct("PORTACCTID").alias("Memberships")
    )
    return ports.join(counts, ["db_name", "rule_pos"], "left").select(
        "db_name", "PORTNAME",
        F.coalesce(F.col("Accounts"), F.lit(0)).cast("bigint").alias("Accounts"),
        F.coalesce(F.col("Memberships"), F.lit(0)).cast("bigint").alias("Memberships"),
    )


def segment_by_inception(
    spark: SparkSession, base_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, period: str = P, cycle_type: str = C
) -> DataFrame:
    """Base-portfolio accounts by policy inception before / on-or-after the cut-off."""
    t = Tables(spark, base_dir)
    db_filter = store.store_filter(period, cycle_type)
    candidates = seg.located_base_accounts(t.edm_portacct, t.edm_location, db_filter)
    return seg.inception_sides(candidates, t.edm_policy.filter(db_filter), cutoff)


def segment_by_rule_sets(spark: SparkSession, base_dir: str, rules: DataFrame | None = None, period: str = P, cycle_type: str = C) -> DataFrame:
    """New membership rows like ``create_sub_portfolios``, by each profile's own rules.

    ``rules`` has the columns ``rule_sets.RULES``, for instance read from a file; by default example rules apply.
    """
    t = Tables(spark, base_dir)
    db_filter = store.store_filter(period, cycle_type)
    rules = rule_sets.example_rules(spark, DEFAULT_CUTOFF) if rules is None else rules
    databases = t.edm_portfolio.filter(db_filter).select("db_name", _profile(period, cycle_type).alias("profile")).distinct()
    candidates = seg.located_base_accounts(t.edm_portacct, t.edm_location, db_filter).join(databases, "db_name")
    accounts = candidates.join(t.edm_account.select("db_name", "ACCGRPID", "USERTXT1", "USERTXT2"), ["db_name", "ACCGRPID"])
    members = seg.number_members(rule_sets.matched_rules(accounts, t.edm_policy.filter(db_filter), rules), t.edm_portacct.filter(db_filter))
    ports = rule_sets.new_portfolios(databases, t.edm_portfolio.filter(db_filter), rules)
    return members.join(ports, ["db_name", "rule_pos"]).select("db_name", "PORTINFOID", "PORTNAME", "PORTACCTID", "ACCGRPID")


class SubPortfoliosExist(RuntimeError):
    """Sub-portfolios of these names are already in the store."""


def apply_sub_portfolios(
    spark: SparkSession, base_dir: str, out_dir: str, period: str = P, cycle_type: str = C,
    client_patterns: tuple[str, str] = seg.DEFAULT_CLIENT_PATTERNS, created_at=None,
) -> dict[str, str]:
    """Write a new snapshot of the portfolio and membership tables with the sub-portfolios appended.

    Refuses (raises ``SubPortfoliosExist``) when any new name already exists in
    its database. Also writes the advanced id seeds (highest portfolio and
    membership id per database). The input tables are never overwritten.
    """
    t = Tables(spark, base_dir)
    ports, members = _plan(t, period, cycle_type, seg.default_rules(client_patterns))
    clash = ports.join(t.edm_portfolio.select("db_name", "PORTNAME"), ["db_name", "PORTNAME"], "left_semi")
    if clash.limit(1).count():
        raise SubPortfoliosExist("sub-portfolios already exist; remove them before segmenting again")
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    new_ports = ports.select(
        "db_name", "PORTINFOID", F.col("PORTNAME").alias("PORTNUM"), "PORTNAME", stamp.alias("CREATEDATE"),
        F.lit("Sub-portfolio").alias("DESCRIPT"),
    )
    new_members = members.join(ports, ["db_name", "rule_pos"]).select("db_name", "PORTACCTID", "PORTINFOID", "ACCGRPID")
    portfolio = t.edm_portfolio.unionByName(new_ports)
    portacct = t.edm_portacct.unionByName(new_members)
    paths = {"edm_portfolio": f"{out_dir}/edm_portfolio.parquet", "edm_portacct": f"{out_dir}/edm_portacct.parquet",
             "seeds": f"{out_dir}/seeds.parquet"}
    portfolio.write.mode("errorifexists").parquet(paths["edm_portfolio"])
    portacct.write.mode("errorifexists").parquet(paths["edm_portacct"])
    written_ports = spark.read.parquet(paths["edm_portfolio"])
    written_members = spark.read.parquet(paths["edm_portacct"])
    seeds = written_ports.groupBy("db_name").agg(F.max("PORTINFOID").alias("portinfo_seed")).join(
        written_members.groupBy("db_name").agg(F.max("PORTACCTID").alias("portacct_seed")), "db_name", "left"
    )
    seeds.write.mode("errorifexists").parquet(paths["seeds"])
    return paths
