"""Sub-portfolios by rules that are rows of a table, with a set of rules for each profile.

A new profile or rule is a new row; the code and the plan stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.functions.text import norm

# Rules of a profile apply in the order of ``position``. Texts must be contained in the account's product text, business unit or some policy's
# client name; ``not_unit`` must not. A policy must also incept before ``before`` and not before ``since``. NULL asks for nothing.
RULES = "profile string, position int, name string, text string, unit string, not_unit string, client string, before date, since date"
KEY = ["db_name", "ACCGRPID"]
BY_PRODUCT = (("Mobile", "mobile"), ("Renters", "renter"), ("Condo", "condo"), ("Choice", "choice"))


def example_rules(spark: SparkSession, cutoff: dt.date) -> DataFrame:
    """Rule sets of two profiles: earthquake accounts by product, fire-following accounts also by lender and inception."""
    rows = [("USEQ", i, name, text, None, None, None, None, None) for i, (name, text) in enumerate(BY_PRODUCT, 1)]
    rows += [("USFF", 1, "Lender", "lender", None, None, None, None, None), ("USFF", 2, "Old", None, None, None, None, cutoff, None), ("USFF", 3, "New", None, None, None, None, None, cutoff)]
    rows += [("USFF", i, name, text, None, None, None, None, None) for i, (name, text) in enumerate(BY_PRODUCT, 4)]
    return spark.createDataFrame([*rows, ("USFF", 8, "Other", "other", None, "clay", None, None, None)], RULES)


def holds(text: str | Column, part: str) -> Column:
    """Whether the trimmed text holds the rule's part, in any case. NULL text holds nothing, and a NULL part asks for nothing."""
    return F.col(part).isNull() | F.coalesce(norm(text).contains(norm(part)), F.lit(False))


def matched_rules(accounts: DataFrame, policy: DataFrame, rules: DataFrame) -> DataFrame:
    """(db_name, ACCGRPID, rule_pos) for every rule of its profile that an account (db_name, ACCGRPID, profile, USERTXT1, USERTXT2) meets."""
    excluded = F.col("not_unit").isNotNull() & ~F.coalesce(~norm("USERTXT2").contains(norm("not_unit")), F.lit(False))
    met = accounts.join(rules.withColumnRenamed("position", "rule_pos"), "profile").where(holds("USERTXT1", "text") & holds("USERTXT2", "unit") & ~excluded)
    asks_policy = F.coalesce(F.col("client"), F.col("before").cast("string"), F.col("since").cast("string")).isNotNull()
    policies = policy.select(*(F.col(c).alias(f"_{c}") for c in KEY), "USERIDTXT1", "INCEPTDATE")
    dated = F.coalesce(F.col("INCEPTDATE") < F.col("before"), F.col("before").isNull()) & F.coalesce(F.col("INCEPTDATE") >= F.col("since"), F.col("since").isNull())
    same = (F.col("db_name") == F.col("_db_name")) & (F.col("ACCGRPID") == F.col("_ACCGRPID")) & holds("USERIDTXT1", "client") & dated
    by_policy = met.where(asks_policy).join(policies, same, "left_semi")
    return met.where(~asks_policy).unionByName(by_policy).select(*KEY, "rule_pos").distinct()


def new_portfolios(databases: DataFrame, portfolio: DataFrame, rules: DataFrame) -> DataFrame:
    """(db_name, rule_pos, PORTINFOID, PORTNAME) for every rule of each database (db_name, profile), also if no account meets it."""
    top = portfolio.groupBy("db_name").agg(F.max("PORTINFOID").alias("top"))
    return databases.join(rules, "profile").join(top, "db_name", "left").select(
        "db_name", F.col("position").alias("rule_pos"), (F.coalesce("top", F.lit(0)) + F.col("position")).cast("long").alias("PORTINFOID"), F.concat_ws("_", "profile", "name").alias("PORTNAME"))
