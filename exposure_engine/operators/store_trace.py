"""Which locations make the exposure store differ from the working table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.operators.segment import BASE_PORTFOLIO_ID
from exposure_engine.operators.store import current_databases
from exposure_engine.operators.working_totals import TOTAL, WORKING_TOTAL_PROFILES, profile_condition


def expected_locations(working: DataFrame) -> DataFrame:
    """(profile, LocationID, limit, premium) of the working rows of each non-flood profile; copies count once."""
    profiles = F.array_compact(F.array(*(F.when(profile_condition(*p), F.lit(p[0])) for p in WORKING_TOTAL_PROFILES)))
    amounts = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(name) for c, name in (("PolicyLimit", "limit"), ("PolicyPremium", "premium"))]
    rows = working.select("LocationID", *amounts, F.explode(profiles).alias("profile"))
    return rows.groupBy("profile", "LocationID").agg(F.max("limit").alias("limit"), F.max("premium").alias("premium"))


def stored_locations(portacct: DataFrame, account: DataFrame, policy: DataFrame) -> DataFrame:
    """(db_name, LocationID, limit, premium) of the accounts in the base portfolios, by account number."""
    key = ["db_name", "ACCGRPID"]
    members = portacct.where(F.col("PORTINFOID") == BASE_PORTFOLIO_ID).select(*key).distinct()
    terms = policy.groupBy(*key).agg(F.sum("BLANLIMAMT").alias("limit"), F.sum("BLANPREAMT").alias("premium"))
    accounts = account.join(members, key, "left_semi").join(terms, key, "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c)
    return accounts.groupBy("db_name", F.col("ACCGRPNUM").alias("LocationID")).agg(total("limit"), total("premium"))


def store_differences(working: DataFrame, portfolio: DataFrame, portacct: DataFrame, account: DataFrame, policy: DataFrame, db_filter: Column, cycle_type: str) -> DataFrame:
    """One row for each location that a store lacks (``missing``), has besides (``extra``) or holds with another limit or premium (``changed``).

    The profile of a database is what follows the cycle type in its name. Flood databases and unknown profiles are left out.
    """
    names = [name for name, *_ in WORKING_TOTAL_PROFILES]
    profile = F.substring_index("db_name", f"{cycle_type}_", -1)
    databases = current_databases(portfolio, db_filter).where("NOT is_flood").select("db_name", profile.alias("profile")).where(F.col("profile").isin(names))
    expected = expected_locations(working).join(databases, "profile").select("db_name", "LocationID", F.struct("limit", "premium").alias("expected"))
    found = stored_locations(portacct.where(db_filter), account.where(db_filter), policy.where(db_filter)).join(databases, "db_name", "left_semi")
    both = expected.join(found.select("db_name", "LocationID", F.struct("limit", "premium").alias("found")), ["db_name", "LocationID"], "full")
    kind = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    amounts = [F.col(f"{side}.{amount}").alias(f"{side}_{amount}") for amount in ("limit", "premium") for side in ("expected", "found")]
    return both.where(~F.col("expected").eqNullSafe(F.col("found"))).select("db_name", "LocationID", kind.alias("kind"), *amounts)
