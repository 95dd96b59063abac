"""Integrity checks of the exposure store.

Each check is an anti join or a grouped count within ``db_name``; the output
is one violation row per offending child row or database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


REF_MISSING_PARENT = "REF-001"


def _orphans(child: DataFrame, tbl: str, row_key: str, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    parents = parent.select("db_name", F.col(parent_key).alias(col)).distinct()
    return child.join(parents, ["db_name", col], "left_anti").select(
        "db_name",
        F.lit(tbl).alias("tbl"),
        F.col(row_key).cast("bigint").alias("row_key"),
        F.lit(col).alias("col"),
        F.lit(REF_MISSING_PARENT).alias("code"),
        F.col(col).cast("bigint").alias("value"),
    )


def reference_checks(
    portfolio: DataFrame, portacct: DataFrame, account: DataFrame, policy: DataFrame, location: DataFrame
) -> DataFrame:
    """Rows whose account or portfolio reference has no parent in the same database."""
    return (
        _orphans(portacct, "edm_portacct", "PORTACCTID", "ACCGRPID", account, "ACCGRPID")
        .unionByName(_orphans(portacct, "edm_portacct", "PORTACCTID", "PORTINFOID", portfolio, "PORTINFOID"))
        .unionByName(_orphans(policy, "edm_policy", "POLICYID", "ACCGRPID", account, "ACCGRPID"))
        .unionByName(_orphans(location, "edm_location", "LOCID", "ACCGRPID", account, "ACCGRPID"))
    )


BASE_PORTFOLIO_ID = 1


def children_checks(
    databases: DataFrame, portfolio: DataFrame, portacct: DataFrame, location: DataFrame
) -> DataFrame:
    """Per database: exactly one base portfolio, members in it, and locations for them.

    ``BUS-001`` when the database does not have exactly one base portfolio;
    ``EMPTY-PORT`` when the base portfolio has no member; ``NO-LOC`` when it has
    members but none has a location; ``WARN-NOLOC`` reports members without a
    location.
    """
    dbs = databases.select("db_name")
    base_count = (
        portfolio.filter(F.col("PORTINFOID") == BASE_PORTFOLIO_ID)
        .groupBy("db_name").agg(F.count(F.lit(1)).alias("bases"))
    )
    members = (
        portacct.filter(F.col("PORTINFOID") == BASE_PORTFOLIO_ID)
        .join(dbs, "db_name", "left_semi")
        .select("db_name", "ACCGRPID").distinct()
    )
    located = location.join(dbs, "db_name", "left_semi").select("db_name", "ACCGRPID").distinct()
    member_stats = (
        members.join(located.withColumn("has_loc", F.lit(True)), ["db_name", "ACCGRPID"], "left")
        .groupBy("db_name")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("has_loc").isNull()).alias("no_loc"))
    )
    per_db = dbs.join(base_count, "db_name", "left").join(member_stats, "db_name", "left")
    bases = F.coalesce(F.col("bases"), F.lit(0))
    accounts = F.coalesce(F.col("accounts"), F.lit(0))
    no_loc = F.coalesce(F.col("no_loc"), F.lit(0))
    checks = F.array(
        F.when(bases != 1, F.struct(F.lit("BUS-001").alias("code"), F.lit("ERROR").alias("severity"),
                                    bases.cast("bigint").alias("n"))),
        F.when((bases >= 1) & (accounts == 0), F.struct(F.lit("EMPTY-PORT").alias("code"),
                                                        F.lit("ERROR").alias("severity"), F.lit(0).cast("bigint").alias("n"))),
        F.when((accounts > 0) & (no_loc == accounts), F.struct(F.lit("NO-LOC").alias("code"),
                                                               F.lit("ERROR").alias("severity"), accounts.cast("bigint").alias("n"))),
        F.when(no_loc > 0, F.struct(F.lit("WARN-NOLOC").alias("code"), F.lit("WARNING").alias("severity"),
                                    no_loc.cast("bigint").alias("n"))),
    )
    return per_db.select("db_name", F.inline(F.array_compact(checks)))
