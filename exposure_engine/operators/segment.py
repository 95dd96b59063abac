"""Portfolio segmentation: split a base portfolio's accounts into sub-portfolios.

Accounts of the base portfolio that have a location are matched against an
ordered list of rules in one pass (each account yields the positions of the
rules it matches, then is exploded). New portfolio ids continue after the
database's highest id in rule order; membership ids continue after the
highest membership id, numbered by rule then account.

Dense numbering must not put a whole database into one task. Members are
grouped into ``(db_name, rule, ACCGRPID range)`` buckets; a window numbers
rows inside a bucket, and a running sum over the small table of bucket counts
gives each bucket its offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.text import norm

BASE_PORTFOLIO_ID = 1
ID_BUCKET = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A named account rule.

    ``text`` patterns are substrings of the account's product text (USERTXT1);
    ``unit`` must / ``not_unit`` must not be substrings of its business unit
    (USERTXT2); ``client`` must be a substring of some policy's client name.
    All comparisons are case-insensitive on trimmed text; a NULL text never
    matches, as in SQL ``LIKE``.
    """

    name: str
    text: str | None = None
    unit: str | None = None
    not_unit: str | None = None
    client: str | None = None


# Client-name patterns of the two client sub-portfolios: placeholders, to be given for each cycle.
DEFAULT_CLIENT_PATTERNS = ("client a", "client b")


def default_rules(client_patterns: tuple[str, str] = DEFAULT_CLIENT_PATTERNS) -> tuple[Rule, ...]:
    return (
        Rule("Mobile", text="mobile"),
        Rule("Renters", text="renter"),
        Rule("Condo", text="condo"),
        Rule("Choice", text="choice"),
        Rule("Other", text="other", not_unit="clay"),
        Rule("Client_A", unit="clay", client=client_patterns[0]),
        Rule("Client_B", unit="clay", client=client_patterns[1]),
    )


def _contains(c: str | Column, needle: str) -> Column:
    return F.coalesce(norm(c).contains(needle.strip().lower()), F.lit(False))


def _rule_condition(rule: Rule, client_flag: str | None) -> Column:
    cond = F.lit(True)
    if rule.text is not None:
        cond = cond & _contains("USERTXT1", rule.text)
    if rule.unit is not None:
        cond = cond & _contains("USERTXT2", rule.unit)
    if rule.not_unit is not None:
        cond = cond & F.coalesce(~norm("USERTXT2").contains(rule.not_unit.lower()), F.lit(False))
    if client_flag is not None:
        cond = cond & F.coalesce(F.col(client_flag), F.lit(False))
    return cond


def located_base_accounts(portacct: DataFrame, location: DataFrame, db_filter: Column) -> DataFrame:
    """(db_name, ACCGRPID) of base-portfolio accounts with at least one location."""
    members = portacct.filter(db_filter & (F.col("PORTINFOID") == BASE_PORTFOLIO_ID)).select("db_name", "ACCGRPID")
    located = location.filter(db_filter).select("db_name", "ACCGRPID")
    return members.join(located, ["db_name", "ACCGRPID"], "left_semi").distinct()


def matched_rules(
    candidates: DataFrame, account: DataFrame, policy: DataFrame, rules: tuple[Rule, ...]
) -> DataFrame:
    """(db_name, ACCGRPID, rule_pos) for every rule an account matches; positions start at 1."""
    clients = sorted({r.client for r in rules if r.client})
    flags = {c: f"_client_{i}" for i, c in enumerate(clients)}
    accounts = candidates.join(account.select("db_name", "ACCGRPID", "USERTXT1", "USERTXT2"), ["db_name", "ACCGRPID"])
    if clients:
        per_account = policy.select("db_name", "ACCGRPID", "USERIDTXT1").groupBy("db_name", "ACCGRPID").agg(
            *[F.bool_or(_contains("USERIDTXT1", c)).alias(flags[c]) for c in clients]
        )
        accounts = accounts.join(per_account, ["db_name", "ACCGRPID"], "left")
    positions = F.array_compact(F.array(*[
        F.when(_rule_condition(r, flags.get(r.client)), F.lit(i)) for i, r in enumerate(rules, start=1)
    ]))
    return accounts.select("db_name", "ACCGRPID", F.explode(positions).alias("rule_pos"))


def new_portfolios(databases: DataFrame, portfolio: DataFrame, rules: tuple[Rule, ...], profile: Column) -> DataFrame:
    """(db_name, rule_pos, PORTINFOID, PORTNAME) of every new portfolio, empty ones included."""
    top = portfolio.groupBy("db_name").agg(F.max("PORTINFOID").alias("max_port"))
    names = F.array(*[F.struct(F.lit(i).alias("rule_pos"), F.lit(r.name).alias("rule")) for i, r in
                      enumerate(rules, start=1)])
    return (
        databases.select("db_name", profile.alias("profile"), F.explode(names).alias("r"))
        .join(top, "db_name", "left")
        .select(
            "db_name",
            F.col("r.rule_pos").alias("rule_pos"),
            (F.coalesce(F.col("max_port"), F.lit(0)) + F.col("r.rule_pos")).cast("bigint").alias("PORTINFOID"),
            F.concat(F.col("profile"), F.lit("_"), F.col("r.rule")).alias("PORTNAME"),
        )
    )


def number_members(members: DataFrame, portacct: DataFrame, bucket_size: int = ID_BUCKET) -> DataFrame:
    """Give each (db_name, rule_pos, ACCGRPID) a membership id after the database's maximum.

    Ids are dense and ordered by rule position, then account id.
    """
    top = portacct.groupBy("db_name").agg(F.max("PORTACCTID").alias("max_acct"))
    rows = members.withColumn("bucket", F.floor(F.col("ACCGRPID") / F.lit(bucket_size)))
    within = Window.partitionBy("db_name", "rule_pos", "bucket").orderBy("ACCGRPID")
    numbered = rows.withColumn("k", F.row_number().over(within))
    # Bucket sizes come from the numbered rows, which are already partitioned by
    # bucket: the members are shuffled once.
    counts = numbered.groupBy("db_name", "rule_pos", "bucket").agg(F.max("k").alias("n"))
    running = Window.partitionBy("db_name").orderBy("rule_pos", "bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "db_name", "rule_pos", "bucket", (F.sum("n").over(running) - F.col("n")).alias("offset")
    )
    return (
        numbered.join(offsets, ["db_name", "rule_pos", "bucket"])
        .join(top, "db_name", "left")
        .select(
            "db_name", "rule_pos", "ACCGRPID",
            (F.coalesce(F.col("max_acct"), F.lit(0)) + F.col("offset") + F.col("k")).cast("bigint")
            .alias("PORTACCTID"),
        )
    )


def inception_sides(candidates: DataFrame, policy: DataFrame, cutoff) -> DataFrame:
    """(db_name, ACCGRPID, side): 'before' / 'after' when any policy incepts before / on-or-after ``cutoff``."""
    d = F.col("INCEPTDATE")
    flags = policy.join(candidates, ["db_name", "ACCGRPID"], "left_semi").groupBy("db_name", "ACCGRPID").agg(
        F.bool_or(d < F.lit(cutoff)).alias("b"), F.bool_or(d >= F.lit(cutoff)).alias("a")
    )
    sides = F.array_compact(F.array(
        F.when(F.coalesce(F.col("b"), F.lit(False)), F.lit("before")),
        F.when(F.coalesce(F.col("a"), F.lit(False)), F.lit("after")),
    ))
    return flags.select("db_name", "ACCGRPID", F.explode(sides).alias("side"))
