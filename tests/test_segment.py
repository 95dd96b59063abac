"""Sub-portfolio segmentation: dense ids against a brute-force numbering, rules on hand-built accounts."""

import datetime as dt
import random

from exposure_engine.operators import rule_sets
from exposure_engine.operators import segment as seg
from exposure_engine.plans import segmentation


def test_bucketed_numbering_equals_global_row_number(spark):
    rng = random.Random(7)
    members = [("DB1", rng.randint(1, 7), rng.randint(1, 5000)) for _ in range(400)]
    members += [("DB2", rng.randint(1, 7), rng.randint(1, 50)) for _ in range(30)]
    members = sorted(set(members))
    df = spark.createDataFrame(members, "db_name string, rule_pos int, ACCGRPID long")
    portacct = spark.createDataFrame([("DB1", 100, 1, 1), ("DB2", 7, 1, 1)],
                                     "db_name string, PORTACCTID long, PORTINFOID long, ACCGRPID long")
    got = {(r.db_name, r.rule_pos, r.ACCGRPID): r.PORTACCTID
           for r in seg.number_members(df, portacct, bucket_size=64).collect()}
    expected = {}
    for db, start in (("DB1", 100), ("DB2", 7)):
        rows = sorted((m for m in members if m[0] == db), key=lambda m: (m[1], m[2]))
        for i, m in enumerate(rows, start=1):
            expected[m] = start + i
    assert got == expected


def test_rules_on_made_up_accounts(spark):
    # Made-up account and policy texts.
    accounts = spark.createDataFrame([
        ("DB", 1, " MOBILE Home ", "Home"), ("DB", 2, "Other Seasonal", "clay "), ("DB", 3, "Other Dwelling", None),
        ("DB", 4, "Other Dwelling", "Prop"), ("DB", 5, "Condo renter", "Home"), ("DB", 6, "HO", "CLAY"),
    ], "db_name string, ACCGRPID long, USERTXT1 string, USERTXT2 string")
    policies = spark.createDataFrame([
        ("DB", 1, 6, "Acme Homes LLC"), ("DB", 2, 6, None), ("DB", 3, 2, "First Mortgage"),
    ], "db_name string, POLICYID long, ACCGRPID long, USERIDTXT1 string")
    candidates = accounts.select("db_name", "ACCGRPID")
    rules = seg.default_rules(("mortgage", "homes"))
    got = sorted((r.ACCGRPID, rules[r.rule_pos - 1].name)
                 for r in seg.matched_rules(candidates, accounts, policies, rules).collect())
    # 2: client text matches but the "other" rule excludes Clay; 3: NULL unit matches no unit rule
    assert got == [(1, "Mobile"), (2, "Client_A"), (4, "Other"), (5, "Condo"), (5, "Renters"), (6, "Client_B")]


def test_each_profile_has_rules_of_its_own(spark, small_dir):
    # Made-up account and policy texts.
    accounts = spark.createDataFrame([
        ("A", 1, "P", " MOBILE Home ", "Home"), ("A", 2, "P", "Other", "clay "), ("A", 3, "P", "Other", None), ("B", 1, "Q", "mobile", "Home"), ("B", 2, "Q", None, "Home"), ("C", 1, "R", "mobile", "Home"),
    ], "db_name string, ACCGRPID long, profile string, USERTXT1 string, USERTXT2 string")
    day = lambda year: dt.date(year, 1, 1)
    policies = spark.createDataFrame([("A", 2, "Acme HOMES", day(2024)), ("A", 2, "x", day(2020)), ("B", 1, None, day(2023)), ("B", 2, "y", None), ("B", 2, "homes", day(2025))],
                                     "db_name string, ACCGRPID long, USERIDTXT1 string, INCEPTDATE date")
    rule = lambda profile, n, name, text=None, unit=None, not_unit=None, client=None, before=None, since=None: (profile, n, name, text, unit, not_unit, client, before, since)
    rules = spark.createDataFrame([
        rule("P", 1, "Mobile", "Mobile "), rule("P", 2, "Other", "other", not_unit="clay"), rule("P", 3, "Clay", unit="clay", client="homes"), rule("P", 4, "Clay old", unit="clay", client="homes", before=day(2021)),
        rule("Q", 1, "Old", before=day(2024)), rule("Q", 2, "New", since=day(2024)), rule("Q", 3, "All"),
    ], rule_sets.RULES)
    got = sorted(map(tuple, rule_sets.matched_rules(accounts, policies, rules).collect()))
    # A2 has a policy of the client and an old one, but none that is both; a NULL unit isn't known to be free of "clay".
    assert got == [("A", 1, 1), ("A", 2, 3), ("B", 1, 1), ("B", 1, 3), ("B", 2, 2), ("B", 2, 3)]
    same = [("USEQ", i, r.name, r.text, r.unit, r.not_unit, r.client, None, None) for i, r in enumerate(seg.default_rules(), 1)]
    by_table = segmentation.segment_by_rule_sets(spark, small_dir, spark.createDataFrame(same, rule_sets.RULES))
    by_plan = segmentation.create_sub_portfolios(spark, small_dir).where("db_name LIKE '%USEQ'")
    assert sorted(map(tuple, by_table.collect())) == sorted(map(tuple, by_plan.collect()))
