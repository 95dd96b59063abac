"""Control-total checkpoints: round trips through written files, brute force, reconciliation properties."""

import decimal
import os

import pandas as pd
from pyspark.sql import functions as F

from exposure_engine.operators import file_totals as ft
from exposure_engine.operators import reconcile as rec
from exposure_engine.operators import working_totals as wt
from exposure_engine.operators.extract import account_file, location_file
from exposure_engine.plans import checkpoints
from exposure_engine.plans.exposure import extract_import_files
from exposure_engine.sources.import_files import import_file_name, import_file_path, read_import_file, write_import_file
from exposure_engine.sources.tables import Tables

D = decimal.Decimal


def test_file_totals_equal_totals_of_files_read_back(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    w = t.exposure_working
    for profile in ("USEQ", "CBHU"):
        acc, loc = account_file(w, profile), location_file(w, profile)
        write_import_file(acc, os.path.join(scratch, f"{profile}_a"))
        write_import_file(loc, os.path.join(scratch, f"{profile}_l"))
        acc_back = read_import_file(spark, os.path.join(scratch, f"{profile}_a"), acc.schema)
        loc_back = read_import_file(spark, os.path.join(scratch, f"{profile}_l"), loc.schema)
        from_files = sorted(map(tuple, ft.file_totals(profile, acc_back, loc_back, t.product_group_lookup).collect()))
        in_plan = ft.file_totals(profile, acc, loc, t.product_group_lookup).collect()
        assert from_files == sorted(map(tuple, in_plan))


def test_a_row_lost_from_a_written_file_is_reported(spark, odd_dir, scratch):
    scratch = os.path.join(scratch, "files")
    extract_import_files(spark, odd_dir, scratch, profiles=checkpoints.FILE_TOTAL_PROFILES + checkpoints.FLOOD_TOTAL_PROFILES)
    status = lambda: {(r.ExposureGroup, r.measure): r.Status for r in checkpoints.reconcile_working_vs_files(spark, odd_dir, scratch).collect()}
    before = status()
    path = import_file_path(scratch, import_file_name("202512", "USEQ", "Account", cycle_type="Quarterly"))
    accounts = read_import_file(spark, path).toPandas()
    lost = accounts[accounts.POLICYUSERTXT1.notna() & (accounts.USERTXT2 == "Clay")].iloc[0]
    group = f"USEQ_{lost.POLICYUSERTXT1}"
    assert before[group, "PolicyCount"] == "MATCH"
    write_import_file(spark.createDataFrame(accounts.drop(lost.name).astype(object).where(lambda x: x.notna(), None), ", ".join(f"`{c}` string" for c in accounts.columns)), path, "overwrite")
    after = status()
    assert after[group, "PolicyCount"] in ("MISMATCH", "MISSING")
    assert {g for g, _ in before.keys() | after.keys() if any(before.get((g, m)) != after.get((g, m)) for m in wt.CONTROL_MEASURES)} == {group}


def test_other_flood_working_totals_brute_force(spark, odd_dir):
    w = pd.read_parquet(os.path.join(odd_dir, "exposure_working.parquet"))
    sub = w[w.OTHER_FLOOD_IND.str.strip().str.lower().eq("y").fillna(False)]
    lender_cb = sub.QEM_Product_Group.str.strip().str.lower().eq("lender placed").fillna(False) & \
        sub.State.str.strip().str.lower().isin(["pr", "vi", "gu"])
    label = ("USFL_Other_" + sub.QEM_Product_Group.where(~lender_cb, "Other_CB").fillna("\0")).where(
        lender_cb | sub.QEM_Product_Group.notna(), None)
    expected = {}
    for g, rows in sub.groupby(label, dropna=False):
        prem = [x for x in rows.PolicyPremium if x is not None]
        expected[None if g is None or (isinstance(g, float)) else g] = (len(rows), sum(prem) if prem else None)
    got = {r.ExposureGroup: (r.PolicyCount, r.PolicyPremium)
           for r in wt.working_totals_other(Tables(spark, odd_dir).exposure_working).collect()}
    assert got == expected


def test_reconcile_properties(spark):
    left = spark.createDataFrame(
        [("G1", D("10.00"), 3), ("G2", D("5.00"), 1), ("G3", None, 2)], "ExposureGroup string, a decimal(18,2), n bigint"
    )
    same = rec.reconcile(left, left, ["ExposureGroup"], ["a", "n"]).collect()
    # a table agrees with itself, except where a value is missing (NULL never equals)
    assert {(r.ExposureGroup, r.measure): r.Status for r in same} == {
        ("G1", "a"): "MATCH", ("G1", "n"): "MATCH", ("G2", "a"): "MATCH", ("G2", "n"): "MATCH",
        ("G3", "a"): "MISMATCH", ("G3", "n"): "MATCH",
    }
    right = left.filter("ExposureGroup != 'G2'").withColumn(
        "a", F.when(F.col("ExposureGroup") == "G1", F.col("a") + 1).otherwise(F.col("a"))
    )
    out = {(r.ExposureGroup, r.measure): (r.Status, r.Diff) for r in
           rec.reconcile(left, right, ["ExposureGroup"], ["a", "n"]).collect()}
    assert out[("G1", "a")] == ("MISMATCH", D("1.00"))
    assert out[("G1", "n")] == ("MATCH", D("0.00"))
    assert out[("G2", "a")][0] == "MISSING" and out[("G2", "n")][0] == "MISSING"
    wide = {r.ExposureGroup: r.Status for r in rec.wide_report(
        rec.reconcile(left, right, ["ExposureGroup"], ["a", "n"]).withColumn("db_name", F.lit("EDM_x_USFL")),
        ["ExposureGroup"], ["a", "n"]).collect()}
    assert wide == {"G1": "MISMATCH", "G2": "MISSING", "G3": "MISMATCH"}


def test_summary_has_all_segments_even_when_empty(spark):
    empty = spark.createDataFrame([], "db_name string, PORTNAME string, Status string")
    rows = {r.segment: (r.matched, r.unmatched, r.passed) for r in rec.summary(empty).collect()}
    assert rows == {"flood": (0, 0, True), "non_flood": (0, 0, True), "all": (0, 0, True)}


def test_store_checkpoint_agrees_with_its_parts(spark, odd_dir):
    from exposure_engine.operators import store

    t = Tables(spark, odd_dir)
    dbf = store.store_filter() & ~F.col("db_name").contains("USFL")
    merged = {(r.db_name, r.PORTNAME): r for r in store.store_checkpoint(
        t.edm_portfolio, t.edm_portacct, t.edm_policy, t.edm_location, store.store_filter()).collect()}
    for r in store.policy_totals(t.edm_portfolio, t.edm_portacct, t.edm_policy, dbf).collect():
        m = merged[(r.db_name, r.PORTNAME)]
        assert (m.PolicyCount, m.PolicyPremium) == (r.PolicyCount, r.PolicyPremium)
    for r in store.location_totals(t.edm_portfolio, t.edm_portacct, t.edm_location, dbf).collect():
        m = merged[(r.db_name, r.PORTNAME)]
        assert (m.LocationCountDistinct, m.TotalReplacementValue) == (r.DistinctLocations, r.TotalValue)


def test_the_checkpoint_writes_all_its_reports(spark, odd_dir, scratch):
    verdict = checkpoints.control_totals_checkpoint(spark, odd_dir, scratch)
    assert {r.report for r in verdict.collect()} == {"files_vs_store", "store_vs_geocode", "geocode_distribution"}
    names = {n for n in os.listdir(scratch) if not n.startswith(".")}
    assert names == {"working_totals", "geocode_summary", "files_vs_store", "files_vs_store_wide", "store_vs_geocode", "store_vs_geocode_wide", "geocode_distribution", "verdict"}
    wide = spark.read.parquet(os.path.join(scratch, "files_vs_store_wide"))
    assert wide.count() == spark.read.parquet(os.path.join(scratch, "files_vs_store")).select("PORTNAME").distinct().count() > 0
