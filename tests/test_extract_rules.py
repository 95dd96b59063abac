"""Extract rules checked against a brute-force pandas version over the odd tables."""

import math
import os

import pandas as pd
import pytest

from exposure_engine.operators.extract import account_file, location_file
from exposure_engine.sources.tables import read_table


def _norm(s):
    return s.str.strip().str.lower()


@pytest.fixture(scope="module")
def working_pd(odd_dir):
    return pd.read_parquet(os.path.join(odd_dir, "exposure_working.parquet"))


def _us(w):
    st = _norm(w.State)
    return st.notna() & ~st.isin(["pr", "vi", "gu"])


def _yes(c):
    return _norm(c).eq("y").fillna(False)


@pytest.mark.parametrize("profile,flag,extra", [
    ("USFF", "FFModeled", None), ("USWF", "FFModeled", None), ("USOW", "THModeled", None),
    ("USHU_Full", "HUModeled", "y"), ("USHU_Leak", "HUModeled", "leak"),
])
def test_us_profile_rows(spark, odd_dir, working_pd, profile, flag, extra):
    w = working_pd
    mask = _us(w) & _yes(w[flag])
    if extra == "y":
        mask &= _yes(w.Flood_Flag_Total)
    elif extra == "leak":
        mask &= w.Flood_Flag_Total.notna() & ~_yes(w.Flood_Flag_Total)
    got = account_file(read_table(spark, odd_dir, "exposure_working"), profile).select("ACCNTNUM").collect()
    assert sorted(r.ACCNTNUM for r in got) == sorted(w[mask].LocationID)


def test_caribbean_country_codes_and_exclusions(spark, odd_dir, working_pd):
    w = working_pd
    st = _norm(w.State)
    mask = st.isin(["pr", "vi"]) & _yes(w.HurricaneCoverage) & w.HU_Bucket.notna() & (w.HU_Bucket != "NULL") \
        & _norm(w.Main_BU).ne("clay") & w.Main_BU.notna()
    expected = sorted(zip(w[mask].LocationID, ["PRI" if s == "pr" else "VIR" for s in st[mask]]))
    got = location_file(read_table(spark, odd_dir, "exposure_working"), "CBHU").select("ACCNTNUM", "CNTRYCODE")
    assert sorted(map(tuple, got.collect())) == expected


def test_line_of_business_by_bucket_first_pattern_wins(spark):
    # Made-up bucket texts and patterns; the third pattern is shadowed by the second.
    from dataclasses import replace

    from exposure_engine.operators.profiles import PROFILES

    rows = [("A", "x North y"), ("B", "south 1"), ("C", "deep South 1"), ("D", "other"), ("E", None)]
    df = spark.createDataFrame(rows, "LocationID string, HU_Bucket string")
    own = replace(PROFILES["USHU_Full"], lob_patterns=(("%north%", "N"), ("%south%", "S"), ("deep south%", "D")))
    assert dict(df.select("LocationID", own.lob_name()).collect()) == {"A": "N", "B": "S", "C": "S", "D": "LOB", "E": "LOB"}
    assert {r[0] for r in df.select(PROFILES["CBHU"].lob_name()).collect()} == {"LOB"}


def test_wildfire_suppression_flag(spark, odd_dir, working_pd):
    w = working_pd
    mask = _us(w) & _yes(w.FFModeled)
    sub = w[mask]
    eligible = (
        (_norm(sub.State) == "ca") & _yes(sub.FireFollowingCoverage)
        & sub.PROPERTYTYPE_GENERAL.isin(["Mobile Home", "Single Family Dwelling"])
        & ~sub.ProductType.str.strip().isin(["09", "69"]) & sub.ProductType.notna() & sub.BusinessUnit.notna()
    )
    clay = (_norm(sub.BusinessUnit) == "clay").fillna(False)
    dated = (pd.to_datetime(sub.EffectiveDate) >= pd.Timestamp("2025-02-01")).fillna(False)
    flag = (eligible & (~clay | dated)).astype(int)
    expected = sorted(zip(sub.LocationID, flag))
    got = location_file(read_table(spark, odd_dir, "exposure_working"), "USWF").select("ACCNTNUM", "WFSUPPRESS")
    assert sorted(map(tuple, got.collect())) == expected


def test_other_flood_terms(spark, odd_dir, working_pd):
    from exposure_engine.operators.flood import other_flood_files

    w = working_pd
    sub = w[_yes(w.OTHER_FLOOD_IND)]
    accounts, locations = other_flood_files(read_table(spark, odd_dir, "exposure_working"))
    acc = {r.ACCNTNUM: r for r in accounts.collect()}
    for _, row in sub.iterrows():
        a = acc[row.LocationID]
        assert a.BLANLIMAMT == row.MODELED_TIV_FLOOD
        ded = row.FloodDeductible if row.FloodDeductible is not None and not (
            isinstance(row.FloodDeductible, float) and math.isnan(row.FloodDeductible)) else row.FloodDed_CovA
        assert a.BLANDEDAMT == ded or (a.BLANDEDAMT is None and ded is None)
    assert locations.count() == len(sub)
    assert locations.filter("WSSITEDED != 0").count() == 0
