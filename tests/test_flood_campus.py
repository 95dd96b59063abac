"""Campus split of flood locations on hand-built rows."""

import decimal

from pyspark.sql import functions as F

from exposure_engine.operators.flood import excess_accounts, flood_locations
from exposure_engine.sources.schemas import ASSOCIATION_LOOKUP, LOCATION_ELEVATION, WORKING

D = decimal.Decimal


def _working(spark, rows):
    base = {f.name: None for f in WORKING.fields}
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[f.name] for f in WORKING.fields))
    return spark.createDataFrame(data, WORKING)


def test_multi_storey_with_contents_gets_a_contents_row(spark):
    money = {c: D("0.00") for c in ("CovAValue", "CovBValue", "CovDValue", "CovAlimit_Flood", "CovBlimit_Flood",
                                    "CovClimit_Flood", "CovDlimit_Flood", "FloodDed_CovA", "FloodDed_CovB",
                                    "FloodDed_CovC", "FloodDed_CovD", "FloodDeductible")}
    rows = [
        {**money, "LocationID": "L1", "ProductType": "FB", "AssociationName": "Assoc A",
         "Model_NumberofStories": 3, "CovCValue": D("5000.00"), "CovAValue": D("100.00")},
        {**money, "LocationID": "L2", "ProductType": "FB", "AssociationName": "Assoc A",
         "Model_NumberofStories": 1, "CovCValue": D("7000.00")},
        {**money, "LocationID": "L3", "ProductType": "FB", "AssociationName": "Assoc A",
         "Model_NumberofStories": 4, "CovCValue": D("0.00")},
        {**money, "LocationID": "L4", "ProductType": "FB", "AssociationName": "Unlisted",
         "Model_NumberofStories": 4, "CovCValue": D("1.00")},
    ]
    working = _working(spark, rows)
    assoc = spark.createDataFrame([("Assoc A", "A-1")], ASSOCIATION_LOOKUP)
    elev = spark.createDataFrame([("L1", 12.0, 3.0), ("L2", -999.0, None), ("L3", None, 1.0), ("L4", 1.0, 1.0)],
                                 LOCATION_ELEVATION)
    out = flood_locations(working, assoc, elev, "USFL_Commercial").orderBy("LOCNUM", F.desc("NUMSTORIES")).collect()
    got = [(r.LOCNUM, r.PRIMARYBLDG, r.NUMSTORIES, r.WSCV6VAL, r.ElevMatch) for r in out]
    assert got == [
        ("L1", "1", 3, D("1.00"), 13),
        ("L1", "0", 1, D("5000.00"), 13),
        ("L2", "", 1, D("7000.00"), 0),
        ("L3", "", 4, D("1.00"), 0),
    ]
    contents = [r for r in out if r.PRIMARYBLDG == "0"][0]
    assert contents.WSCV4VAL == 0 and contents.WSSITEDED == 0 and contents.WSCV4LIMIT == 0


def test_excess_accounts_sum_and_count_repeated_rows(spark):
    rows = [
        {"LocationID": "E1", "ProductType": " EF", "AssociationName": "Assoc B", "PolicyLimit": D("10.00"),
         "PolicyPremium": D("1.00")},
        {"LocationID": "E1", "ProductType": " EF", "AssociationName": "Assoc B", "PolicyLimit": D("10.00"),
         "PolicyPremium": D("1.00")},
        {"LocationID": "E2", "ProductType": "EG", "AssociationName": "Assoc B", "PolicyLimit": None,
         "PolicyPremium": D("2.00")},
    ]
    assoc = spark.createDataFrame([("Assoc B", "B-1"), ("Assoc B", "B-2")], ASSOCIATION_LOOKUP)
    out = sorted(excess_accounts(_working(spark, rows), assoc).collect(), key=lambda r: r.ACCNTNUM)
    assert [(r.ACCNTNUM, r.BLANLIMAMT, r.BLANPREAMT, r.LOCATIONS) for r in out] == [
        ("B-1", D("20.00"), D("4.00"), 3), ("B-2", D("20.00"), D("4.00"), 3),
    ]
