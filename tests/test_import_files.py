"""Import files survive a write/read round trip cell for cell."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_engine.plans import exposure
from exposure_engine.sources.import_files import file_lines, import_file_name, read_import_file, write_import_file, write_import_files
from exposure_engine.sources.tables import Tables


def test_round_trip_keeps_blanks_quotes_and_nulls(spark, scratch):
    schema = T.StructType([
        T.StructField("ACCNTNUM", T.StringType()),
        T.StructField("POSTALCODE", T.StringType()),
        T.StructField("NOTE", T.StringType()),
        T.StructField("AMOUNT", T.DecimalType(18, 2)),
        T.StructField("INCEPTDATE", T.DateType()),
    ])
    # Made-up rows with awkward text: leading zeros, padding, quotes, empty and NULL cells.
    rows = [
        ("L1", "02134", '  padded "quoted" text ', decimal.Decimal("12.50"), dt.date(2025, 1, 31)),
        ("L2", "00501-1234", "", decimal.Decimal("0.00"), None),
        ("L3", None, None, None, dt.date(2024, 12, 1)),
        ("L4", "99999", "accented É and tab-free", decimal.Decimal("-3.10"), dt.date(2025, 6, 30)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, import_file_name("202512", "USEQ", "Account", "Vendor", "Quarterly"))
    written = write_import_file(df, path)
    assert written.rows == 4
    back = read_import_file(spark, path, schema)
    got = sorted(back.collect(), key=lambda r: r.ACCNTNUM)
    # empty text and NULL are written alike and read back as NULL
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert [tuple(r) for r in got] == expected


def test_mapping_renames_and_upper_cases_unmapped(spark, scratch):
    df = spark.createDataFrame([("A1", "x")], "accntnum string, extra string")
    path = os.path.join(scratch, "f")
    write_import_file(df, path)
    back = read_import_file(spark, path, mapping={"ACCNTNUM": "AccountNumber"})
    assert back.columns == ["AccountNumber", "EXTRA"]


def test_file_name_parts():
    assert import_file_name("202512", "USHU_Full", "Location", "Vendor", "Quarterly", "v2") == \
        "Modeling_202512_Vendor_Quarterly_USHU_Full_v2_Location"
    assert import_file_name("202512", "CBEQ", "Account") == "Modeling_202512_Vendor_CBEQ_Account"


ACCOUNT = (
    "ACCNTNUM ACCNTNAME ACCGRPNAME UWRITRNAME PRODID BRANCHNAME PRODNAME CEDANTID CEDANTNAME POLICYNUM LOBNAME INCEPTDATE EXPIREDATE UNDCOVAMT UNDCOVCUR PARTOF PARTOFCUR "
    "POLICYTYPE POLICYSTRUCTURE MINDEDAMT MINDEDCUR MAXDEDAMT MAXDEDCUR BLANDEDAMT BLANDEDCUR BLANLIMAMT BLANLIMCUR BLANPREAMT BLANPRECUR COMBINEDLIM COMBINEDLCUR COMBINEDDED "
    "COMBINEDDCUR COMBINEDPREM COMBINEDPCUR COVBASE LIMITGU USERDEF1 USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2 POLICYUSERTXT1 POLICYUSERTXT2 POLICYUSERTXT3 POLICYUSERTXT4"
)
EXCESS = "ACCNTNUM POLICYNUM POLICYTYPE BLANLIMAMT BLANPREAMT BLANDEDAMT LOBNAME INCEPTDATE EXPIREDATE USERDEF1 USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2 UNDCOVCUR CEDANTID CEDANTNAME"
WIND_ROOF = "RESISTOPEN ROOFAGE ROOFANCH ROOFSYS CLADRATE ROOFGEOM CLADSYS"
# What the vendor expects in each location file beside the columns that all have.
LOCATION_EXTRAS = {
    "USEQ": "CLADDING", "CBEQ": "CLADDING", "USFF": "CLADDING URMCHIMNEY", "USWF": "WFROOFSYS WFROOFGEOM WFROOFAGE CLADDING WFARCHITECT WFSUPPRESS", "USOW": f"{WIND_ROOF} ARCHITECT",
    **dict.fromkeys(("USHU_Full", "USHU_Leak", "USIF_Full", "CBHU", "USFL_Other", "USIF_Other"), WIND_ROOF),
}


def test_all_files_of_a_cycle_have_the_vendors_columns_and_the_planned_rows(spark, odd_dir, scratch):
    folder = os.path.join(scratch, "files")
    written = {(r.profile, r.kind): r for r in exposure.extract_import_files(spark, odd_dir, folder, lob_patterns=(("%1%", "First"),)).collect()}
    assert len(written) == 30
    tables = Tables(spark, odd_dir)
    for (profile, kind), file in written.items():
        back = read_import_file(spark, file.path)
        header = set(back.columns)
        assert back.count() == file.rows, file.path
        if kind == "Account":
            kept = set(ACCOUNT.split()) - ({"POLICYUSERTXT2"} if profile in ("USHU_Full", "USIF_Full") else set())
            kept = set(EXCESS.split()) if profile.endswith("Excess") else {*EXCESS.split(), *"COV1LIMIT COV2LIMIT COND1TYPE COND1NAME COND1LIMIT".split()} if profile.endswith("Commercial") else kept
            assert header == kept, profile
        elif profile in LOCATION_EXTRAS:
            prefix = exposure.PROFILES[profile].prefix
            terms = {c for c in header if c.startswith(f"{prefix}CV") or c.startswith(f"{prefix}SITE") or c.startswith(f"{prefix}COMB")}
            assert len(terms) == 32 and header - terms >= set(LOCATION_EXTRAS[profile].split()) and "USERTXT1" in header
        else:
            assert header >= {"ADDRMATCH", "ROOFANCH", "CLADRATE", "USERID1", "USERID2", "Elevation"} and sum(c.endswith("CUR") for c in header) == 8
    for profile in ("USWF", "USFL_Commercial", "USHU_Leak"):
        for kind, planned in exposure.profile_files(tables, profile, (("%1%", "First"),)).items():
            alone = os.path.join(scratch, f"{profile}-{kind}")
            write_import_file(planned, alone)
            rows = lambda path: sorted(map(str, read_import_file(spark, path).collect()))
            assert rows(alone) == rows(written[profile, kind].path)


def test_files_share_one_scan_and_exist_without_rows(spark, scratch):
    table = os.path.join(scratch, "table")
    spark.createDataFrame([(i, f'a "{i}"\t', None) for i in range(20)], "n int, t string, u string").repartition(3).write.parquet(table)
    rows = spark.read.parquet(table)
    even, none = F.col("n") % 2 == 0, F.lit(False)
    lines = file_lines(rows, {"even": (even, [F.col("n"), F.col("t").alias("text")]), "none": (none, [F.col("u")]), "all": (F.lit(True), [F.col("u"), F.col("n")])})
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    written = write_import_files(lines, {"even": ["n", "text"], "none": ["u"], "all": ["u", "n"]}, os.path.join(scratch, "out"))
    assert {name: f.rows for name, f in written.items()} == {"even": 10, "none": 0, "all": 20}
    assert sorted(map(tuple, read_import_file(spark, written["even"].path, "n int, text string").collect())) == [(i, f'a "{i}"\t') for i in range(0, 20, 2)]
    assert read_import_file(spark, written["none"].path).columns == ["u"] and read_import_file(spark, written["all"].path).count() == 20
