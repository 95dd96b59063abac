"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable across files (postal codes and
years stay text, money stays ``decimal(18,2)``) and lets a bad file fail at the
scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

COVERAGES = ("A", "B", "C", "D")
# Peril term families of the working table and the site deductible of each.
PERIL_SITE_DEDUCTIBLE = {
    "EQ": "EarthquakeDeductible",
    "FF": "FireFollowingDeductible",
    "HU": "HurricaneDeductible",
    "TH": "TornadoHailDeductible",
    "Flood": "FloodDeductible",
}

_WORKING_TEXT = [
    # identity
    "LocationID", "PolicyNumber", "AccountNumber", "ClientName", "AssociationName",
    # segment
    "Product_Group_ROE", "QEM_Product_Group", "ProductType", "BusinessUnit", "Main_BU",
    "LegalEntity", "NetLegalEntity", "PROPERTYTYPE_GENERAL", "GroupedLOB",
    "EQ_Bucket", "FF_Bucket", "HU_Bucket", "OW_Bucket", "FLD_Bucket",
    # Y/N flags
    "EQModeled", "FFModeled", "HUModeled", "THModeled", "EarthquakeCoverage",
    "HurricaneCoverage", "FireFollowingCoverage", "Flood_Flag_Total", "OTHER_FLOOD_IND",
    "FHCFIndicator", "QS_Indicator", "CRIndicator",
    # place
    "Street", "City", "State", "ZIPCODE", "County", "CountyNBR", "GeocodingLevel",
    # building
    "Model_YearBuilt", "ConstCode_EQ", "ConstCode_HU", "OccType", "CladCode_EQ",
    "CladCode_HU", "RoofAge_Code", "RoofCovering_Code", "RoofShape_Code", "Chimney_Code",
    "Skylight_Code",
    # flood terms
    "BLANKET_LIMIT_TYPE", "BLANKET_DED_TYPE", "SUBLIMIT_TYPE",
    "SEPERATE_BLANKET_BUILDING_AND_CONTENT",
]


def _working_money() -> list[str]:
    cols = ["PolicyLimit", "PolicyPremium", "Gross_Exposed_Limit", "MODELED_TIV_FLOOD"]
    cols += [f"Cov{c}Value" for c in COVERAGES]
    cols += [f"Cov{c}Limit" for c in COVERAGES]
    for peril in PERIL_SITE_DEDUCTIBLE:
        cols += [f"Cov{c}limit_{peril}" for c in COVERAGES]
    for peril, site in PERIL_SITE_DEDUCTIBLE.items():
        cols += [f"{peril}Ded_Cov{c}" for c in COVERAGES] + [site]
    cols += ["FloodAttachmentPoint_CovA", "FloodAttachmentPoint_CovC"]
    cols += ["Blanket_Building_Limit", "Blanket_Content_Limit", "Blanket_Combined_Limit", "Sublimit"]
    return cols


def _struct(fields: list[tuple[str, T.DataType]], required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


WORKING = _struct(
    [(c, T.StringType()) for c in _WORKING_TEXT]
    + [("EffectiveDate", T.DateType()), ("ExpirationDate", T.DateType())]
    + [("Latitude", T.DoubleType()), ("Longitude", T.DoubleType())]
    + [("Model_SQF", T.IntegerType()), ("Model_NumberofStories", T.IntegerType())]
    + [(c, MONEY) for c in _working_money()],
)

PRODUCT_GROUP_LOOKUP = _struct([("product_group_roe", T.StringType()), ("Product_group", T.StringType())])
ASSOCIATION_LOOKUP = _struct([("AssociationName", T.StringType()), ("AssociationAcctNum", T.StringType())])
LOCATION_ELEVATION = _struct(
    [("LocationID", T.StringType()), ("CustomElevation", T.DoubleType()), ("LFE_Feet", T.DoubleType())]
)

EDM_PORTFOLIO = _struct([
    ("db_name", T.StringType()), ("PORTINFOID", T.LongType()), ("PORTNUM", T.StringType()),
    ("PORTNAME", T.StringType()), ("CREATEDATE", T.TimestampType()), ("DESCRIPT", T.StringType()),
])
EDM_PORTACCT = _struct([
    ("db_name", T.StringType()), ("PORTACCTID", T.LongType()), ("PORTINFOID", T.LongType()),
    ("ACCGRPID", T.LongType()),
])
EDM_ACCOUNT = _struct([
    ("db_name", T.StringType()), ("ACCGRPID", T.LongType()), ("ACCGRPNUM", T.StringType()),
    ("ACCGRPNAME", T.StringType()), ("USERTXT1", T.StringType()), ("USERTXT2", T.StringType()),
    ("USERID1", T.StringType()),
])
EDM_POLICY = _struct([
    ("db_name", T.StringType()), ("POLICYID", T.LongType()), ("ACCGRPID", T.LongType()),
    ("BLANLIMAMT", MONEY), ("BLANPREAMT", MONEY), ("UNDCOVAMT", MONEY), ("BLANDEDAMT", MONEY),
    ("USERIDTXT1", T.StringType()), ("INCEPTDATE", T.DateType()),
])
COVERAGE = T.StructType([
    T.StructField("LABELID", T.IntegerType()), T.StructField("VALUEAMT", MONEY),
    T.StructField("LIMITAMT", MONEY), T.StructField("DEDUCTAMT", MONEY),
])
EDM_LOCATION = _struct([
    ("db_name", T.StringType()), ("LOCID", T.LongType()), ("ACCGRPID", T.LongType()),
    ("LOCNUM", T.StringType()), ("AddressID", T.LongType()), ("GeoResolutionCode", T.IntegerType()),
    ("coverages", T.ArrayType(COVERAGE)),
    ("EQSITEDEDAMT", MONEY), ("HUSITEDEDAMT", MONEY), ("TOSITEDEDAMT", MONEY), ("FRSITEDEDAMT", MONEY),
])

EVENT_LOSSES = _struct([
    ("analysis_id", T.LongType()), ("perspective", T.StringType()), ("seq", T.LongType()),
    ("eventId", T.LongType()), ("sourceId", T.LongType()), ("positionValue", T.DoubleType()),
    ("stdDevI", T.DoubleType()), ("stdDevC", T.DoubleType()), ("expValue", T.DoubleType()),
    ("rate", T.DoubleType()), ("oepWUC", T.DoubleType()), ("peril", T.StringType()),
    ("region", T.StringType()),
])
ANALYSIS_PAIRS = _struct([
    ("row_id", T.LongType()), ("production_app_analysis_id", T.StringType()),
    ("test_app_analysis_id", T.StringType()), ("test_analysis_name", T.StringType()),
])
JOB_STATUS_LOG = _struct([
    ("id", T.LongType()), ("job_id", T.LongType()), ("tracked_ts", T.TimestampType()),
    ("job_status", T.StringType()), ("tracking_data", T.StringType()),
])

LEDGER_ENTRIES = _struct([
    ("entry_id", T.LongType()), ("kind", T.StringType()), ("parent_id", T.LongType()), ("name", T.StringType()), ("num", T.IntegerType()),
    ("stage_num", T.IntegerType()), ("stage_name", T.StringType()), ("status", T.StringType()), ("skipped", T.BooleanType()), ("override_id", T.LongType()),
    ("created_ts", T.TimestampType()), ("submitted_ts", T.TimestampType()), ("completed_ts", T.TimestampType()), ("output_data", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "ledger_entries": LEDGER_ENTRIES,
    "exposure_working": WORKING,
    "product_group_lookup": PRODUCT_GROUP_LOOKUP,
    "association_lookup": ASSOCIATION_LOOKUP,
    "location_elevation": LOCATION_ELEVATION,
    "edm_portfolio": EDM_PORTFOLIO,
    "edm_portacct": EDM_PORTACCT,
    "edm_account": EDM_ACCOUNT,
    "edm_policy": EDM_POLICY,
    "edm_location": EDM_LOCATION,
    "event_losses": EVENT_LOSSES,
    "analysis_pairs": ANALYSIS_PAIRS,
    "job_status_log": JOB_STATUS_LOG,
}
