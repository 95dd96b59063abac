"""Flood extracts.

Commercial and excess flood accounts are rolled up per association; their
locations carry custom elevation and, for multi-storey buildings with
contents, a second one-storey "campus" row that holds the contents value.
Other flood is one account per location like the non-flood profiles.

Spark chooses how to join the association lookup and the elevation table from
their measured sizes. Roll-ups are algebraic
(sum/min/max), so the association that holds a third of all flood rows is
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.terms import coverage_sum, year_built
from exposure_engine.functions.text import trimmed_in
from exposure_engine.operators.extract import CURRENCY, account_file, location_file
from exposure_engine.operators.profiles import PROFILES, Profile

COMMERCIAL_TYPES = ("FB",)
EXCESS_TYPES = ("EF", "EG")
FLOOD_TYPES = COMMERCIAL_TYPES + EXCESS_TYPES
POLICY_LEVEL_LIMITS = ("Policy Level Per Occurrence", "Annual Aggregate")
PER_BUILDING = "Per Building Per Occurrence"
UNKNOWN_ELEVATION = -999.0
ELEVATION_MATCHED = 13

SUM = "decimal(28,2)"
MONEY = "decimal(18,2)"


def _zero(t: str = MONEY) -> Column:
    return F.lit(0).cast(t)


def association_rows(working: DataFrame, associations: DataFrame, product_types: tuple[str, ...]) -> DataFrame:
    """Flood rows of the given product types with their association account number.

    Names match exactly; a name listed twice in the lookup yields both numbers,
    an unlisted name drops the row.
    """
    lookup = associations.select("AssociationName", "AssociationAcctNum")
    return working.filter(trimmed_in("ProductType", product_types)).join(lookup, "AssociationName")


def commercial_accounts(working: DataFrame, associations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Commercial flood accounts per association, flood terms and the columns ``by`` (blanket, deductible, sublimit rules)."""
    rows = association_rows(working, associations, COMMERCIAL_TYPES)
    keys = ["AssociationAcctNum", "AssociationName", "BLANKET_LIMIT_TYPE", "SEPERATE_BLANKET_BUILDING_AND_CONTENT",
            "BLANKET_DED_TYPE", "SUBLIMIT_TYPE", *by]
    agg = rows.groupBy(*keys).agg(
        F.max("Blanket_Combined_Limit").alias("max_combined"),
        F.sum("PolicyLimit").alias("sum_limit"),
        F.max("Blanket_Building_Limit").alias("max_building"),
        F.max("Blanket_Content_Limit").alias("max_content"),
        F.max("FloodDeductible").alias("max_ded"),
        F.max("Sublimit").alias("max_sublimit"),
        F.sum("PolicyPremium").alias("premium"),
        F.min("EffectiveDate").alias("INCEPTDATE"),
        F.max("ExpirationDate").alias("EXPIREDATE"),
    )
    limit_type = F.col("BLANKET_LIMIT_TYPE")
    separate = F.col("SEPERATE_BLANKET_BUILDING_AND_CONTENT")
    policy_level = F.coalesce(limit_type.isin(*POLICY_LEVEL_LIMITS), F.lit(False))
    sep_y = F.coalesce(separate == "Y", F.lit(False))
    sep_n = F.coalesce(separate == "N", F.lit(False))
    no_blanket = limit_type.isNull() | (limit_type == "")
    return agg.select(
        F.col("AssociationAcctNum").alias("ACCNTNUM"),
        F.col("AssociationName").alias("ACCNTNAME"),
        *keys[2:],
        F.when(policy_level & sep_y, _zero(SUM))
        .when(policy_level & sep_n, F.col("max_combined").cast(SUM))
        .when(no_blanket, F.col("sum_limit").cast(SUM))
        .otherwise(_zero(SUM)).alias("BLANLIMAMT"),
        F.when(policy_level & sep_y, F.col("max_building")).otherwise(_zero()).cast(MONEY).alias("BLANBLDGLIM"),
        F.when(policy_level & sep_y, F.col("max_content")).otherwise(_zero()).cast(MONEY).alias("BLANCONLIM"),
        F.when(F.coalesce(F.col("BLANKET_DED_TYPE") == "Per Occurrence", F.lit(False)), F.col("max_ded"))
        .otherwise(_zero()).cast(MONEY).alias("BLANDEDAMT"),
        F.when(F.coalesce(F.col("SUBLIMIT_TYPE") == "Policy Level Per Occurrence", F.lit(False)),
               F.col("max_sublimit")).cast(MONEY).alias("COND1LIMIT"),
        F.col("premium").cast(SUM).alias("BLANPREAMT"),
        "INCEPTDATE", "EXPIREDATE",
    )


def excess_accounts(working: DataFrame, associations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Excess flood accounts: one per association and ``by`` with summed limit and premium and widest dates."""
    rows = association_rows(working, associations, EXCESS_TYPES)
    return rows.groupBy("AssociationAcctNum", "AssociationName", *by).agg(
        F.sum("PolicyLimit").cast(SUM).alias("BLANLIMAMT"),
        F.sum("PolicyPremium").cast(SUM).alias("BLANPREAMT"),
        F.min("EffectiveDate").alias("INCEPTDATE"),
        F.max("ExpirationDate").alias("EXPIREDATE"),
        _zero().alias("BLANDEDAMT"),
        F.count(F.lit(1)).alias("LOCATIONS"),
    ).withColumnRenamed("AssociationAcctNum", "ACCNTNUM").withColumnRenamed("AssociationName", "ACCNTNAME")


REPORTED_BY = ("QEM_Product_Group", "QS_Indicator", "ProductType", "NetLegalEntity")


def association_account_file(working: DataFrame, associations: DataFrame, profile: Profile | str, cedant: str = "CEDANT") -> DataFrame:
    """The account file of a commercial or excess flood profile in the vendor's columns.

    Associations have an account for each combination of terms, product group, quota share, product type and legal entity.
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    commercial = p.flood_kind == "commercial"
    accounts = (commercial_accounts if commercial else excess_accounts)(working, associations, REPORTED_BY)
    limited = F.coalesce(F.col("SUBLIMIT_TYPE") == "Policy Level Per Occurrence", F.lit(False)) if commercial else None
    terms = [
        F.col("BLANBLDGLIM").alias("COV1LIMIT"), F.col("BLANCONLIM").alias("COV2LIMIT"),
        # Type 2 is a sublimit.
        F.when(limited, F.lit(2)).alias("COND1TYPE"), F.when(limited, "Policy_Sublimit").otherwise("").alias("COND1NAME"), F.col("COND1LIMIT"),
    ] if commercial else []
    product_group, quota_share, product_type, legal_entity = REPORTED_BY
    return accounts.select(
        "ACCNTNUM", F.col("ACCNTNUM").alias("POLICYNUM"), F.lit(p.policy_type).alias("POLICYTYPE"), "BLANLIMAMT", *terms, "BLANPREAMT", "BLANDEDAMT",
        p.lob_name().alias("LOBNAME"), "INCEPTDATE", "EXPIREDATE", F.col("ACCNTNAME").alias("USERDEF1"), F.col(product_group).alias("USERDEF2"),
        F.col(quota_share).alias("USERDEF3"), F.col(product_type).alias("USERDEF4"), F.col(legal_entity).alias("USERTXT1"),
        F.lit("CommercialFlood" if commercial else "ExcessFlood").alias("USERTXT2"), F.lit(CURRENCY).alias("UNDCOVCUR"),
        F.lit(cedant).alias("CEDANTID"), F.lit(cedant).alias("CEDANTNAME"),
    )


def elevation_match(elevation: Column) -> Column:
    """Match code 13 for a known elevation; 0 when it is -999 or missing."""
    return F.when(elevation.isNull() | (elevation == UNKNOWN_ELEVATION), F.lit(0)).otherwise(F.lit(ELEVATION_MATCHED))


def attach_elevation(rows: DataFrame, elevation: DataFrame) -> DataFrame:
    """Inner join on LocationID: locations without an elevation row are dropped, k rows give k copies."""
    elev = elevation.select("LocationID", "CustomElevation", "LFE_Feet")
    return rows.join(elev, "LocationID").withColumn("ELEVMATCH", elevation_match(F.col("CustomElevation"))) \
        .withColumn("LFEMATCH", elevation_match(F.col("LFE_Feet")))


def flood_elevation(working: DataFrame, elevation: DataFrame) -> DataFrame:
    """Elevation of commercial and excess flood locations with the match code."""
    rows = working.filter(trimmed_in("ProductType", FLOOD_TYPES)).select("LocationID")
    return attach_elevation(rows, elevation).select("LocationID", "CustomElevation", "LFE_Feet", "ELEVMATCH")


def _campus_rows(primary: dict[str, Column], secondary: dict[str, Column], has_second: Column) -> Column:
    """Array of the primary row and, when ``has_second``, the contents row; exploded with ``inline``."""
    names = list(primary)
    first = F.struct(*[primary[n].alias(n) for n in names])
    second = F.struct(*[secondary.get(n, primary[n]).alias(n) for n in names])
    return F.filter(F.array(first, F.when(has_second, second)), lambda r: r.isNotNull())


def _flood_location_columns(p: Profile, kind: str) -> dict[str, Column]:
    """Primary-row columns of a commercial or excess flood location."""
    stories = F.col("Model_NumberofStories")
    multi = F.coalesce(stories > 1, F.lit(False))
    cols: dict[str, Column] = {
        "ACCNTNUM": F.col("AssociationAcctNum"),
        "LOCNUM": F.col("LocationID"),
        "SITENAME": F.col("LocationID"),
        "STREETNAME": F.col("Street"),
        "COUNTY": F.col("County"),
        "COUNTYCODE": F.col("CountyNBR"),
        "CITY": F.col("City"),
        "STATECODE": F.col("State"),
        "POSTALCODE": F.col("ZIPCODE"),
        "CNTRYSCHEME": F.lit("ISO3A"),
        "CNTRYCODE": F.lit("USA"),
        "LATITUDE": F.col("Latitude"),
        "LONGITUDE": F.col("Longitude"),
        "ADDRMATCH": F.lit(""),
        "BLDGSCHEME": F.lit("RMS"),
        "BLDGCLASS": F.col("ConstCode_HU"),
        "OCCSCHEME": F.lit("ATC"),
        "OCCTYPE": F.col("OccType"),
        "ROOFAGE": F.col("RoofAge_Code"),
        "ROOFANCH": F.lit(0),
        "ROOFSYS": F.col("RoofCovering_Code"),
        "CLADRATE": F.lit(0),
        "ROOFGEOM": F.col("RoofShape_Code"),
        "CLADSYS": F.col("CladCode_HU"),
        "YEARBUILT": year_built("Model_YearBuilt"),
        "NUMSTORIES": stories,
    }
    pre = p.prefix
    values = {
        f"{pre}CV4VAL": F.col("CovAValue"),
        f"{pre}CV5VAL": F.col("CovBValue"),
        # above one storey the primary row keeps a token contents value of 1
        f"{pre}CV6VAL": F.when(multi, F.lit(1).cast(MONEY)).otherwise(F.col("CovCValue")),
        f"{pre}CV7VAL": F.col("CovDValue"),
    }
    limit_type = F.col("BLANKET_LIMIT_TYPE")
    separate = F.col("SEPERATE_BLANKET_BUILDING_AND_CONTENT")
    ded_type = F.col("BLANKET_DED_TYPE")
    if kind == "commercial":
        per_building_sep = F.coalesce((limit_type == PER_BUILDING) & (separate == "Y"), F.lit(False))
        per_building_comb = F.coalesce((limit_type == PER_BUILDING) & (separate == "N"), F.lit(False))
        forced_site = F.coalesce(ded_type == PER_BUILDING, F.lit(False))
        ded_sum = coverage_sum([F.col(f"FloodDed_Cov{c}") for c in "ABCD"])
        site = forced_site | F.coalesce(ded_sum == 0, F.lit(False))
        terms = {
            f"{pre}CV4LIMIT": F.when(per_building_sep, F.col("Blanket_Building_Limit")).otherwise(F.col("CovAlimit_Flood")),
            f"{pre}CV5LIMIT": F.col("CovBlimit_Flood"),
            f"{pre}CV6LIMIT": F.when(per_building_sep, F.col("Blanket_Content_Limit")).otherwise(F.col("CovClimit_Flood")),
            f"{pre}CV7LIMIT": F.col("CovDlimit_Flood"),
            **{f"{pre}CV{n}DED": F.when(site, _zero()).otherwise(F.col(f"FloodDed_Cov{c}"))
               for n, c in zip((4, 5, 6, 7), "ABCD")},
            f"{pre}SITELIM": _zero(),
            f"{pre}SITEDED": F.when(site, F.col("FloodDeductible")).otherwise(_zero()),
            f"{pre}COMBINEDLIM": F.when(per_building_comb, F.col("Blanket_Combined_Limit"))
            .when(F.coalesce(F.col("SUBLIMIT_TYPE") == PER_BUILDING, F.lit(False)), F.col("Sublimit"))
            .otherwise(_zero()),
        }
    else:
        terms = {
            **{f"{pre}CV{n}LIMIT": F.col(f"Cov{c}limit_Flood") for n, c in zip((4, 5, 6, 7), "ABCD")},
            f"{pre}CV4DED": F.col("FloodAttachmentPoint_CovA"),
            f"{pre}CV5DED": _zero(),
            f"{pre}CV6DED": F.col("FloodAttachmentPoint_CovC"),
            f"{pre}CV7DED": _zero(),
            f"{pre}SITELIM": _zero(),
            f"{pre}SITEDED": _zero(),
            f"{pre}COMBINEDLIM": _zero(),
        }
    tail = {
        f"{pre}COMBINEDDED": _zero(),
        **{f"{pre}CV{n}{kind}CUR": F.lit(CURRENCY) for kind in "VL" for n in (4, 5, 6, 7)},
        "FLOORAREA": F.col("Model_SQF"),
        "AREAUNIT": F.lit("2"),
        "USERTXT1": F.col("FLD_Bucket"),
        "USERTXT2": F.col("ProductType"),
        "USERID1": F.lit(""),
        "USERID2": F.lit(""),
        "Elevation": F.col("CustomElevation"),
        "ElevMatch": F.col("ELEVMATCH"),
        "BuildingElevation": F.col("LFE_Feet"),
        "BuildingElevationMatch": F.col("LFEMATCH"),
    }
    return {**cols, **{k: v.cast(MONEY) for k, v in values.items()},
            **{k: v.cast(MONEY) for k, v in terms.items()}, **tail}


def split_campus(
    primary: dict[str, Column], prefix: str, commercial: bool
) -> tuple[Column, Column, dict[str, Column]]:
    """Primary flag, the condition for a contents row, and that row's columns.

    Above one storey with non-zero contents, a second one-storey row carries
    the contents value with zero limits and deductibles and primary flag 0.
    Commercial flags the first row primary only when a second row exists;
    excess always flags it primary.
    """
    has_second = F.coalesce((F.col("CovCValue") != 0) & (F.col("Model_NumberofStories") > 1), F.lit(False))
    term_kinds = ("CV", "SI", "CO")  # coverage, site and combined terms are zeroed
    secondary = {k: _zero() for k in primary if k.startswith(prefix) and k[len(prefix):len(prefix) + 2] in term_kinds and not k.endswith("CUR")}
    secondary[f"{prefix}CV6VAL"] = F.col("CovCValue").cast(MONEY)
    secondary["NUMSTORIES"] = F.lit(1)
    secondary["PRIMARYBLDG"] = F.lit("0")
    primary_flag = F.when(has_second, F.lit("1")).otherwise(F.lit("")) if commercial else F.lit("1")
    return primary_flag, has_second, secondary


def flood_locations(
    working: DataFrame, associations: DataFrame, elevation: DataFrame, profile: Profile | str
) -> DataFrame:
    """Commercial or excess flood location rows with elevation and the campus split.

    One scan: each joined row yields its primary row and, when it qualifies,
    its contents row through ``inline`` of a two-element array.
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    kind = p.flood_kind
    types = COMMERCIAL_TYPES if kind == "commercial" else EXCESS_TYPES
    rows = attach_elevation(association_rows(working, associations, types), elevation)
    primary = _flood_location_columns(p, kind)
    primary_flag, has_second, secondary = split_campus(primary, p.prefix, kind == "commercial")
    primary = {"PRIMARYBLDG": primary_flag, **primary}
    return rows.select(F.inline(_campus_rows(primary, secondary, has_second)))


def other_flood_overrides(p: Profile) -> tuple[dict[str, Column], dict[str, Column]]:
    """What other-flood account and location files have in place of the usual columns.

    The attachment point is the underlying cover and is added to the building
    value; the policy limit is the modelled flood value; the policy deductible
    falls back to coverage A's; the site deductible is always 0.
    """
    accounts = {
        "UNDCOVAMT": F.col("FloodAttachmentPoint_CovA"),
        "PARTOF": F.col("MODELED_TIV_FLOOD"),
        "BLANLIMAMT": F.col("MODELED_TIV_FLOOD"),
        "BLANDEDAMT": F.coalesce(F.col("FloodDeductible"), F.col("FloodDed_CovA")),
    }
    locations = {
        f"{p.prefix}CV4VAL": (F.col("CovAValue") + F.col("FloodAttachmentPoint_CovA")).cast(MONEY),
        f"{p.prefix}SITEDED": _zero(),
    }
    return accounts, locations


def other_flood_files(working: DataFrame, profile: Profile | str = "USFL_Other") -> tuple[DataFrame, DataFrame]:
    """Other-flood account and location files."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    of_accounts, of_locations = other_flood_overrides(p)
    return account_file(working, p, overrides=of_accounts), location_file(working, p, overrides=of_locations)
