"""Account and location import files of one peril profile.

Each file is a row filter and a layout, the list of its columns as expressions over
the working table. One file alone is a filtered ``select``; many files are
written from one scan, which gives each row to the layouts whose filter it passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.terms import (
    country_code,
    masked_coordinate,
    split_deductible,
    year_built,
)
from exposure_engine.functions.text import norm, norm_equals
from exposure_engine.operators.profiles import PROFILES, Profile
from exposure_engine.sources.schemas import COVERAGES, PERIL_SITE_DEDUCTIBLE

CURRENCY = "USD"
# Vendor coverage numbers of coverages A-D.
COVERAGE_NUMBERS = (4, 5, 6, 7)

ACCOUNT_COLUMNS = (
    "ACCNTNUM ACCNTNAME ACCGRPNAME UWRITRNAME PRODID BRANCHNAME PRODNAME CEDANTID CEDANTNAME POLICYNUM "
    "LOBNAME INCEPTDATE EXPIREDATE UNDCOVAMT UNDCOVCUR PARTOF PARTOFCUR POLICYTYPE POLICYSTRUCTURE "
    "MINDEDAMT MINDEDCUR MAXDEDAMT MAXDEDCUR BLANDEDAMT BLANDEDCUR BLANLIMAMT BLANLIMCUR BLANPREAMT "
    "BLANPRECUR COMBINEDLIM COMBINEDLCUR COMBINEDDED COMBINEDDCUR COMBINEDPREM COMBINEDPCUR COVBASE "
    "LIMITGU USERDEF1 USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2 POLICYUSERTXT1 POLICYUSERTXT2 "
    "POLICYUSERTXT3 POLICYUSERTXT4"
).split()


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _text(value: str) -> Column:
    return F.lit(value).cast("string")


def profile_rows(working: DataFrame, profile: Profile | str) -> DataFrame:
    """Working rows that belong to a profile (repeated rows stay repeated)."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    return working.filter(p.row_filter())


def account_layout(profile: Profile | str, cedant: str = "CEDANT", overrides: dict[str, Column] | None = None) -> list[Column]:
    """The columns of the account file of a profile extracted per location.

    ``overrides`` replaces the expression of named columns (used by other flood).
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    if p.is_flood and p.flood_kind != "other":
        raise ValueError(f"{p.name} accounts are rolled up by association; use the flood operators")
    names = tuple(n for n in ACCOUNT_COLUMNS if n not in p.drop_account_columns)
    cols = account_columns(p, cedant, overrides, tuple(n for n in names if not n.endswith("CUR")))
    return [(_text(CURRENCY) if n.endswith("CUR") else cols[n]).alias(n) for n in names]


def account_file(
    working: DataFrame, profile: Profile | str, cedant: str = "CEDANT", overrides: dict[str, Column] | None = None
) -> DataFrame:
    """The 47-column account file of a profile extracted per location: one account and policy each."""
    return profile_rows(working, profile).select(*account_layout(profile, cedant, overrides))


def account_columns(
    p: Profile, cedant: str = "CEDANT", overrides: dict[str, Column] | None = None,
    names: tuple[str, ...] | None = None,
) -> dict[str, Column]:
    """Expressions of the account-file columns of a profile (currency columns excluded).

    ``names`` limits which expressions are built; plans that only total a few
    columns then stay small.
    """
    rules = {
        "ACCNTNUM": lambda: F.col("LocationID"),
        "ACCNTNAME": lambda: F.col("Product_Group_ROE"),
        "ACCGRPNAME": lambda: F.col("Product_Group_ROE"),
        "UWRITRNAME": lambda: _text(""),
        "PRODID": lambda: _text(""),
        "BRANCHNAME": lambda: F.col("PolicyNumber"),
        "PRODNAME": lambda: _text(""),
        "CEDANTID": lambda: _text(cedant),
        "CEDANTNAME": lambda: _text(cedant),
        "POLICYNUM": lambda: F.col("LocationID"),
        "LOBNAME": p.lob_name,
        "INCEPTDATE": lambda: F.col("EffectiveDate"),
        "EXPIREDATE": lambda: F.col("ExpirationDate"),
        "UNDCOVAMT": _zero,
        "PARTOF": lambda: F.col("PolicyLimit"),
        "POLICYTYPE": lambda: F.lit(p.policy_type),
        "POLICYSTRUCTURE": lambda: F.lit(1),
        "MINDEDAMT": _zero,
        "MAXDEDAMT": _zero,
        "BLANDEDAMT": _zero,
        "BLANLIMAMT": lambda: F.col("PolicyLimit"),
        "BLANPREAMT": lambda: F.col("PolicyPremium"),
        "COMBINEDLIM": _zero,
        "COMBINEDDED": _zero,
        "COMBINEDPREM": _zero,
        "COVBASE": lambda: F.lit(0),
        "LIMITGU": lambda: F.lit(0),
        "USERDEF1": lambda: F.col(p.bucket),
        "USERDEF2": lambda: F.col("FHCFIndicator"),
        "USERDEF3": lambda: F.col("QS_Indicator"),
        "USERDEF4": lambda: F.col("ProductType"),
        "USERTXT1": lambda: F.col("QEM_Product_Group"),
        "USERTXT2": lambda: F.col("BusinessUnit"),
        "POLICYUSERTXT1": lambda: F.when(F.col("BusinessUnit") == F.lit("Clay"), F.col("ClientName"))
        .otherwise(F.col("AccountNumber")),
        "POLICYUSERTXT2": lambda: F.col("GroupedLOB"),
        "POLICYUSERTXT3": lambda: F.col("NetLegalEntity"),
        "POLICYUSERTXT4": lambda: F.col("LegalEntity"),
    }
    overrides = overrides or {}
    wanted = names if names is not None else tuple(rules)
    return {n: overrides[n] if n in overrides else rules[n]() for n in wanted}


def wildfire_suppression(
    excluded_policies: tuple[str, ...] = (),
    clay_effective_from: dt.date = dt.date(2025, 2, 1),
) -> Column:
    """1 (active suppression) for eligible California dwellings, else 0 (unknown).

    Eligible: California, fire-following cover, mobile home or single-family
    dwelling, product not 09/69, policy not excluded, business unit known; Clay also
    needs an effective date on or after ``clay_effective_from``.
    """
    base = (
        norm_equals("State", "ca")
        & norm_equals("FireFollowingCoverage", "y")
        & F.coalesce(F.col("PROPERTYTYPE_GENERAL").isin("Mobile Home", "Single Family Dwelling"), F.lit(False))
        & F.coalesce(~F.trim(F.col("ProductType")).isin("09", "69"), F.lit(False))
    )
    if excluded_policies:
        base = base & F.coalesce(~F.col("PolicyNumber").isin(*excluded_policies), F.lit(False))
    base = base & F.col("BusinessUnit").isNotNull()
    clay = norm_equals("BusinessUnit", "clay")
    dated = F.coalesce(F.col("EffectiveDate") >= F.lit(clay_effective_from), F.lit(False))
    return F.when(base & (~clay | dated), F.lit(1)).otherwise(F.lit(0))


Named = list[tuple[str, Column]]


def location_terms(p: Profile, names: tuple[str, ...] | None = None) -> Named:
    """Per-coverage value, limit and deductible columns under the profile's prefix.

    ``names`` limits which expressions are built.
    """
    terms = p.terms
    pre = p.prefix
    cov_deds = [f"{terms}Ded_Cov{c}" for c in COVERAGES]
    split: dict[str, tuple[list[Column], Column]] = {}

    def deductibles() -> tuple[list[Column], Column]:
        if "d" not in split:
            split["d"] = split_deductible(cov_deds, PERIL_SITE_DEDUCTIBLE[terms])
        return split["d"]

    rules: list[tuple[str, object]] = []
    for num, c in zip(COVERAGE_NUMBERS, COVERAGES):
        rules += [(f"{pre}CV{num}VAL", lambda c=c: F.col(f"Cov{c}Value")), (f"{pre}CV{num}VCUR", None)]
    for num, c in zip(COVERAGE_NUMBERS, COVERAGES):
        rules += [(f"{pre}CV{num}LIMIT", lambda c=c: F.col(f"Cov{c}limit_{terms}")), (f"{pre}CV{num}LCUR", None)]
    for i, num in enumerate(COVERAGE_NUMBERS):
        rules += [(f"{pre}CV{num}DED", lambda i=i: deductibles()[0][i]), (f"{pre}CV{num}DCUR", None)]
    rules += [
        (f"{pre}SITELIM", _zero), (f"{pre}SITELCUR", None),
        (f"{pre}SITEDED", lambda: deductibles()[1]), (f"{pre}SITEDCUR", None),
        (f"{pre}COMBINEDLIM", _zero), (f"{pre}COMBINEDLCUR", None),
        (f"{pre}COMBINEDDED", _zero), (f"{pre}COMBINEDDCUR", None),
    ]
    wanted = set(names) if names is not None else None
    return [
        (n, _text(CURRENCY) if build is None else build())
        for n, build in rules
        if wanted is None or n in wanted
    ]


def location_header(p: Profile) -> Named:
    """Identity, address, geocode and building columns shared by every location file."""
    if p.territory == "CB":
        country = F.when(norm("State") == "pr", F.lit("PRI")).otherwise(F.lit("VIR"))
    elif p.flood_kind == "other":
        country = country_code("State", "USA")
    else:
        country = F.lit("USA")
    return [
        ("ACCNTNUM", F.col("LocationID")),
        ("LOCNUM", F.col("LocationID")),
        ("LOCNAME", F.col("PolicyNumber")),
        ("ADDRESSNUM", _text("")),
        ("STREETNAME", F.col("Street")),
        ("DISTRICT", _text("")),
        ("DSTRCTCODE", _text("")),
        ("CITY", F.col("City")),
        ("CITYCODE", _text("")),
        ("STATE", _text("")),
        ("STATECODE", F.col("State")),
        ("POSTALCODE", F.col("ZIPCODE")),
        ("COUNTY", F.col("County")),
        ("COUNTYCODE", F.col("CountyNBR")),
        ("CRESTA", _text("")),
        ("Latitude", masked_coordinate("GeocodingLevel", "Latitude")),
        ("Longitude", masked_coordinate("GeocodingLevel", "Longitude")),
        ("FLOORAREA", F.col("Model_SQF")),
        ("AREAUNIT", _text("2")),
        ("CNTRYSCHEME", _text("ISO3A")),
        ("CNTRYCODE", country),
        ("NUMBLDGS", F.lit(1)),
        ("BLDGSCHEME", _text("RMS")),
        ("BLDGCLASS", F.col(p.construction)),
        ("OCCSCHEME", _text("ATC")),
        ("OCCTYPE", F.col("OccType")),
        ("YEARBUILT", year_built("Model_YearBuilt")),
        ("NUMSTORIES", F.col("Model_NumberofStories")),
    ]


def location_layout(
    profile: Profile | str, excluded_policies: tuple[str, ...] = (), overrides: dict[str, Column] | None = None
) -> list[Column]:
    """The columns of the location file of a profile extracted per location.

    ``overrides`` replaces the expression of named columns (used by other flood).
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    if p.flood_kind in ("commercial", "excess"):
        raise ValueError(f"{p.name} locations need elevation and the campus split; use the flood operators")
    extras: Named = [(dst, F.col(src) if src else F.lit(0)) for dst, src in p.extra_location]
    if p.wildfire_suppression:
        extras.append(("WFSUPPRESS", wildfire_suppression(excluded_policies)))
    tail: Named = [
        ("USERTXT1", F.col("CRIndicator")),
        ("USERTXT2", F.col("ProductType")),
        ("USERID1", _text("")),
        ("USERID2", _text("")),
        ("PRIMARYBLDG", _text("")),
    ]
    named = [*location_header(p), *location_terms(p), *extras, *tail]
    overrides = overrides or {}
    return [overrides.get(n, c).alias(n) for n, c in named]


def location_file(
    working: DataFrame,
    profile: Profile | str,
    excluded_policies: tuple[str, ...] = (),
    overrides: dict[str, Column] | None = None,
) -> DataFrame:
    """Location file of a profile extracted per location, one row each."""
    return profile_rows(working, profile).select(*location_layout(profile, excluded_policies, overrides))


EARTHQUAKE_ACCOUNT_COLUMNS = (
    "ACCNTNUM ACCNTNAME BRANCHNAME POLICYNUM LOBNAME INCEPTDATE EXPIREDATE PARTOF BLANLIMAMT BLANPREAMT "
    "USERDEF1 USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2 POLICYUSERTXT1 POLICYUSERTXT2 POLICYUSERTXT3 "
    "POLICYUSERTXT4"
).split()

LOCATION_TERM_COLUMNS = (
    "ACCNTNUM LOCNUM Latitude Longitude YEARBUILT CNTRYCODE BLDGCLASS OCCTYPE NUMSTORIES"
).split()


def location_summary_columns(prefix: str) -> list[str]:
    """The term columns of a location file, in the order the reports use."""
    cols = list(LOCATION_TERM_COLUMNS)
    cols += [f"{prefix}CV{n}VAL" for n in COVERAGE_NUMBERS]
    cols += [f"{prefix}CV{n}LIMIT" for n in COVERAGE_NUMBERS]
    cols += [f"{prefix}CV{n}DED" for n in COVERAGE_NUMBERS]
    cols.append(f"{prefix}SITEDED")
    return cols
