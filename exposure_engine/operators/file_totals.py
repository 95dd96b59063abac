"""Checkpoint 3b: control totals of the written import files.

Works on the account and location files of a profile as they read back. Non-flood files are joined on
``ACCNTNUM`` as written (a location repeated in the working table appears
repeated in both files and multiplies in the join, exactly as the files would
be totalled downstream); flood files are totalled one file at a time and the
one-row results merged without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.terms import coverage_sum
from exposure_engine.functions.text import norm
from exposure_engine.operators.profiles import PROFILES
from exposure_engine.operators.working_totals import CONTROL_MEASURES, TOTAL, _combine_rows

NUMBERS = (4, 5, 6, 7)


def _sum(cols: list[str]) -> Column:
    return coverage_sum([F.col(c) for c in cols])


def _location_measures(prefix: str, limit_extra: tuple[str, ...] = (), ded_cols: tuple[str, ...] | None = None) -> dict:
    deds = ded_cols if ded_cols is not None else tuple(f"{prefix}CV{n}DED" for n in NUMBERS) + (f"{prefix}SITEDED",)
    return {
        "trv": _sum([f"{prefix}CV{n}VAL" for n in NUMBERS]),
        "lim": _sum([f"{prefix}CV{n}LIMIT" for n in NUMBERS] + list(limit_extra)),
        "ded": _sum(list(deds)),
    }


def file_totals(
    profile: str, accounts: DataFrame, locations: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """3b of one non-flood profile per exposure group (ten-measure form).

    Accounts of business unit Clay are labelled by their client
    (POLICYUSERTXT1, US profiles; without one the label is empty); other accounts by the reporting group of
    their product (ACCNTNAME, matched trimmed and case-insensitive).
    """
    p = PROFILES[profile]
    loc_cols = _location_measures(p.prefix)
    loc = locations.select(F.col("ACCNTNUM").alias("LOC_ACCNTNUM"), *[v.alias(k) for k, v in loc_cols.items()])
    joined = accounts.select("ACCNTNUM", "ACCNTNAME", "USERTXT2", "POLICYUSERTXT1", "BLANPREAMT", "BLANLIMAMT").join(
        loc, F.col("ACCNTNUM") == F.col("LOC_ACCNTNUM"), "left"
    )
    lookup = product_groups.select(norm("product_group_roe").alias("k"), "Product_group")
    clay = F.coalesce(F.col("USERTXT2") == "Clay", F.lit(False))
    not_clay = F.coalesce(F.col("USERTXT2") != "Clay", F.lit(False))
    keyed = joined.withColumn("k", F.when(not_clay, norm("ACCNTNAME")))
    labelled = keyed.join(lookup, "k", "left").withColumn(
        "label",
        F.when(clay & F.lit(p.territory == "US"), F.coalesce("POLICYUSERTXT1", F.lit(""))).when(not_clay, F.col("Product_group")),
    ).filter(F.col("label").isNotNull())
    return labelled.groupBy(F.concat(F.lit(f"{p.name}_"), F.col("label")).alias("ExposureGroup")).agg(
        F.count(F.lit(1)).alias("PolicyCount"),
        F.sum("BLANPREAMT").cast(TOTAL).alias("PolicyPremium"),
        F.sum("BLANLIMAMT").cast(TOTAL).alias("PolicyLimit"),
        F.count_distinct("LOC_ACCNTNUM").alias("LocationCountDistinct"),
        F.sum("trv").cast(TOTAL).alias("TotalReplacementValue"),
        F.sum("lim").cast(TOTAL).alias("LocationLimit"),
        F.sum("ded").cast(TOTAL).alias("LocationDeductible"),
    )


def flood_file_totals(kind: str, accounts: DataFrame, locations: DataFrame, prefix: str = "WS") -> DataFrame:
    """3b of the commercial or excess flood files, one row."""
    if kind == "commercial":
        policy_limit = F.col("BLANLIMAMT") + F.col("COV1LIMIT") + F.col("COV2LIMIT")
        sublimit = F.sum("COND1LIMIT").cast(TOTAL)
        loc = _location_measures(prefix, limit_extra=(f"{prefix}COMBINEDLIM",))
        group = "USFL_Commercial"
    else:
        policy_limit = F.col("BLANLIMAMT")
        sublimit = F.lit(0).cast(TOTAL)
        loc = _location_measures(prefix, ded_cols=(f"{prefix}CV4DED", f"{prefix}CV6DED"))
        group = "USFL_Excess"
    acct = accounts.agg(
        F.count_distinct("ACCNTNUM").alias("PolicyCount"),
        F.sum("BLANPREAMT").cast(TOTAL).alias("PolicyPremium"),
        F.lit(0).cast(TOTAL).alias("AttachmentPoint"),
        F.sum("BLANDEDAMT").cast(TOTAL).alias("PolicyDeductible"),
        F.sum(policy_limit).cast(TOTAL).alias("PolicyLimit"),
        sublimit.alias("PolicySublimit"),
    )
    locs = locations.agg(
        F.count_distinct("LOCNUM").alias("LocationCountDistinct"),
        F.count(F.lit(1)).alias("LocationCountCampus"),
        F.sum(loc["trv"]).cast(TOTAL).alias("TotalReplacementValue"),
        F.sum(loc["lim"]).cast(TOTAL).alias("LocationLimit"),
        F.sum(loc["ded"]).cast(TOTAL).alias("LocationDeductible"),
    )
    return _combine_rows([acct, locs]).select(F.lit(group).alias("ExposureGroup"), *CONTROL_MEASURES,
                                               "LocationCountCampus")


def other_flood_file_totals(accounts: DataFrame, locations: DataFrame, prefix: str = "WS") -> DataFrame:
    """3b of the other-flood files per product group; Caribbean accounts share ``Other_CB``."""
    loc = _location_measures(prefix, ded_cols=tuple(f"{prefix}CV{n}DED" for n in NUMBERS))
    locs = locations.select(F.col("ACCNTNUM").alias("LOC_ACCNTNUM"), "LOCNUM", *[v.alias(k) for k, v in loc.items()])
    joined = accounts.filter(F.col("LOBNAME").isin("FLD Other", "FLD Other Clay", "FLD Other CB")).join(
        locs, F.col("ACCNTNUM") == F.col("LOC_ACCNTNUM"), "left"
    )
    label = F.when(F.col("LOBNAME") == "FLD Other CB", F.lit("Other_CB")).otherwise(F.col("USERTXT1"))
    return joined.groupBy(F.concat(F.lit("USFL_Other_"), label).alias("ExposureGroup")).agg(
        F.count(F.lit(1)).alias("PolicyCount"),
        F.sum("BLANPREAMT").cast(TOTAL).alias("PolicyPremium"),
        F.sum("BLANLIMAMT").cast(TOTAL).alias("PolicyLimit"),
        F.sum("UNDCOVAMT").cast(TOTAL).alias("AttachmentPoint"),
        F.sum("BLANDEDAMT").cast(TOTAL).alias("PolicyDeductible"),
        F.lit(0).cast(TOTAL).alias("PolicySublimit"),
        F.count_distinct("LOCNUM").alias("LocationCountDistinct"),
        F.count(F.lit(1)).alias("LocationCountCampus"),
        F.sum("trv").cast(TOTAL).alias("TotalReplacementValue"),
        F.sum("lim").cast(TOTAL).alias("LocationLimit"),
        F.sum("ded").cast(TOTAL).alias("LocationDeductible"),
    )
