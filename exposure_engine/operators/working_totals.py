"""Checkpoint 3a: control totals of the working table.

All non-flood profiles are totalled in one pass: each row is tagged with the
profiles it belongs to, exploded, labelled and aggregated by one
``groupBy``. Sums are partial-aggregated before the shuffle, so a hot group
(one product group or client holding a third of the rows) costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.terms import coverage_sum, limit_with_fallback, total_deductible
from exposure_engine.functions.text import in_caribbean, in_us, is_no, is_yes, norm, norm_equals, trimmed_in
from exposure_engine.sources.schemas import COVERAGES, PERIL_SITE_DEDUCTIBLE

TOTAL = "decimal(38,2)"

# Non-flood checkpoint profiles: (name, territory, peril term family).
WORKING_TOTAL_PROFILES = (
    ("USEQ", "US", "EQ"),
    ("USFF", "US", "FF"),
    ("USWF", "US", "FF"),
    ("USOW", "US", "TH"),
    ("USHU_Leak", "US", "HU"),
    ("USHU_Full", "US", "HU"),
    ("CBEQ", "CB", "EQ"),
    ("CBHU", "CB", "HU"),
)

_MODELED_FLAG = {"EQ": "EQModeled", "FF": "FFModeled", "TH": "THModeled", "HU": "HUModeled"}


def profile_condition(name: str, territory: str, peril: str) -> Column:
    cond = (in_us() if territory == "US" else in_caribbean()) & is_yes(_MODELED_FLAG[peril])
    if name == "USHU_Leak":
        cond = cond & is_no("Flood_Flag_Total")
    elif name == "USHU_Full":
        cond = cond & is_yes("Flood_Flag_Total")
    return cond


def _by_peril(peril_col: Column, per_peril: dict[str, Column]) -> Column:
    expr = None
    for peril, value in per_peril.items():
        expr = F.when(peril_col == peril, value) if expr is None else expr.when(peril_col == peril, value)
    return expr


def working_totals(
    working: DataFrame,
    product_groups: DataFrame,
    profiles: tuple[tuple[str, str, str], ...] = WORKING_TOTAL_PROFILES,
) -> DataFrame:
    """Totals per (profile, ExposureGroup) of the non-flood profiles.

    The label is the client name for US rows of business unit Clay, else the
    reporting product group from ``product_groups`` (matched trimmed and
    case-insensitive; a key listed twice repeats the row, a missing key drops
    it). Money sums are ``decimal(38,2)``; a row with a NULL term adds nothing
    to a summed-terms measure.
    """
    clay_us = in_us() & norm_equals("Main_BU", "clay")
    tags = F.array_compact(F.array(*[
        F.when(profile_condition(n, t, p), F.struct(F.lit(n).alias("profile"), F.lit(p).alias("peril")))
        for n, t, p in profiles
    ]))
    tagged = working.select(
        F.explode(tags).alias("tag"),
        clay_us.alias("clay_us"),
        F.when(clay_us, F.lit(None).cast("string")).otherwise(norm("Product_Group_ROE")).alias("group_key"),
        "ClientName", "PolicyPremium", "PolicyLimit", "Gross_Exposed_Limit",
        *[f"Cov{c}Value" for c in COVERAGES],
        *[f"Cov{c}Limit" for c in COVERAGES],
        *[f"Cov{c}limit_{p}" for p in ("EQ", "FF", "HU", "TH") for c in COVERAGES],
        *[f"{p}Ded_Cov{c}" for p in ("EQ", "FF", "HU", "TH") for c in COVERAGES],
        *[PERIL_SITE_DEDUCTIBLE[p] for p in ("EQ", "FF", "HU", "TH")],
    )
    lookup = (
        product_groups.select(norm("product_group_roe").alias("group_key"), F.col("Product_group"))
    )
    labelled = tagged.join(lookup, "group_key", "left").filter(
        F.col("clay_us") | F.col("Product_group").isNotNull()
    )
    peril = F.col("tag.peril")
    limit = _by_peril(peril, {
        p: limit_with_fallback([f"Cov{c}limit_{p}" for c in COVERAGES], [f"Cov{c}Limit" for c in COVERAGES])
        for p in ("EQ", "FF", "HU", "TH")
    })
    deductible = _by_peril(peril, {
        p: total_deductible([f"{p}Ded_Cov{c}" for c in COVERAGES], PERIL_SITE_DEDUCTIBLE[p])
        for p in ("EQ", "FF", "HU", "TH")
    })
    label = F.when(F.col("clay_us"), F.col("ClientName")).otherwise(F.col("Product_group"))
    return (
        labelled.select(
            F.col("tag.profile").alias("profile"),
            F.concat(F.col("tag.profile"), F.lit("_"), label).alias("ExposureGroup"),
            "PolicyPremium", "PolicyLimit", "Gross_Exposed_Limit",
            coverage_sum([F.col(f"Cov{c}Value") for c in COVERAGES]).alias("trv"),
            limit.alias("limit"),
            deductible.alias("ded"),
        )
        .groupBy("profile", "ExposureGroup")
        .agg(
            F.sum("PolicyPremium").cast(TOTAL).alias("PolicyPremium"),
            F.sum("PolicyLimit").cast(TOTAL).alias("PolicyLimit"),
            F.sum("Gross_Exposed_Limit").cast(TOTAL).alias("GrossExposedLimit"),
            F.count(F.lit(1)).alias("LocationCount"),
            F.sum("trv").cast(TOTAL).alias("TotalReplacementValue"),
            F.sum("limit").cast(TOTAL).alias("LocationLimit"),
            F.sum("ded").cast(TOTAL).alias("LocationDeductible"),
        )
    )


def working_totals_excess(working: DataFrame) -> DataFrame:
    """One row of excess-flood totals; the deductible is attachment points A + C.

    A global aggregate: it returns its single row even when no row qualifies.
    """
    rows = working.filter(trimmed_in("ProductType", ("EF", "EG")))
    return rows.agg(
        F.sum("PolicyPremium").cast(TOTAL).alias("PolicyPremium"),
        F.sum("PolicyLimit").cast(TOTAL).alias("PolicyLimit"),
        F.sum("Gross_Exposed_Limit").cast(TOTAL).alias("GrossExposedLimit"),
        F.count(F.lit(1)).alias("LocationCount"),
        F.sum(coverage_sum([F.col(f"Cov{c}Value") for c in COVERAGES])).cast(TOTAL).alias("TotalReplacementValue"),
        F.sum(F.col("FloodAttachmentPoint_CovA") + F.col("FloodAttachmentPoint_CovC")).cast(TOTAL)
        .alias("LocationDeductible"),
    ).select(F.lit("USFL_Excess").alias("ExposureGroup"), "*")


# The ten measures every control-total checkpoint is reduced to; non-flood
# groups leave the three flood-only ones NULL.
CONTROL_MEASURES = (
    "PolicyCount", "PolicyPremium", "PolicyLimit", "AttachmentPoint", "PolicyDeductible", "PolicySublimit",
    "LocationCountDistinct", "TotalReplacementValue", "LocationLimit", "LocationDeductible",
)
NON_FLOOD_MEASURES = (
    "PolicyCount", "PolicyPremium", "PolicyLimit", "LocationCountDistinct", "TotalReplacementValue",
    "LocationLimit", "LocationDeductible",
)


def _combine_rows(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, without a join."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def working_totals_commercial(working: DataFrame, associations: DataFrame) -> DataFrame:
    """3a for commercial flood, one row.

    Policy terms are taken once per association and flood-term group (the
    blanket limit, aggregate limit, per-occurrence deductible and sublimit of
    the group) and summed; location terms are summed over the rows as the
    location file writes them; the policy count is distinct associations.
    """
    fb = working.filter(trimmed_in("ProductType", ("FB",)))
    lookup = associations.select("AssociationName", "AssociationAcctNum")
    limit_type = F.col("BLANKET_LIMIT_TYPE")
    separate = F.col("SEPERATE_BLANKET_BUILDING_AND_CONTENT")
    per_occ = F.coalesce(limit_type == "Policy Level Per Occurrence", F.lit(False))
    annual = F.coalesce(limit_type == "Annual Aggregate", F.lit(False))
    sep_y = F.coalesce(separate == "Y", F.lit(False))
    sep_n = F.coalesce(separate == "N", F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    groups = fb.join(lookup, "AssociationName").groupBy(
        "Product_Group_ROE", "AssociationAcctNum", "BLANKET_LIMIT_TYPE", "SEPERATE_BLANKET_BUILDING_AND_CONTENT",
        "BLANKET_DED_TYPE", "FloodDeductible", "SUBLIMIT_TYPE",
    ).agg(
        F.max("Blanket_Building_Limit").alias("mb"), F.max("Blanket_Content_Limit").alias("mc"),
        F.max("Blanket_Combined_Limit").alias("mcomb"), F.sum("PolicyLimit").alias("sl"),
        F.max("Sublimit").alias("ms"),
    )
    limit1 = (
        F.when(per_occ & sep_y, F.col("mb") + F.col("mc"))
        .when(per_occ & sep_n, F.col("mcomb"))
        .when(limit_type.isNull() | (limit_type == ""), F.col("sl"))
        .otherwise(zero)
    )
    aggregate_limit = F.when(annual & sep_y, F.col("mb") + F.col("mc")).when(annual & sep_n, F.col("mcomb")) \
        .otherwise(zero)
    ded = F.when(
        F.coalesce((F.col("BLANKET_DED_TYPE") == "Per Occurrence") & (F.col("FloodDeductible") > 0), F.lit(False)),
        F.col("FloodDeductible"),
    ).otherwise(zero)
    sublimit = F.when(F.coalesce(F.col("SUBLIMIT_TYPE") == "Policy Level Per Occurrence", F.lit(False)),
                      F.col("ms")).otherwise(zero)
    policy = groups.agg(
        F.sum(ded).cast(TOTAL).alias("PolicyDeductible"),
        F.sum(limit1 + aggregate_limit).cast(TOTAL).alias("PolicyLimit"),
        F.sum(sublimit).cast(TOTAL).alias("PolicySublimit"),
    )
    per_building = "Per Building Per Occurrence"
    pb_sep = F.coalesce((limit_type == per_building) & (separate == "Y"), F.lit(False))
    pb_comb = F.coalesce((limit_type == per_building) & (separate == "N"), F.lit(False))
    ded_type = F.col("BLANKET_DED_TYPE")
    forced = F.coalesce(ded_type == per_building, F.lit(False))
    ded_sum = coverage_sum([F.col(f"FloodDed_Cov{c}") for c in COVERAGES])
    site = forced | F.coalesce(ded_sum == 0, F.lit(False))
    loc_limit = coverage_sum([
        F.when(pb_sep, F.col("Blanket_Building_Limit")).otherwise(F.col("CovAlimit_Flood")),
        F.col("CovBlimit_Flood"),
        F.when(pb_sep, F.col("Blanket_Content_Limit")).otherwise(F.col("CovClimit_Flood")),
        F.col("CovDlimit_Flood"),
        F.when(pb_comb, F.col("Blanket_Combined_Limit"))
        .when(F.coalesce(F.col("SUBLIMIT_TYPE") == per_building, F.lit(False)), F.col("Sublimit")).otherwise(zero),
    ])
    loc_ded = coverage_sum(
        [F.when(site, zero).otherwise(F.col(f"FloodDed_Cov{c}")) for c in COVERAGES]
        + [F.when(site, F.col("FloodDeductible")).otherwise(zero)]
    )
    locations = fb.agg(
        F.count_distinct("AssociationName").alias("PolicyCount"),
        F.sum("PolicyPremium").cast(TOTAL).alias("PolicyPremium"),
        F.sum("Gross_Exposed_Limit").cast(TOTAL).alias("GrossExposedLimit"),
        F.count(F.lit(1)).alias("LocationCountDistinct"),
        F.sum(coverage_sum([F.col(f"Cov{c}Value") for c in COVERAGES])).cast(TOTAL).alias("TotalReplacementValue"),
        F.sum(loc_limit).cast(TOTAL).alias("LocationLimit"),
        F.sum(loc_ded).cast(TOTAL).alias("LocationDeductible"),
    )
    merged = _combine_rows([policy, locations])
    return merged.select(
        F.lit("USFL_Commercial").alias("ExposureGroup"), "PolicyCount", "PolicyPremium", "GrossExposedLimit",
        F.lit(0).cast(TOTAL).alias("AttachmentPoint"), "PolicyDeductible", "PolicyLimit", "PolicySublimit",
        "LocationCountDistinct", "TotalReplacementValue", "LocationLimit", "LocationDeductible",
    )


def working_totals_other(working: DataFrame) -> DataFrame:
    """3a for other flood per reporting product group; lender rows of PR, VI, GU become ``Other_CB``."""
    rows = working.filter(is_yes("OTHER_FLOOD_IND"))
    lender_cb = norm_equals("QEM_Product_Group", "lender placed") & F.coalesce(
        norm("State").isin("pr", "vi", "gu"), F.lit(False)
    )
    group = F.concat(F.lit("USFL_Other_"), F.when(lender_cb, F.lit("Other_CB")).otherwise(F.col("QEM_Product_Group")))
    flood_limits = coverage_sum([F.col(f"Cov{c}limit_Flood") for c in COVERAGES])
    flood_deds = coverage_sum([F.col(f"FloodDed_Cov{c}") for c in COVERAGES])
    return rows.groupBy(group.alias("ExposureGroup")).agg(
        F.count(F.lit(1)).alias("PolicyCount"),
        F.sum("PolicyPremium").cast(TOTAL).alias("PolicyPremium"),
        F.sum("Gross_Exposed_Limit").cast(TOTAL).alias("GrossExposedLimit"),
        F.sum("FloodAttachmentPoint_CovA").cast(TOTAL).alias("AttachmentPoint"),
        F.sum(F.coalesce(F.col("FloodDeductible"), F.col("FloodDed_CovA"))).cast(TOTAL).alias("PolicyDeductible"),
        F.sum("MODELED_TIV_FLOOD").cast(TOTAL).alias("PolicyLimit"),
        F.lit(0).cast(TOTAL).alias("PolicySublimit"),
        F.count(F.lit(1)).alias("LocationCountDistinct"),
        F.sum(coverage_sum([F.col(f"Cov{c}Value") for c in COVERAGES] + [F.col("FloodAttachmentPoint_CovA")]))
        .cast(TOTAL).alias("TotalReplacementValue"),
        F.sum(flood_limits).cast(TOTAL).alias("LocationLimit"),
        F.sum(flood_deds).cast(TOTAL).alias("LocationDeductible"),
    )


def working_totals_excess_checkpoint(working: DataFrame) -> DataFrame:
    """3a for excess flood in the ten-measure form used by reconciliation."""
    rows = working.filter(trimmed_in("ProductType", ("EF", "EG")))
    return rows.agg(
        F.count_distinct("AssociationName").alias("PolicyCount"),
        F.sum("PolicyPremium").cast(TOTAL).alias("PolicyPremium"),
        F.sum("PolicyLimit").cast(TOTAL).alias("PolicyLimit"),
        F.lit(0).cast(TOTAL).alias("AttachmentPoint"),
        F.lit(0).cast(TOTAL).alias("PolicyDeductible"),
        F.lit(0).cast(TOTAL).alias("PolicySublimit"),
        F.count(F.lit(1)).alias("LocationCountDistinct"),
        F.sum(coverage_sum([F.col(f"Cov{c}Value") for c in COVERAGES])).cast(TOTAL).alias("TotalReplacementValue"),
        F.sum(coverage_sum([F.col(f"Cov{c}limit_Flood") for c in COVERAGES])).cast(TOTAL).alias("LocationLimit"),
        F.sum(F.col("FloodAttachmentPoint_CovA") + F.col("FloodAttachmentPoint_CovC")).cast(TOTAL)
        .alias("LocationDeductible"),
    ).select(F.lit("USFL_Excess").alias("ExposureGroup"), "*")


def working_checkpoint(working: DataFrame, product_groups: DataFrame, associations: DataFrame) -> DataFrame:
    """All 3a totals in the ten-measure form, one row per exposure group.

    Non-flood groups use the row count for both counts, as their files hold
    one account per location. Clients without a name form the group ``<profile>_``, as in the files.
    """
    totals = working_totals(working, product_groups).groupBy(F.coalesce("ExposureGroup", F.concat("profile", F.lit("_"))).alias("ExposureGroup"))
    summed = ("LocationCount", "PolicyPremium", "PolicyLimit", "TotalReplacementValue", "LocationLimit", "LocationDeductible")
    non_flood = totals.agg(*[F.sum(c).alias(c) for c in summed]).select(
        "ExposureGroup",
        F.col("LocationCount").alias("PolicyCount"), "PolicyPremium", "PolicyLimit",
        F.col("LocationCount").alias("LocationCountDistinct"),
        "TotalReplacementValue", "LocationLimit", "LocationDeductible",
    )
    flood = [
        working_totals_commercial(working, associations).drop("GrossExposedLimit"),
        working_totals_excess_checkpoint(working),
        working_totals_other(working).drop("GrossExposedLimit"),
    ]
    out = non_flood
    for f in flood:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select("ExposureGroup", *CONTROL_MEASURES)
