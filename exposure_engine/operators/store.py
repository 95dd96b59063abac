"""Checkpoints 3d and 3e over the exposure store.

The store holds several databases; every id is scoped by ``db_name``, so
every join key includes it. Locations and policies are first aggregated to
their account ``(db_name, ACCGRPID)`` and memberships to
``(db_name, PORTNAME, ACCGRPID)`` with their multiplicity, then the two small
sides are joined. This is exact for sums and counts over the fan-out join
(an account listed twice in a portfolio counts twice) and shuffles
account-level rows instead of location x membership rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.money import TOTAL, sum_present, times

DEFAULT_PERIOD = "202512"
DEFAULT_PRIOR_PERIOD = "202509"
DEFAULT_CYCLE = "Quarterly"

# Geocode resolution codes 1-10 and their descriptions; any other code is "Null".
GEOCODE_DESCRIPTIONS = (
    "Coordinate",
    "Street address",
    "High Resolution Postcode / Street Block",
    "Street Name",
    "Postcode",
    "City District/ Admin4",
    "City/Town",
    "District / Municipality/Admin3",
    "County/Admin2",
    "State/Province/Admin1",
)


def store_filter(period: str = DEFAULT_PERIOD, cycle_type: str = DEFAULT_CYCLE) -> Column:
    """Databases of one period and cycle: the name contains ``EDM``, the period and the cycle type."""
    db = F.col("db_name")
    return db.contains("EDM") & db.contains(period) & db.contains(cycle_type)


def period_filter(period: str, cycle_type: str = DEFAULT_CYCLE) -> Column:
    """Databases named ``EDM_<period>_<cycle>_<profile>``."""
    return F.col("db_name").startswith(f"EDM_{period}_{cycle_type}_")


def current_databases(portfolio: DataFrame, db_filter: Column) -> DataFrame:
    """One row per selected database with its flood flag and portfolio count."""
    return (
        portfolio.filter(db_filter)
        .groupBy("db_name")
        .agg(F.count(F.lit(1)).alias("portfolios"))
        .select("db_name", F.col("db_name").contains("USFL").alias("is_flood"), "portfolios")
    )


def memberships(
    portfolio: DataFrame, portacct: DataFrame, db_filter: Column, label: Column | None = None
) -> DataFrame:
    """Membership rows with their portfolio name: (db_name, PORTINFOID, PORTNAME, PORTACCTID, ACCGRPID).

    ``label`` replaces the portfolio name (to fold several portfolios into one report line).
    """
    name = label if label is not None else F.col("PORTNAME")
    ports = (
        portfolio.filter(db_filter).select("db_name", "PORTINFOID", name.alias("PORTNAME"))
    )
    return portacct.filter(db_filter).join(ports, ["db_name", "PORTINFOID"])


def membership_counts(
    portfolio: DataFrame, portacct: DataFrame, db_filter: Column, label: Column | None = None
) -> DataFrame:
    """(db_name, PORTNAME, ACCGRPID, mult): how many membership rows list the account."""
    return (
        memberships(portfolio, portacct, db_filter, label)
        .groupBy("db_name", "PORTNAME", "ACCGRPID")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


def location_measures(location: DataFrame) -> DataFrame:
    """Per location: coverage value, limit and deductible sums and the site deductible sum."""
    return location.select(
        "db_name", "LOCID", "ACCGRPID", "GeoResolutionCode",
        sum_present(F.transform("coverages", lambda c: c["VALUEAMT"])).alias("CovValue"),
        sum_present(F.transform("coverages", lambda c: c["LIMITAMT"])).alias("CovLimit"),
        sum_present(F.concat(
            F.array("EQSITEDEDAMT", "HUSITEDEDAMT", "TOSITEDEDAMT", "FRSITEDEDAMT"),
            F.transform("coverages", lambda c: c["DEDUCTAMT"]),
        )).alias("Deductible"),
        sum_present(F.transform("coverages", lambda c: c["DEDUCTAMT"])).alias("CoverageDeductible"),
        "HUSITEDEDAMT",
    )


def policy_totals(
    portfolio: DataFrame, portacct: DataFrame, policy: DataFrame, db_filter: Column, label: Column | None = None
) -> DataFrame:
    """3d policy totals per (db_name, PORTNAME) with at least one joined policy.

    ``Accounts`` (distinct accounts with a policy) is kept for the flood form.
    """
    per_account = (
        policy.filter(db_filter)
        .groupBy("db_name", "ACCGRPID")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("BLANLIMAMT").alias("lim"),
            F.sum("BLANPREAMT").alias("pre"),
            F.sum("UNDCOVAMT").alias("att"),
            F.sum("BLANDEDAMT").alias("ded"),
        )
    )
    joined = membership_counts(portfolio, portacct, db_filter, label).join(per_account, ["db_name", "ACCGRPID"])
    m = F.col("mult")
    return joined.groupBy("db_name", "PORTNAME").agg(
        F.sum(m * F.col("n")).cast("bigint").alias("PolicyCount"),
        F.count(F.lit(1)).alias("Accounts"),
        F.sum(times(F.col("lim"), m)).cast(TOTAL).alias("PolicyLimit"),
        F.sum(times(F.col("pre"), m)).cast(TOTAL).alias("PolicyPremium"),
        F.sum(times(F.col("att"), m)).cast(TOTAL).alias("Attachment"),
        F.sum(times(F.col("ded"), m)).cast(TOTAL).alias("PolicyDeductible"),
    )


def _location_per_account(location: DataFrame, db_filter: Column, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        location_measures(location.filter(db_filter))
        .groupBy("db_name", "ACCGRPID", *by)
        .agg(
            F.count_distinct("LOCID").alias("n_loc"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("CovValue").alias("val"),
            F.sum("CovLimit").alias("lim"),
            F.sum("Deductible").alias("ded"),
            F.sum("CoverageDeductible").alias("cov_ded"),
            F.sum("HUSITEDEDAMT").alias("wind_ded"),
        )
    )


def location_totals(
    portfolio: DataFrame, portacct: DataFrame, location: DataFrame, db_filter: Column, label: Column | None = None,
    per_account_level: DataFrame | None = None,
) -> DataFrame:
    """3d location totals per (db_name, PORTNAME) with a joined location.

    ``DistinctLocations`` counts each location once per portfolio; the other
    measures count it once per membership row. ``CoverageDeductible`` (coverage
    deductibles only) and ``WindSiteDeductible`` feed the flood form.
    """
    # Built from the per-(account, geocode level) aggregate that the geocode
    # summary also uses, so a plan holding both aggregates locations once.
    if per_account_level is None:
        per_account_level = location_per_account_level(location, db_filter)
    per_account = per_account_level.groupBy(
        "db_name", "ACCGRPID"
    ).agg(*[F.sum(c).alias(c) for c in ("n_loc", "n_rows", "val", "lim", "ded", "cov_ded", "wind_ded")])
    joined = membership_counts(portfolio, portacct, db_filter, label).join(per_account, ["db_name", "ACCGRPID"])
    m = F.col("mult")
    return joined.groupBy("db_name", "PORTNAME").agg(
        F.sum("n_loc").cast("bigint").alias("DistinctLocations"),
        F.sum(m * F.col("n_rows")).cast("bigint").alias("LocationRows"),
        F.sum(times(F.col("val"), m)).cast(TOTAL).alias("TotalValue"),
        F.sum(times(F.col("lim"), m)).cast(TOTAL).alias("TotalLimit"),
        F.sum(times(F.col("ded"), m)).cast(TOTAL).alias("Deductible"),
        F.sum(times(F.col("cov_ded"), m)).cast(TOTAL).alias("CoverageDeductible"),
        F.sum(times(F.col("wind_ded"), m)).cast(TOTAL).alias("WindSiteDeductible"),
    )


def deductible_totals(portfolio: DataFrame, portacct: DataFrame, location: DataFrame, db_filter: Column) -> DataFrame:
    """3d deductibles per (db_name, PORTNAME): site deductibles of the four perils plus coverage deductibles."""
    joined = membership_counts(portfolio, portacct, db_filter).join(
        _location_per_account(location, db_filter), ["db_name", "ACCGRPID"]
    )
    return joined.groupBy("db_name", "PORTNAME").agg(
        F.sum(times(F.col("ded"), F.col("mult"))).cast(TOTAL).alias("LocationDeductible")
    )


def geocode_description(code: Column) -> Column:
    labels = F.array(*[F.lit(x) for x in GEOCODE_DESCRIPTIONS])
    known = code.isNotNull() & code.between(1, len(GEOCODE_DESCRIPTIONS))
    return F.when(known, F.element_at(labels, code)).otherwise(F.lit("Null"))


def location_per_account_level(location: DataFrame, db_filter: Column) -> DataFrame:
    """Location measures aggregated per (db_name, ACCGRPID, GeoResolutionCode); shared by 3d and 3e."""
    return _location_per_account(location, db_filter, by=("GeoResolutionCode",))


def geocode_summary(
    portfolio: DataFrame, portacct: DataFrame, location: DataFrame, db_filter: Column,
    per_account_level: DataFrame | None = None,
) -> DataFrame:
    """3e per (db_name, PORTNAME, GeoResolutionCode): distinct locations, TIV (limits), TRV (values)."""
    if per_account_level is None:
        per_account_level = location_per_account_level(location, db_filter)
    joined = membership_counts(portfolio, portacct, db_filter).join(per_account_level, ["db_name", "ACCGRPID"])
    m = F.col("mult")
    return (
        joined.groupBy("db_name", "PORTNAME", "GeoResolutionCode")
        .agg(
            F.sum("n_loc").cast("bigint").alias("RiskCount"),
            F.sum(times(F.col("lim"), m)).cast(TOTAL).alias("TIV"),
            F.sum(times(F.col("val"), m)).cast(TOTAL).alias("TRV"),
        )
        .select(
            "db_name", "PORTNAME", "GeoResolutionCode",
            geocode_description(F.col("GeoResolutionCode")).alias("GeocodeDescription"),
            "RiskCount", "TIV", "TRV",
        )
    )


# Expected share of a portfolio's risks per geocode level and the allowed
# deviation, both in percent: (description, expected, threshold).
DEFAULT_GEOCODE_THRESHOLDS = (
    ("Coordinate", 60.0, 25.0),
    ("Street address", 20.0, 15.0),
    ("Postcode", 10.0, 10.0),
    ("Null", 0.0, 5.0),
)


def distribution_check(
    summary: DataFrame,
    thresholds: tuple[tuple[str, float, float], ...] | DataFrame = DEFAULT_GEOCODE_THRESHOLDS,
    import_file: Column | None = None,
) -> DataFrame:
    """Each listed level's share of a portfolio's risks within expected +/- threshold.

    Bounds are clamped to 0-100 and inclusive; an absent level has share 0;
    portfolios without risks are skipped. The test uses the exact share, the
    reported ``Share`` is rounded to 3 places afterwards.

    ``thresholds`` is either one list for every portfolio or a table
    ``(import_file, GeocodeDescription, expected, threshold)``; with a table,
    each portfolio uses the rows of its import file (``import_file``, by
    default the profile part of its database name) and portfolios whose file
    has no thresholds are skipped.
    """
    per_level = summary.groupBy("db_name", "PORTNAME", "GeocodeDescription").agg(
        F.sum("RiskCount").alias("n")
    )
    per_portfolio = per_level.groupBy("db_name", "PORTNAME").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("GeocodeDescription", "n"))).alias("levels"),
    ).filter(F.col("total") > 0)
    if isinstance(thresholds, DataFrame):
        file_col = import_file if import_file is not None else F.regexp_extract(
            F.col("db_name"), r"^EDM_[0-9]{6}_[^_]+_(.+)$", 1)
        rules = thresholds.groupBy("import_file").agg(F.collect_list(F.struct(
            F.col("GeocodeDescription").alias("d"), F.col("expected").cast("double").alias("e"),
            F.col("threshold").cast("double").alias("t"))).alias("rules"))
        exploded = per_portfolio.withColumn("import_file", file_col).join(
            rules, "import_file"
        ).select("db_name", "PORTNAME", "total", "levels", F.explode("rules").alias("r"))
    else:
        fixed = F.array(*[
            F.struct(F.lit(d).alias("d"), F.lit(float(e)).alias("e"), F.lit(float(t)).alias("t"))
            for d, e, t in thresholds
        ])
        exploded = per_portfolio.select("db_name", "PORTNAME", "total", "levels", F.explode(fixed).alias("r"))
    count = F.coalesce(F.try_element_at(F.col("levels"), F.col("r.d")), F.lit(0))
    share = F.lit(100.0) * count.cast("double") / F.col("total").cast("double")
    lower = F.greatest(F.lit(0.0), F.col("r.e") - F.col("r.t"))
    upper = F.least(F.lit(100.0), F.col("r.e") + F.col("r.t"))
    return exploded.select(
        "db_name", "PORTNAME",
        F.col("r.d").alias("GeocodeDescription"),
        F.round(share, 3).alias("Share"),
        lower.alias("Lower"),
        upper.alias("Upper"),
        share.between(lower, upper).alias("Passed"),
    )


FLOOD_MARKER = "USFL"
FOLDED_CLIENT_PORTFOLIO = "USFL_Other_Clay"


def flood_label() -> Column:
    """Flood databases report every portfolio whose name mentions Clay as one line."""
    return F.when(F.col("PORTNAME").ilike("%clay%"), F.lit(FOLDED_CLIENT_PORTFOLIO)).otherwise(F.col("PORTNAME"))


def _merge(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Outer-merge frames keyed alike with disjoint measures: union, then one aggregate per key."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.groupBy(*keys).agg(*[F.max(c).alias(c) for c in merged.columns if c not in keys])


STORE_MEASURES = (
    "PolicyCount", "PolicyPremium", "PolicyLimit", "AttachmentPoint", "PolicyDeductible", "PolicySublimit",
    "LocationCountDistinct", "LocationCountCampus", "TotalReplacementValue", "LocationLimit", "LocationDeductible",
)


def store_checkpoint(
    portfolio: DataFrame, portacct: DataFrame, policy: DataFrame, location: DataFrame, db_filter: Column
) -> DataFrame:
    """3d merged: one row per (db_name, PORTNAME) with eleven measures.

    Non-flood databases count joined policy rows and add site and coverage
    deductibles. Flood databases fold Clay portfolios into one line, count
    distinct accounts, and take coverage deductibles only, except commercial
    portfolios, which add the wind site deductible. Measures a side lacks are 0.
    """
    flood_db = F.col("db_name").contains(FLOOD_MARKER)
    parts = []
    for is_flood in (False, True):
        dbf = db_filter & (flood_db if is_flood else ~flood_db)
        label = flood_label() if is_flood else None
        pol = policy_totals(portfolio, portacct, policy, dbf, label)
        loc = location_totals(portfolio, portacct, location, dbf, label)
        commercial = F.col("PORTNAME").ilike("%commercial%")
        pol = pol.select(
            "db_name", "PORTNAME",
            (F.col("Accounts") if is_flood else F.col("PolicyCount")).alias("PolicyCount"),
            "PolicyPremium", "PolicyLimit", F.col("Attachment").alias("AttachmentPoint"), "PolicyDeductible",
        )
        loc_ded = (
            F.when(commercial, F.coalesce(F.col("CoverageDeductible"), F.lit(0)) + F.coalesce(F.col("WindSiteDeductible"), F.lit(0)))
            .otherwise(F.col("CoverageDeductible"))
            if is_flood else F.col("Deductible")
        )
        loc = loc.select(
            "db_name", "PORTNAME", F.col("DistinctLocations").alias("LocationCountDistinct"),
            F.col("LocationRows").alias("LocationCountCampus"), F.col("TotalValue").alias("TotalReplacementValue"),
            F.col("TotalLimit").alias("LocationLimit"), loc_ded.cast(TOTAL).alias("LocationDeductible"),
        )
        parts.append(_merge([pol, loc], ["db_name", "PORTNAME"]))
    merged = parts[0].unionByName(parts[1])
    zero = F.lit(0)
    return merged.select(
        "db_name", "PORTNAME",
        *[F.coalesce(F.col(c), zero).cast("bigint" if c.startswith(("PolicyCount", "LocationCount")) else TOTAL)
          .alias(c) if c in merged.columns else zero.cast(TOTAL).alias(c) for c in STORE_MEASURES],
    )


def commercial_terms(
    portfolio: DataFrame, portacct: DataFrame, policy: DataFrame, location: DataFrame, db_filter: Column
) -> DataFrame:
    """3d commercial flood terms per commercial portfolio of the flood databases.

    Blanket limit, coverage deductibles plus the wind site deductible. The
    policy-coverage limits and policy conditions (sublimits) are not part of
    the store extract, so ``PolicyCoverageLimit`` and ``PolicySublimit`` are NULL.
    """
    dbf = db_filter & F.col("db_name").contains(FLOOD_MARKER)
    commercial = portfolio.filter(F.col("PORTNAME").ilike("%commercial%"))
    pol = policy_totals(commercial, portacct, policy, dbf)
    loc = location_totals(commercial, portacct, location, dbf)
    merged = _merge([
        pol.select("db_name", "PORTNAME", F.col("PolicyLimit").alias("BlanketLimit")),
        loc.select("db_name", "PORTNAME", "CoverageDeductible", "WindSiteDeductible"),
    ], ["db_name", "PORTNAME"])
    return merged.select(
        "db_name", "PORTNAME", "BlanketLimit",
        F.lit(None).cast(TOTAL).alias("PolicyCoverageLimit"),
        F.lit(None).cast(TOTAL).alias("PolicySublimit"),
        (F.coalesce(F.col("CoverageDeductible"), F.lit(0)) + F.coalesce(F.col("WindSiteDeductible"), F.lit(0)))
        .cast(TOTAL).alias("LocationDeductible"),
    )
