"""Column rules of the import-file extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposure_engine.functions.text import col_of, norm

ZIP_LEVEL_LABELS = ("Zipcode Level", "UW_Spectrum_Zipcode Level")
UNKNOWN_YEAR = "12/31/9999"
OLDEST_YEAR_TEXT = "1800"


def year_built(c: str | Column = "Model_YearBuilt") -> Column:
    """``'12/31/<year>'``; ``'0'`` and text sorting at or below ``'1800'`` give ``12/31/9999``."""
    y = col_of(c)
    return (
        F.when(y.isNull(), F.lit(None).cast("string"))
        .when((y == F.lit("0")) | (F.rtrim(y) <= F.lit(OLDEST_YEAR_TEXT)), F.lit(UNKNOWN_YEAR))
        .otherwise(F.concat(F.lit("12/31/"), y))
    )


def masked_coordinate(level: str | Column, coordinate: str | Column) -> Column:
    """Zero a coordinate geocoded only to a zip code (or not at all)."""
    lvl = col_of(level)
    return F.when(lvl.isNull() | lvl.isin(*ZIP_LEVEL_LABELS), F.lit(0.0)).otherwise(col_of(coordinate))


def coverage_sum(cols: list[Column]) -> Column:
    """Sum of terms; NULL when any term is NULL (a row with a gap adds nothing)."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def split_deductible(cov_deds: list[str], site_ded: str) -> tuple[list[Column], Column]:
    """Coverage and site deductibles of an extract.

    If the four coverage deductibles sum to 0, the site deductible is used and
    the coverages are zeroed; otherwise (a NULL sum included) the coverages are
    kept and the site deductible is 0.
    """
    s = coverage_sum([F.col(c) for c in cov_deds])
    zero = F.lit(0).cast("decimal(18,2)")
    covs = [F.when(s == 0, zero).otherwise(F.col(c)) for c in cov_deds]
    site = F.when(s == 0, F.col(site_ded)).otherwise(zero)
    return covs, site


def total_deductible(cov_deds: list[str], site_ded: str) -> Column:
    """Row deductible as the extract writes it: site when coverages sum to 0, else their sum."""
    s = coverage_sum([F.col(c) for c in cov_deds])
    return F.when(s == 0, F.col(site_ded)).otherwise(s)


def limit_with_fallback(peril_limits: list[str], all_peril_limits: list[str]) -> Column:
    """Per-coverage peril limit, or the all-peril limit where the peril limit is 0; summed."""
    parts = [
        F.when(F.col(p) == 0, F.col(a)).otherwise(F.col(p))
        for p, a in zip(peril_limits, all_peril_limits)
    ]
    return coverage_sum(parts)


def country_code(state: str | Column = "State", default: str = "USA") -> Column:
    s = norm(state)
    return F.when(s == "pr", F.lit("PRI")).when(s == "vi", F.lit("VIR")).otherwise(F.lit(default))
