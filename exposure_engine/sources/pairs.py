"""Baseline/candidate analysis pairs as entered by users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _clean(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(BLANKS))


def load_pairs(raw: DataFrame) -> DataFrame:
    """Validate pair rows: ``(row_id, baseline_id, candidate_id, name, accepted, reason)``.

    Ids are trimmed and must be base-10 integers; a blank id gives reason
    ``missing``, anything else unparsable ``not_integer``. Names are trimmed of
    blanks and tabs, blank becomes NULL. Every input row is kept.
    """
    b_txt, c_txt = _clean("production_app_analysis_id"), _clean("test_app_analysis_id")

    def parse(t: Column) -> Column:
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))

    b_id, c_id = parse(b_txt), parse(c_txt)
    name = _clean("test_analysis_name")
    accepted = b_id.isNotNull() & c_id.isNotNull()
    missing = (F.coalesce(b_txt, F.lit("")) == "") | (F.coalesce(c_txt, F.lit("")) == "")
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        b_id.alias("baseline_id"),
        c_id.alias("candidate_id"),
        F.when(name != "", name).alias("name"),
        accepted.alias("accepted"),
        F.when(accepted, F.lit(None).cast("string"))
        .when(missing, F.lit("missing"))
        .otherwise(F.lit("not_integer")).alias("reason"),
    )


def accepted_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct accepted (baseline_id, candidate_id)."""
    return pairs.filter("accepted").select("baseline_id", "candidate_id").distinct()
