"""Validation of the exposure-store tables with the declarative rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import rules as r
from exposure_engine.sources.tables import Tables

# Database names: EDM_<period>_<cycle>_<profile>.
DB_NAME = r"EDM_[0-9]{6}_[A-Za-z]+_[A-Za-z_]+$"

STORE_SPECS = {
    "edm_portfolio": r.TableSpec("edm_portfolio", "PORTINFOID", required=("db_name", "PORTINFOID", "PORTNAME"),
                                 not_null=("db_name", "PORTINFOID", "PORTNAME"), patterns={"db_name": DB_NAME},
                                 unique=(("db_name", "PORTINFOID"), ("db_name", "PORTNAME"))),
    "edm_portacct": r.TableSpec("edm_portacct", "PORTACCTID", required=("db_name", "PORTACCTID", "PORTINFOID", "ACCGRPID"),
                                not_null=("db_name", "PORTACCTID", "PORTINFOID", "ACCGRPID"),
                                unique=(("db_name", "PORTACCTID"),)),
    "edm_account": r.TableSpec("edm_account", "ACCGRPID", required=("db_name", "ACCGRPID", "ACCGRPNUM"),
                               not_null=("db_name", "ACCGRPID", "ACCGRPNUM"), unique=(("db_name", "ACCGRPID"),)),
    "edm_policy": r.TableSpec("edm_policy", "POLICYID", required=("db_name", "POLICYID", "ACCGRPID"),
                              not_null=("db_name", "POLICYID", "ACCGRPID", "INCEPTDATE"),
                              ranges={"BLANLIMAMT": (0, None), "BLANPREAMT": (0, None)},
                              unique=(("db_name", "POLICYID"),)),
    "edm_location": r.TableSpec("edm_location", "LOCID", required=("db_name", "LOCID", "ACCGRPID", "coverages"),
                                not_null=("db_name", "LOCID", "ACCGRPID", "GeoResolutionCode"),
                                ranges={"GeoResolutionCode": (0, 11)}, unique=(("db_name", "LOCID"),)),
}


def store_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rule violations of the store tables, references checked within each database."""
    t = Tables(spark, base_dir)
    tables = {name: getattr(t, name) for name in STORE_SPECS}
    parts = [r.table_violations(tables[n], spec) for n, spec in STORE_SPECS.items()]
    parts += [
        r.reference_violations(tables["edm_portacct"], "edm_portacct", "PORTACCTID", ["db_name", "ACCGRPID"],
                               tables["edm_account"], ["db_name", "ACCGRPID"]),
        r.reference_violations(tables["edm_portacct"], "edm_portacct", "PORTACCTID", ["db_name", "PORTINFOID"],
                               tables["edm_portfolio"], ["db_name", "PORTINFOID"]),
        r.reference_violations(tables["edm_policy"], "edm_policy", "POLICYID", ["db_name", "ACCGRPID"],
                               tables["edm_account"], ["db_name", "ACCGRPID"]),
        r.reference_violations(tables["edm_location"], "edm_location", "LOCID", ["db_name", "ACCGRPID"],
                               tables["edm_account"], ["db_name", "ACCGRPID"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store table: PASSED/FAILED with error and warning counts, rows and columns."""
    t = Tables(spark, base_dir)
    return r.validation_report(store_violations(spark, base_dir), {n: getattr(t, n) for n in STORE_SPECS})


def store_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the store tables counted per table, column and code."""
    return store_violations(spark, base_dir).groupBy("table", "column", "code").agg(
        F.count(F.lit(1)).alias("rows"))
