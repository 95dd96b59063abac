"""Jobs and checks that follow from small hand-made workbooks, and period losses of one pair."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exposure_engine.operators import loss_diff, workbook
from exposure_engine.sources.import_files import import_file_name

CONFIG = (
    "cycle_id long, sheet string, row_num int, period string, cycle_type string, edm_version string, geocode_version string, export_name string, database string, "
    "in_bridge string, portfolio string, import_file string, is_base string, analysis_name string, model_profile string, output_profile string, rate_scheme string, "
    "treaty_1 string, treaty_2 string, treaty_3 string, treaty_4 string, treaty_5 string, group_name string, items array<string>, treaty_name string, "
    "treaty_number string, treaty_type string, attachment_basis string, attachment_level string, occurrence_limit decimal(18,2), pct_covered int, inception_date date, expiration_date date"
)
CATALOGUE = "entity_type string, database string, name string, accounts long, locations long, peril string, region string"
LEDGER = "entry_id long, kind string, parent_id long, name string, status string, skipped boolean, created_ts timestamp, submitted_ts timestamp, completed_ts timestamp"


def table(spark, schema, rows):
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def config(spark):
    row = lambda sheet, n, **x: {"cycle_id": 1, "sheet": sheet, "row_num": n, **x}
    analysis = {"database": "D", "model_profile": "M", "output_profile": "O", "rate_scheme": "S"}
    treaty = {"treaty_number": "N" * 30, "attachment_basis": "Losses Occurring", "attachment_level": "Policy", "pct_covered": 50}
    return table(spark, CONFIG, [
        row("metadata", 1, period="202512", cycle_type="Annual", edm_version="23.1.0", geocode_version="24.2.1", export_name="R"),
        row("database", 1, database="D", in_bridge="Y"), row("database", 2, database="E", in_bridge="n"),
        row("portfolio", 1, portfolio="P", database="D", import_file="F", is_base="Y"), row("portfolio", 2, portfolio="P_sub", database="D", import_file="F", is_base="N"),
        row("portfolio", 3, portfolio="Q", database="Nowhere", import_file="F", is_base="Y"),
        row("analysis", 1, portfolio="P", analysis_name="A", treaty_1="T", treaty_4="T", treaty_5="U", **analysis),
        row("analysis", 2, portfolio="P", analysis_name="B", treaty_2="T", **{**analysis, "model_profile": "M2", "output_profile": "O2", "rate_scheme": "S2"}),
        row("group", 1, group_name="G", items=["A", "B"]), row("group", 2, group_name="H", items=["G", "I"]), row("group", 3, group_name="I", items=[]),
        row("treaty", 1, treaty_name="T", treaty_type="Stop Loss", inception_date=dt.date(2025, 1, 1), expiration_date=dt.date(2024, 1, 1), **treaty),
        row("treaty", 2, treaty_name="T", treaty_type="Stop", **{**treaty, "pct_covered": 101}),
    ])


@pytest.fixture(scope="module")
def catalogue(spark):
    entry = lambda kind, name, database=None, **x: {"entity_type": kind, "name": name, "database": database, **x}
    return table(spark, CATALOGUE, [
        entry("database", "D"), entry("portfolio", "P", "D", accounts=3, locations=0), entry("analysis", "A", "D"), entry("group", "G"),
        entry("model_profile", "M", peril="EQ", region="NA"), entry("output_profile", "O"), entry("rate_scheme", "S", peril="EQ", region="CB"), entry("rate_scheme", "S2", peril="WS", region="CB"),
    ])


def test_manifests_have_a_row_for_each_job(config):
    rows = workbook.job_manifests(config).collect()
    counts = {t: sum(r.job_type == t for r in rows) for t in {r.job_type for r in rows}}
    assert counts == {**dict.fromkeys((*workbook.DATABASE_JOBS, *workbook.PORTFOLIO_JOBS), 2), "Analysis": 2}
    found = {(r.job_type, r.portfolio): (r.account_file, r.location_file, r.target_version) for r in rows}
    assert found["MRI Import", "P"] == (import_file_name("202512", "F", "Account", cycle_type="Annual"), import_file_name("202512", "F", "Location", cycle_type="Annual"), None)
    assert found["GeoHaz", "P"] == (None, None, "24.2")
    assert found["EDM DB Upgrade", None] == (None, None, "23")


def test_a_treaty_comes_once_for_each_database(config):
    rows = workbook.treaty_assignments(config).collect()
    assert [(r.treaty_name, r.database, r.treaty_number, r.type_code, r.basis_code, r.level_code, r.pct_covered) for r in rows] == [("T", "D", "N" * 20, "STOP", "L", "POL", 50)]


def test_rate_schemes_must_fit_the_model_profile(config, catalogue):
    found = {(r.kind, r.name, r.peril, r.region) for r in workbook.reference_problems(config, catalogue).collect()}
    assert found == {("model_profile", "M2", None, None), ("output_profile", "O2", None, None), ("rate_scheme", "S", "EQ", "NA")}


def test_preflight_looks_at_batches_with_jobs_to_submit(spark, config, catalogue):
    batches = [("EDM Creation", "INITIATED"), ("MRI Import", "FAILED"), ("GeoHaz", "ERROR"), ("Analysis", "INITIATED"), ("Portfolio Creation", "FINISHED"), ("Grouping", "INITIATED"), ("Export to RDM", "INITIATED")]
    entries = [{"entry_id": 1, "kind": "cycle"}, {"entry_id": 2, "kind": "step", "parent_id": 1}]
    for i, (name, status) in enumerate(batches):
        at = 10 * (i + 1)
        entries += [{"entry_id": at, "kind": "batch", "parent_id": 2, "name": name}, {"entry_id": at + 1, "kind": "configuration", "parent_id": at}, {"entry_id": at + 2, "kind": "job", "parent_id": at + 1, "status": status}]
    found = {(r.batch_type, r.severity, r.name, r.need, r.found) for r in workbook.preflight(config, catalogue, table(spark, LEDGER, entries)).collect()}
    assert found == {
        ("EDM Creation", "ERROR", "D", "absent", "present"), ("MRI Import", "ERROR", "P", "without accounts", "present"), ("MRI Import", "ERROR", "Nowhere", "present", "absent"),
        ("GeoHaz", "ERROR", "P", "with locations", "present"), ("GeoHaz", "ERROR", "Nowhere", "present", "absent"), ("Analysis", "ERROR", "A", "absent", "present"),
        ("Grouping", "ERROR", "G", "absent", "present"), ("Export to RDM", "WARNING", "B", "present", "absent"), ("Export to RDM", "WARNING", "H", "present", "absent"),
        ("Export to RDM", "WARNING", "I", "present", "absent"),
    }


def test_workbooks_are_checked_in_stages(config, catalogue):
    # The same workbook three times: as it is, without the faults within its sheets, and without those between them.
    whole = config.withColumn("in_bridge", F.upper("in_bridge")).withColumn("pct_covered", F.least("pct_covered", F.lit(100))).withColumn("expiration_date", F.lit(None).cast("date"))
    whole = whole.where("NOT (sheet = 'treaty' AND row_num = 2)").withColumn("items", F.when((F.col("sheet") == "group") & (F.size("items") == 0), F.array(F.lit("A"))).otherwise(F.col("items")))
    linked = whole.withColumn("database", F.when(F.col("database") == "Nowhere", "E").otherwise(F.col("database"))).withColumn("treaty_5", F.lit(None).cast("string"))
    linked = linked.withColumn("items", F.array_remove("items", "I"))
    books = config.unionByName(whole.withColumn("cycle_id", F.lit(2).cast("long"))).unionByName(linked.withColumn("cycle_id", F.lit(3).cast("long")))
    found = sorted((r.table, r.row_id, r.code) for r in workbook.configuration_violations(books, catalogue).collect())
    assert found == sorted([
        ("database", "1:2", "FMT-001"), ("group", "1:3", "GROUP-002"), ("treaty", "1:1", "DATE-001"), ("treaty", "1:1", "BUS-005"), ("treaty", "1:2", "BUS-005"), ("treaty", "1:2", "FMT-001"),
        ("treaty", "1:2", "RANGE-001"), ("portfolio", "2:3", "REF-001"), ("analysis", "2:1", "REF-001"), ("group", "2:2", "GROUP-001"), *[("analysis", "3", "REF-002")] * 3,
    ])


def test_a_moved_loss_date_is_a_missing_and_an_extra_row(spark):
    day = dt.date(2026, 1, 1)
    rows = [(1, "GR", 1, 5, 1, day, day, 0.1, 10.0, "EQ", "NA"), (1, "GR", 2, 6, 1, day, day, 0.1, 1000.0, "EQ", "NA"), (2, "GR", 1, 5, 1, day, day + dt.timedelta(1), 0.1, 10.0, "EQ", "NA"),
            (2, "GR", 2, 6, 1, day, day, 0.1, 9900.0, "EQ", "NA"), (2, "GR", 3, 6, 1, day, day, 0.1, 1200.0, "EQ", "NA")]
    losses = spark.createDataFrame(rows, "analysis_id long, perspective string, seq long, eventId long, periodId long, eventDate date, lossDate date, weight double, positionValue double, peril string, region string")
    pairs = spark.createDataFrame([(1, 2)], "baseline_id long, candidate_id long")
    aligned = loss_diff.align(losses, pairs, loss_diff.PLT_KEY, loss_diff.PLT_NUMERIC + loss_diff.PLT_TEXT)
    found = {(r.eventId, r.kind, r.field, r.candidate_value) for r in loss_diff.differences(aligned, loss_diff.PLT_KEY, loss_diff.PLT_NUMERIC, loss_diff.PLT_TEXT).collect()}
    assert found == {(5, "missing", None, None), (5, "extra", None, None), (6, "changed", "positionValue", "1200.0")}
