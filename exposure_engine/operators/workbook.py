"""What follows from the configuration workbooks: the jobs to create, and what is wrong before they start.

A workbook belongs to a cycle. Its sheets are rows of one table that differ by ``sheet``.
The platform's catalogue holds what exists there already.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.operators.cycles import ledger_jobs, undefined_items
from exposure_engine.operators.rules import ERROR, WARNING, TableSpec, reference_violations, row_checks, violation
from exposure_engine.session import materialize
from exposure_engine.sources.import_files import import_file_name

# Codes the modelling platform expects for treaty terms.
TREATY_TYPES = {
    "Catastrophe": "CATA",
    "Corporate Catastrophe": "CORP",
    "Non-Catastrophe": "NCAT",
    "Quota Share": "QUOT",
    "Stop Loss": "STOP",
    "Surplus Share": "SURP",
    "Working Excess": "WORK",
}
ATTACHMENT_BASES = {"Losses Occurring": "L", "Risks Attaching": "R"}
ATTACHMENT_LEVELS = {"Account": "ACCT", "Portfolio": "PORT", "Policy": "POL", "Location": "LOC"}
TREATY_NUMBER_LENGTH = 20

DATABASE_JOBS = ("EDM Creation", "EDM DB Upgrade", "Staging ETL")
PORTFOLIO_JOBS = ("Portfolio Creation", "MRI Import", "Data Extraction", "GeoHaz", "Portfolio Mapping")
TO_SUBMIT = ("INITIATED", "FAILED", "ERROR")


def code(name: Column, codes: dict[str, str]) -> Column:
    """The code of a name, NULL for an unknown one."""
    return F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])[name]


def sheet(config: DataFrame, name: str) -> DataFrame:
    return config.where(F.col("sheet") == name)


def job_manifests(config: DataFrame, vendor: str = "Vendor") -> DataFrame:
    """One row for each job a workbook asks for.

    Imports name the account and location file that the extract writes for the cycle.

    Databases, base portfolios and analyses each have their types of job. ``target_version`` is the major
    data version for upgrades, and major and minor geocode version for geocoding.
    """
    metadata = sheet(config, "metadata").select("cycle_id", *[F.col(c).alias(f"_{c}") for c in ("period", "cycle_type", "edm_version", "geocode_version")])
    types = lambda names: F.array(*[F.lit(n) for n in names])
    wanted = (
        F.when(F.col("sheet") == "database", types(DATABASE_JOBS))
        .when((F.col("sheet") == "portfolio") & (F.col("is_base") == "Y"), types(PORTFOLIO_JOBS))
        .when(F.col("sheet") == "analysis", types(("Analysis",)))
    )
    jobs = config.select("cycle_id", F.explode(wanted).alias("job_type"), "row_num", "database", "portfolio", "import_file", "analysis_name").join(metadata, "cycle_id", "left")
    # The name's parts that differ from job to job stand in for themselves until Spark fills them in.
    parts = {"period": "{period}", "profile": "{profile}", "cycle_type": "{cycle}"}
    sources = {"{period}": "_period", "{profile}": "import_file", "{cycle}": "_cycle_type"}

    def file(kind: str) -> Column:
        name = import_file_name(kind=kind, vendor=vendor, **parts)
        pieces = [F.col(sources[x]) if x in sources else F.lit(x) for x in re.split(r"({\w+})", name) if x]
        return F.when(F.col("job_type") == "MRI Import", F.concat(*pieces))

    version = F.when(F.col("job_type") == "EDM DB Upgrade", F.substring_index("_edm_version", ".", 1)).when(F.col("job_type") == "GeoHaz", F.substring_index("_geocode_version", ".", 2))
    return jobs.select(
        "cycle_id", "job_type", "row_num", F.col("_period").alias("period"), F.col("_cycle_type").alias("cycle_type"), "database", "portfolio", "analysis_name",
        file("Account").alias("account_file"), file("Location").alias("location_file"), version.alias("target_version"),
    )


def treaty_assignments(config: DataFrame) -> DataFrame:
    """Each treaty with each database whose analyses use it, with its terms in the platform's codes.

    Treaties that the workbook doesn't define are left out. Of one defined twice the first row counts.
    """
    named = F.explode(F.array(*[f"treaty_{i}" for i in range(1, 6)]))
    used = sheet(config, "analysis").select("cycle_id", "database", named.alias("treaty_name")).where("treaty_name IS NOT NULL").distinct()
    terms = ["treaty_number", "treaty_type", "attachment_basis", "attachment_level", "occurrence_limit", "pct_covered", "inception_date", "expiration_date"]
    defined = sheet(config, "treaty").groupBy("cycle_id", "treaty_name").agg(F.min_by(F.struct(*terms), "row_num").alias("t"))
    return used.join(defined, ["cycle_id", "treaty_name"]).select(
        "cycle_id", "treaty_name", "database", F.substring("t.treaty_number", 1, TREATY_NUMBER_LENGTH).alias("treaty_number"),
        code(F.col("t.treaty_type"), TREATY_TYPES).alias("type_code"), code(F.col("t.attachment_basis"), ATTACHMENT_BASES).alias("basis_code"),
        code(F.col("t.attachment_level"), ATTACHMENT_LEVELS).alias("level_code"), *[f"t.{c}" for c in terms[4:]],
    )


def reference_problems(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Model and output profiles that analyses name but the platform lacks, and rate schemes it lacks for the peril and region of the model profile.

    With an unknown model profile, a rate scheme of that name will do for any peril and region.
    """
    known = lambda kind, *columns: catalogue.where(F.col("entity_type") == kind).select("name", *columns).distinct()
    analyses = sheet(config, "analysis").select("cycle_id", "model_profile", "output_profile", "rate_scheme")

    def missing(kind: str) -> DataFrame:
        named = analyses.select("cycle_id", F.col(kind).alias("name")).where("name IS NOT NULL").distinct()
        none = F.lit(None).cast("string")
        return named.join(known(kind), "name", "left_anti").select("cycle_id", F.lit(kind).alias("kind"), "name", none.alias("peril"), none.alias("region"))

    models = known("model_profile", "peril", "region").withColumnRenamed("name", "model_profile")
    wanted = analyses.join(models, "model_profile", "left").select("cycle_id", F.col("rate_scheme").alias("name"), "peril", "region").where("name IS NOT NULL").distinct()
    schemes = known("rate_scheme", F.col("peril").alias("p"), F.col("region").alias("r")).withColumnRenamed("name", "n")
    fits = (F.col("name") == F.col("n")) & F.coalesce(F.col("peril") == F.col("p"), F.col("peril").isNull()) & F.coalesce(F.col("region") == F.col("r"), F.col("region").isNull())
    lacking = wanted.join(schemes, fits, "left_anti").select("cycle_id", F.lit("rate_scheme").alias("kind"), "name", "peril", "region")
    return missing("model_profile").unionByName(missing("output_profile")).unionByName(lacking)


def needs(config: DataFrame) -> DataFrame:
    """(cycle_id, batch_type, entity_type, database, name, need, severity): what must or must not exist before each type of batch."""
    need = lambda batch, kind, database, name, what, severity=ERROR: F.struct(
        F.lit(batch).alias("batch_type"), F.lit(kind).alias("entity_type"), F.trim(database).alias("database"), F.trim(name).alias("name"),
        F.lit(what).alias("need"), F.lit(severity).alias("severity"))
    none = F.lit(None).cast("string")
    database, portfolio, analysis, group = (F.col(c) for c in ("database", "portfolio", "analysis_name", "group_name"))
    of_database = [need("EDM Creation", "database", none, database, "absent"), need("Create Reinsurance Treaties", "database", none, database, "present")]
    of_portfolio = [need(batch, "database", none, database, "present") for batch in ("Portfolio Creation", "MRI Import", "GeoHaz", "Portfolio Mapping")] + [
        need("Portfolio Creation", "portfolio", database, portfolio, "absent"), need("MRI Import", "portfolio", database, portfolio, "without accounts"),
        need("GeoHaz", "portfolio", database, portfolio, "with locations"), need("Portfolio Mapping", "portfolio", database, portfolio, "with accounts")]
    of_analysis = [
        need("Analysis", "database", none, database, "present"), need("Analysis", "portfolio", database, portfolio, "present"),
        need("Analysis", "analysis", database, analysis, "absent"), need("Export to RDM", "analysis", database, analysis, "present", WARNING)]
    grouping = F.when(F.arrays_overlap("items", "groups"), "Grouping Rollup").otherwise("Grouping")
    of_group = [need("Grouping", "group", none, group, "absent").withField("batch_type", grouping), need("Export to RDM", "group", none, group, "present", WARNING)]
    found = (
        F.when(F.col("sheet") == "metadata", F.array(need("Export to RDM", "results_database", none, F.col("export_name"), "absent")))
        .when(F.col("sheet") == "database", F.array(*of_database)).when((F.col("sheet") == "portfolio") & (F.col("is_base") == "Y"), F.array(*of_portfolio))
        .when(F.col("sheet") == "analysis", F.array(*of_analysis)).when(F.col("sheet") == "group", F.array(*of_group))
    )
    groups = sheet(config, "group").groupBy("cycle_id").agg(F.collect_set("group_name").alias("groups"))
    return config.join(groups, "cycle_id", "left").select("cycle_id", F.explode(found).alias("n")).select("cycle_id", "n.*").where("name IS NOT NULL").distinct()


def made_entities(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(cycle_id, job_type, wanted, present): how many entities each type of batch makes for a workbook, and how many of them exist."""
    made = needs(config).where("need = 'absent'")
    known = existing_entities(catalogue)
    found = made.join(known, same_entity(), "left").groupBy("cycle_id", F.col("batch_type").alias("job_type"))
    return found.agg(F.count("*").alias("wanted"), F.count("n").alias("present"))


def existing_entities(catalogue: DataFrame) -> DataFrame:
    """(t, d, n, accounts, locations): the catalogue's entities by type, database and trimmed name."""
    inside = F.when(F.col("entity_type").isin("portfolio", "analysis"), F.trim("database"))
    return catalogue.where("entity_type IN ('database', 'portfolio', 'analysis', 'group', 'results_database')").groupBy(
        F.col("entity_type").alias("t"), F.coalesce(inside, F.lit("")).alias("d"), F.trim("name").alias("n")
    ).agg(F.max(F.coalesce("accounts", F.lit(0))).alias("accounts"), F.max(F.coalesce("locations", F.lit(0))).alias("locations"))


def same_entity() -> Column:
    """Whether a need and an existing entity mean the same."""
    return (F.col("entity_type") == F.col("t")) & (F.coalesce("database", F.lit("")) == F.col("d")) & (F.col("name") == F.col("n"))


def preflight(config: DataFrame, catalogue: DataFrame, entries: DataFrame) -> DataFrame:
    """Needs that the catalogue doesn't meet, for types of batch with jobs still to submit.

    What belongs to a database is only checked if that exists. Missing members of an export are
    warnings, but errors if all of them are missing.
    """
    pending = ledger_jobs(entries).where(F.col("status").isin(*TO_SUBMIT) & ~F.col("skipped")).select("cycle_id", F.col("job_type").alias("batch_type")).distinct()
    there = existing_entities(catalogue)
    databases = there.where("t = 'database'").select(F.col("n").alias("database"), F.lit(True).alias("has_database"))
    checked = needs(config).join(pending, ["cycle_id", "batch_type"], "left_semi").join(databases, "database", "left")
    checked = checked.where("database IS NULL OR has_database").join(there, same_entity(), "left")
    present, need = F.col("t").isNotNull(), F.col("need")
    met = (
        F.when(need == "absent", ~present).when(need == "present", present).when(need == "without accounts", present & (F.col("accounts") == 0))
        .when(need == "with accounts", present & (F.col("accounts") > 0)).otherwise(present & (F.col("locations") > 0))
    )
    all_missing = ~F.bool_or(F.coalesce(met, F.lit(False))).over(Window.partitionBy("cycle_id", "batch_type", "severity"))
    judged = checked.select(
        "cycle_id", "batch_type", F.when(all_missing, ERROR).otherwise(F.col("severity")).alias("severity"), "entity_type", "database", "name", "need",
        F.when(present, "present").otherwise("absent").alias("found"), F.coalesce(met, F.lit(False)).alias("met"))
    return judged.where("NOT met").drop("met")


SHEETS = (
    TableSpec("metadata", "row", not_null=("period", "cycle_type", "edm_version", "geocode_version", "export_name"),
              patterns={"period": r"\d{4}(0[1-9]|1[0-2])$", "edm_version": r"\d+(\.\d+)*$", "geocode_version": r"\d+(\.\d+)*$"}),
    TableSpec("database", "row", not_null=("database",), patterns={"in_bridge": "[YN]$"}, unique=(("cycle_id", "database"),)),
    TableSpec("portfolio", "row", not_null=("portfolio", "database", "import_file"), patterns={"is_base": "[YN]$"}, unique=(("cycle_id", "database", "portfolio"),)),
    TableSpec("analysis", "row", not_null=("analysis_name", "database", "portfolio", "model_profile", "output_profile"), unique=(("cycle_id", "database", "analysis_name"),)),
    TableSpec("group", "row", not_null=("group_name",), unique=(("cycle_id", "group_name"),)),
    TableSpec("treaty", "row", not_null=("treaty_name", "treaty_number"), ranges={"pct_covered": (0, 100)}, unique=(("cycle_id", "treaty_name"),), patterns={
        "treaty_type": f"({'|'.join(TREATY_TYPES)})$", "attachment_basis": f"({'|'.join(ATTACHMENT_BASES)})$", "attachment_level": f"({'|'.join(ATTACHMENT_LEVELS)})$"}),
)


def sheet_violations(rows: DataFrame) -> DataFrame:
    """What is wrong within the sheets: missing and malformed values, ranges, repeated names, treaties that end before they begin (DATE-001), empty groups (GROUP-002).

    All sheets are checked in one pass, and their names counted in another.
    """
    at = F.col("row")
    more = {
        "treaty": [F.when(F.col("expiration_date") < F.col("inception_date"), violation("treaty", at, "expiration_date", "DATE-001", F.col("expiration_date")))],
        "group": [F.when(F.coalesce(F.size("items"), F.lit(0)) <= 0, violation("group", at, "items", "GROUP-002", F.lit(None)))],
    }
    own, names = None, None
    for spec in SHEETS:
        mine = F.col("sheet") == spec.name
        checks = F.array_compact(F.array(*row_checks(spec), *more.get(spec.name, [])))
        own = F.when(mine, checks) if own is None else own.when(mine, checks)
        for key in spec.unique:
            name = F.struct(F.lit("+".join(key)).alias("columns"), F.array(*(F.col(k).cast("string") for k in key)).alias("values"))
            names = F.when(mine, name) if names is None else names.when(mine, name)
    named = rows.select("sheet", "row", names.alias("name")).where(F.forall("name.values", lambda v: v.isNotNull()))
    twice = named.groupBy("sheet", "name").agg(F.count("*").alias("n")).where("n > 1")
    repeated = named.join(twice, ["sheet", "name"], "left_semi").select(
        F.col("sheet").alias("table"), F.col("row").alias("row_id"), F.col("name.columns").alias("column"), F.lit("BUS-005").alias("code"), F.lit(ERROR).alias("severity"),
        F.array_join("name.values", "|").alias("value"))
    return rows.select(F.inline(own)).unionByName(repeated)


def configuration_violations(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Violations of the workbooks, by sheet and row; ``row_id`` is the cycle and the row in the sheet.

    Workbooks are checked in stages, each only if the one before found nothing: first the sheets by themselves, then references between them
    and group items not defined before (GROUP-001), then profiles and rate schemes that the platform lacks (REF-002, without a row).
    """
    rows = config.withColumn("row", F.concat_ws(":", "cycle_id", "row_num"))
    faulty = lambda found: found.select(F.substring_index("row_id", ":", 1).cast("long").alias("cycle_id")).distinct()
    first = materialize(sheet_violations(rows), "violations")
    sound = rows.join(faulty(first), "cycle_id", "left_anti")
    refer = lambda child, columns, parent, names: reference_violations(sheet(sound, child), child, "row", ["cycle_id", *columns], sheet(sound, parent), ["cycle_id", *names])
    treaties = sheet(sound, "analysis").select("cycle_id", "row", F.explode(F.array(*(f"treaty_{i}" for i in range(1, 6)))).alias("treaty_name"))
    found = [
        refer("portfolio", ["database"], "database", ["database"]), refer("analysis", ["database", "portfolio"], "portfolio", ["database", "portfolio"]),
        reference_violations(treaties, "analysis", "row", ["cycle_id", "treaty_name"], sheet(sound, "treaty"), ["cycle_id", "treaty_name"]),
        undefined_items(sound).select(F.inline(F.array(violation("group", F.concat_ws(":", "cycle_id", "row_num"), "items", "GROUP-001", F.col("item"))))),
    ]
    second = materialize(reduce(DataFrame.unionByName, found), "violations")
    lacking = reference_problems(sound.join(faulty(second), "cycle_id", "left_anti"), catalogue)
    none = violation("analysis", F.col("cycle_id"), "", "REF-002", F.concat_ws(" ", "name", "peril", "region"))
    third = lacking.select(F.inline(F.array(none.withField("column", F.col("kind")))))
    return first.unionByName(second).unionByName(third)
