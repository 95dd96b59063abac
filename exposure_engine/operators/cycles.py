"""Reports over the ledger of processing cycles and their configuration workbooks.

A ledger entry stands below its ``parent_id``: steps below a cycle, runs and
batches below a step, configurations below a batch, jobs below a configuration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.json_text import json_document, json_field
from exposure_engine.operators.job_status import ACTIVE_STATUSES


def of_kind(entries: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Entries of one kind as (<kind>_id, parent_id) with the given columns renamed to the keywords."""
    return entries.where(F.col("kind") == kind).select(
        F.col("entry_id").alias(f"{kind}_id"), "parent_id", *[F.col(old).alias(new) for new, old in columns.items()]
    )


def below(children: DataFrame, parents: DataFrame, kind: str, how: str = "inner") -> DataFrame:
    """``children`` with their parent's columns in place of ``parent_id``."""
    return children.withColumnRenamed("parent_id", f"{kind}_id").join(parents, f"{kind}_id", how)


def ledger_jobs(entries: DataFrame) -> DataFrame:
    """Jobs with the configuration, batch and cycle they belong to. A job of a skipped configuration is skipped."""
    steps = of_kind(entries, "step").withColumnRenamed("parent_id", "cycle_id")
    batches = below(of_kind(entries, "batch", job_type="name", created_ts="created_ts"), steps, "step")
    settings = below(of_kind(entries, "configuration", setting_skipped="skipped"), batches, "batch")
    jobs = below(of_kind(entries, "job", status="status", job_skipped="skipped", submitted_ts="submitted_ts", completed_ts="completed_ts"), settings, "configuration")
    skipped = F.coalesce("job_skipped", F.lit(False)) | F.coalesce("setting_skipped", F.lit(False))
    return jobs.select(
        "job_id", "configuration_id", "batch_id", "cycle_id", "job_type", "status", skipped.alias("skipped"), "created_ts", "submitted_ts",
        "completed_ts", F.coalesce("completed_ts", "submitted_ts", "created_ts").alias("updated_ts"),
    )


def latest_runs(entries: DataFrame) -> DataFrame:
    """One row for each step: its latest run if any, the next run's number, and what the last completed run put out.

    A step stays completed if a later run of it fails.
    """
    runs = of_kind(entries, "run", num="num", status="status", output="output_data", run_ts="created_ts")
    last = runs.groupBy(F.col("parent_id").alias("step_id")).agg(
        F.max(F.struct("num", "run_id", "status", "run_ts")).alias("last"),
        F.max(F.when(F.col("status") == "COMPLETED", F.struct("num", "run_id", "output"))).alias("done"),
    )
    steps = of_kind(entries, "step", step="name", step_num="num").withColumnRenamed("parent_id", "cycle_id")
    return steps.join(last, "step_id", "left").select(
        "cycle_id", "step_id", "step_num", "step", F.col("last.num").alias("run_num"), F.col("last.status").alias("run_status"), F.col("last.run_ts").alias("run_ts"),
        (F.coalesce("last.num", F.lit(0)) + 1).alias("next_run"), F.col("done.output").alias("last_output"),
        (F.col("done").isNotNull() | F.coalesce(F.col("last.status") == "SKIPPED", F.lit(False))).alias("is_completed"),
    )


def run_history(entries: DataFrame, fields: Sequence[str] = ("step_id", "run")) -> DataFrame:
    """One row for each run of a step: its cycle, step, duration in seconds, and ``out_<field>`` for the chosen fields of its JSON output."""
    cycles = of_kind(entries, "cycle", cycle_name="name").drop("parent_id")
    steps = below(of_kind(entries, "step", stage_num="stage_num", stage_name="stage_name", step_num="num", step_name="name"), cycles, "cycle")
    runs = below(of_kind(entries, "run", run_num="num", status="status", started_ts="created_ts", completed_ts="completed_ts", output="output_data"), steps, "step")
    duration = (F.unix_micros("completed_ts") - F.unix_micros("started_ts")) / 1e6
    return runs.withColumn("document", json_document(F.col("output"))).select(
        "run_id", "cycle_name", "stage_num", "stage_name", "step_num", "step_name", "run_num", "status", "started_ts", duration.alias("duration_s"),
        *(json_field(F.col("document"), field).alias(f"out_{field}") for field in fields))


def overview(entries: DataFrame) -> DataFrame:
    """One row for each cycle: steps completed, steps, batches and jobs.

    Ordered by ``is_active`` and ``created_ts``, both descending, active cycles come first and then the newest.
    """
    cycles = of_kind(entries, "cycle", cycle="name", status="status", created_ts="created_ts").drop("parent_id")
    steps = latest_runs(entries).groupBy("cycle_id").agg(F.count("*").alias("steps"), F.count_if("is_completed").alias("steps_completed"))
    of_step = of_kind(entries, "step").withColumnRenamed("parent_id", "cycle_id")
    batches = below(of_kind(entries, "batch"), of_step, "step").groupBy("cycle_id").agg(F.count("*").alias("batches"))
    jobs = ledger_jobs(entries).groupBy("cycle_id").agg(F.count("*").alias("jobs"))
    found = cycles.join(steps, "cycle_id", "left").join(batches, "cycle_id", "left").join(jobs, "cycle_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("steps_completed", "steps", "batches", "jobs")]
    return found.select((F.col("status") == "ACTIVE").alias("is_active"), "cycle_id", "cycle", "status", "created_ts", *counts)


def configurations(entries: DataFrame) -> DataFrame:
    """One row for each configuration: its jobs by state, whether it is fulfilled, and its progress in percent.

    Jobs skipped because another configuration replaces theirs (``override_id``) are counted apart.
    It is fulfilled if it is skipped or one of its jobs has finished; it needs attention if a job failed and none is left that could fulfil it.
    """
    jobs = ledger_jobs(entries)
    status, live = F.col("status"), ~F.col("skipped")
    number = lambda state: F.count_if(live & state)
    counts = jobs.groupBy("configuration_id").agg(
        F.count("*").alias("jobs"), F.count_if(~live).alias("idle_jobs"), number(status == "INITIATED").alias("unsubmitted"),
        number(status.isin(*ACTIVE_STATUSES)).alias("active"), number(status == "FINISHED").alias("finished"),
        number(status.isin("FAILED", "ERROR")).alias("failed"), number(status == "CANCELLED").alias("cancelled"),
    )
    names = [c for c in counts.columns if c not in ("configuration_id", "idle_jobs")]
    settings = of_kind(entries, "configuration", skipped="skipped", override_id="override_id").withColumnRenamed("parent_id", "batch_id")
    found = settings.join(counts, "configuration_id", "left").select("batch_id", "configuration_id", "override_id", F.coalesce("skipped", F.lit(False)).alias("skipped"),
        *(F.when(replaced == F.col("override_id").isNotNull(), F.coalesce("idle_jobs", F.lit(0))).otherwise(0).alias(name) for name, replaced in (("skipped_jobs", F.lit(False)), ("overridden_jobs", F.lit(True)))),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
    fulfilled = F.col("skipped") | (F.col("finished") > 0)
    open_jobs = F.col("jobs") - F.col("skipped_jobs") - F.col("overridden_jobs")
    return found.withColumns({
        "fulfilled": fulfilled,
        "needs_attention": ~fulfilled & (F.col("failed") > 0) & (F.col("active") + F.col("unsubmitted") == 0),
        "progress_percent": F.when(open_jobs > 0, F.round(100.0 * F.col("finished") / open_jobs, 2)).otherwise(F.when(F.col("skipped"), 100.0).otherwise(0.0)),
    })


def without_archived(entries: DataFrame) -> DataFrame:
    """The ledger without archived cycles and all that stands below them."""
    gone = entries.where("kind = 'cycle' AND status = 'ARCHIVED'").select("entry_id")
    kept = entries.join(gone, "entry_id", "left_anti")
    for kind in (["step"], ["run", "batch"], ["configuration"], ["job"]):
        gone = entries.where(F.col("kind").isin(*kind)).join(gone.withColumnRenamed("entry_id", "parent_id"), "parent_id", "left_semi").select("entry_id")
        kept = kept.join(gone, "entry_id", "left_anti")
    return kept.select(*entries.columns)


def export_differences(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Analyses and groups that a cycle's exported results lack, and those nobody asked for."""
    exports = config.where("sheet = 'metadata'").select("cycle_id", F.col("export_name").alias("export"))
    entry = lambda kind, name: F.struct(F.lit(kind).alias("kind"), F.trim(name).alias("name"))
    named = config.where("sheet IN ('analysis', 'group')").select("cycle_id", F.when(F.col("sheet") == "group", entry("group", "group_name")).otherwise(entry("analysis", "analysis_name")).alias("entry"))
    wanted = named.join(exports, "cycle_id").select("export", "entry.*").where("name IS NOT NULL").distinct().withColumn("wanted", F.lit(True))
    present = catalogue.where("entity_type IN ('exported_analysis', 'exported_group')").select(
        F.col("database").alias("export"), F.substring_index("entity_type", "_", -1).alias("kind"), F.trim("name").alias("name")
    ).distinct().withColumn("present", F.lit(True))
    both = wanted.join(present, ["export", "kind", "name"], "full").where("wanted IS NULL OR present IS NULL")
    return both.select("export", "kind", "name", F.when(F.col("present").isNull(), "missing").otherwise("unexpected").alias("problem"))


def fill_pair_ids(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The workbooks' pairs with missing ids looked up by trimmed name and database.

    Ids that are there stay. A name that several entries have, or none, gives NULL. Groups have no database.
    """
    known = catalogue.where("entity_type IN ('analysis', 'group')").groupBy(F.trim("name").alias("name"), F.coalesce(F.trim("database"), F.lit("")).alias("database")).agg(
        F.when(F.count("*") == 1, F.min("entity_id")).alias("found")
    )
    pairs = config.where("sheet = 'pair'").select("cycle_id", "row_num", *[f"{side}_{c}" for side in ("baseline", "candidate") for c in ("name", "database", "id")])
    for side in ("baseline", "candidate"):
        lookup = known.select(F.col("name").alias("n"), F.col("database").alias("d"), F.col("found"))
        same = (F.trim(f"{side}_name") == F.col("n")) & (F.coalesce(F.trim(f"{side}_database"), F.lit("")) == F.col("d"))
        pairs = pairs.join(lookup, same, "left").withColumn(f"{side}_id", F.coalesce(f"{side}_id", "found")).drop("n", "d", "found")
    return pairs


def undefined_items(config: DataFrame) -> DataFrame:
    """Items of groups that name no portfolio, analysis or group of an earlier row of the same workbook.

    As groups can only hold earlier groups, none can contain itself.
    """
    names: Column = F.when(F.col("sheet") == "group", F.col("group_name")).when(F.col("sheet") == "analysis", F.col("analysis_name")).otherwise(F.col("portfolio"))
    first_row = F.when(F.col("sheet") == "group", F.col("row_num")).otherwise(F.lit(0))
    defined = config.where("sheet IN ('group', 'analysis', 'portfolio')").groupBy("cycle_id", names.alias("item")).agg(F.min(first_row).alias("defined_at"))
    items = config.where("sheet = 'group'").select("cycle_id", "row_num", "group_name", F.explode(F.array_distinct("items")).alias("item"))
    return items.join(defined, ["cycle_id", "item"], "left").where("defined_at IS NULL OR defined_at >= row_num").select("cycle_id", "row_num", "group_name", "item")
