"""Run-ledger reports over jobs and batches.

The job table is derived from the poller's status log: one row per job with
its batch and type (from the tracking JSON of its last row carrying them),
current status, and the times it was first seen, first submitted, reached a
final status and was last updated. The log carries no skip decisions, so
derived jobs are not skipped; a job table from elsewhere with a ``skipped``
column goes through the same reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.operators.cycles import below, configurations, ledger_jobs, of_kind
from exposure_engine.operators.job_status import ACTIVE_STATUSES, TRACKING_SCHEMA, current_status

# What the operator of a batch does about an unskipped job, by its status. Jobs in flight are only watched.
NEXT_ACTIONS = {"INITIATED": "submit", "FINISHED": "none", "FAILED": "repair", "ERROR": "repair", "CANCELLED": "decide"}


def jobs_from_status_log(log: DataFrame) -> DataFrame:
    """(job_id, batch_id, job_type, status, skipped, created_ts, submitted_ts, completed_ts, updated_ts)."""
    order = F.struct("tracked_ts", "id")
    parsed = log.select("job_id", "tracked_ts", "id", "job_status",
                        F.from_json("tracking_data", TRACKING_SCHEMA).alias("t"))
    per_job = parsed.groupBy("job_id").agg(
        F.max_by(F.col("t.batchId"), F.when(F.col("t.batchId").isNotNull(), order)).alias("batch_id"),
        F.max_by(F.col("t.jobType"), F.when(F.col("t.jobType").isNotNull(), order)).alias("job_type"),
        F.min("tracked_ts").alias("created_ts"),
        F.min(F.when(F.col("job_status") == "SUBMITTED", F.col("tracked_ts"))).alias("submitted_ts"),
    )
    cur = current_status(log).select("job_id", "status", "completed_ts", F.col("last_ts").alias("updated_ts"))
    return per_job.join(cur, "job_id").select(
        "job_id", "batch_id", "job_type", "status", F.lit(False).alias("skipped"),
        "created_ts", "submitted_ts", "completed_ts", "updated_ts",
    )


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def job_report(jobs: DataFrame, as_of) -> DataFrame:
    """Per job: report status, next action, terminal flag, age in hours, success and attention flags."""
    status, skipped = F.col("status"), F.col("skipped")
    moving = status.isin(*ACTIVE_STATUSES)
    over = skipped | ~(moving | (status == "INITIATED"))
    # A job's age runs from its submission, or creation, to its end, or the last that was seen of it.
    begin = F.coalesce("submitted_ts", "created_ts")
    end = F.when(over, F.coalesce("completed_ts", "updated_ts")).otherwise(F.lit(as_of).cast("timestamp"))
    action = F.when(skipped, "none").when(moving, "watch")
    for known, what in NEXT_ACTIONS.items():
        action = action.when(status == known, what)
    return jobs.select(
        *[c for c in jobs.columns if c in ("configuration_id", "cycle_id")], "job_id", "batch_id", "job_type", "status", "skipped",
        F.when(skipped, "SKIPPED").when(moving, "ACTIVE").when(status == "INITIATED", "UNSUBMITTED").otherwise(status).alias("report_status"),
        action.alias("next_best_action"), over.alias("is_terminal"), F.round(_hours(end, begin), 4).alias("age_hours"),
        ((status == "FINISHED") & ~skipped).alias("is_successful"),
        status.isin("FAILED", "CANCELLED", "ERROR").alias("needs_attention"),
        "created_ts", "submitted_ts", "completed_ts", "updated_ts",
    )


def batch_report(entries: DataFrame, as_of) -> DataFrame:
    """One row for each batch of the ledger, also of those without configurations or jobs.

    A retried job doesn't count against its configuration: one finished job fulfils it. Skipped configurations need none. ``reporting_status``
    is the first that holds of: the batch's own status if it has no jobs, SKIPPED, COMPLETED, UNSUBMITTED, ERROR, FAILED, IN-PROGRESS.
    ``next_action`` is what moves the batch on: ``repair`` a configuration whose jobs all failed, ``submit`` jobs, ``create`` jobs
    for configurations without any, ``wait`` for running ones, or ``none``.
    """
    batches = below(of_kind(entries, "batch", batch_type="name", batch_status="status", created_ts="created_ts"), of_kind(entries, "step").withColumnRenamed("parent_id", "cycle_id"), "step")
    open_, missing = ~F.col("skipped"), ~F.col("fulfilled")
    settings = configurations(entries).groupBy("batch_id").agg(
        F.count("*").alias("configurations"), F.count_if("skipped").alias("skipped_configurations"), F.count_if(open_ & F.col("fulfilled")).alias("fulfilled_configurations"),
        F.count_if("needs_attention").alias("to_repair"), F.count_if(missing & (F.col("unsubmitted") > 0)).alias("to_submit"),
        F.count_if(missing & (F.col("jobs") == F.col("skipped_jobs") + F.col("overridden_jobs"))).alias("to_create"), F.count_if(missing & (F.col("active") > 0)).alias("to_wait_for"),
    )
    report, status = job_report(ledger_jobs(entries), as_of), F.col("status")
    live = ~F.col("skipped")
    jobs = report.groupBy("batch_id").agg(
        F.count("*").alias("jobs"), *(F.count_if(live & (status == s)).alias(f"{s.lower()}_jobs") for s in ("FINISHED", "FAILED", "CANCELLED", "ERROR")),
        F.count_if(live & (status == "INITIATED")).alias("unsubmitted_jobs"), F.count_if(live).alias("live_jobs"),
        F.bool_and("is_terminal").alias("over"), F.min("submitted_ts").alias("submitted_ts"), F.max("completed_ts").alias("completed_ts"),
    )
    found = batches.join(settings, "batch_id", "left").join(jobs, "batch_id", "left")
    counts = [c for c in (*settings.columns, *jobs.columns) if c.endswith(("configurations", "jobs")) or c.startswith("to_")]
    found = found.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})
    wanted = F.col("configurations") - F.col("skipped_configurations")
    state = (
        F.when(F.col("jobs") == 0, F.col("batch_status")).when(wanted == 0, "SKIPPED").when(F.col("fulfilled_configurations") == wanted, "COMPLETED")
        .when(F.col("unsubmitted_jobs") == F.col("live_jobs"), "UNSUBMITTED").when(F.col("error_jobs") > 0, "ERROR").when(F.col("failed_jobs") > 0, "FAILED").otherwise("IN-PROGRESS")
    )
    action = F.coalesce(*(F.when(F.col(f"to_{what}") > 0, what.split("_")[0]) for what in ("repair", "submit", "create", "wait_for")), F.lit("none"))
    end = F.when(F.col("over"), F.col("completed_ts")).otherwise(F.lit(as_of).cast("timestamp"))
    return found.select(
        "cycle_id", "batch_id", "batch_type", state.alias("reporting_status"), "configurations", "skipped_configurations", "fulfilled_configurations",
        "jobs", "finished_jobs", "failed_jobs", "cancelled_jobs", "error_jobs", "unsubmitted_jobs",
        F.when(wanted > 0, F.round(100.0 * F.col("fulfilled_configurations") / wanted, 2)).otherwise(0.0).alias("completion_percent"),
        F.round(_hours(end, F.coalesce("submitted_ts", "created_ts")), 4).alias("age_hours"), action.alias("next_action"),
    )


# Extractions are run again whenever they are asked for.
REPEATED_TYPES = ("Data Extraction",)


def pending_work(jobs: DataFrame, made: DataFrame, repeated_types: tuple[str, ...] = REPEATED_TYPES) -> DataFrame:
    """Per unskipped job, what comes next: submit, resubmit, poll or none.

    Jobs that never ran or broke off are submitted, failed ones resubmitted, and jobs in flight polled. Jobs that
    are over are resubmitted if their type is always repeated, or if nothing is left on the platform of what their batch should have made there:
    ``made`` has (cycle_id, job_type, wanted, present).
    """
    status = F.col("status")
    gone = F.coalesce((F.col("wanted") > 0) & (F.col("present") == 0), F.lit(False))
    again = status.isin("FINISHED", "CANCELLED") & (gone | F.col("job_type").isin(*repeated_types))
    action = F.when(status.isin("INITIATED", "ERROR"), "submit").when((status == "FAILED") | again, "resubmit").when(status.isin(*ACTIVE_STATUSES), "poll").otherwise("none")
    return jobs.filter(~F.col("skipped")).join(made, ["cycle_id", "job_type"], "left").select("cycle_id", "job_id", "batch_id", "job_type", "status", "wanted", "present", action.alias("action"))
