"""Job status analytics over the append-only status log.

The log holds one row per poll of a job. Rows are ordered per job by
``(tracked_ts, id)``, so late arrivals are placed by observation time.

Status changes are found with ``lag`` inside ``(job_id, day)`` buckets and the
first row of each bucket is compared with the last status of the job's
previous bucket, taken from a small per-bucket aggregate. A job that is polled
for months therefore never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_STATUSES = ("FINISHED", "FAILED", "CANCELLED")
ACTIVE_STATUSES = ("RUNNING", "QUEUED", "PENDING", "SUBMITTED", "CANCEL_REQUESTED", "CANCELLING")
BUCKET_SECONDS = 86_400

TRACKING_SCHEMA = T.StructType([
    T.StructField("workflowId", T.StringType()),
    T.StructField("jobType", T.StringType()),
    T.StructField("batchId", T.LongType()),
    T.StructField("progress", T.LongType()),
    T.StructField("message", T.StringType()),
])


def _order() -> Column:
    return F.struct("tracked_ts", "id")


def status_transitions(log: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(job_id, id, old_status, new_status, tracked_ts) for every change of a job's status.

    A job's first row is a change from NULL; a repeat of the previous status
    is not a change.
    """
    rows = log.select(
        "job_id", "id", "tracked_ts", "job_status",
        F.floor(F.unix_micros("tracked_ts") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("job_id", "bucket").orderBy("tracked_ts", "id")
    with_prev = rows.withColumn("prev", F.lag("job_status").over(in_bucket))
    last_of_bucket = rows.groupBy("job_id", "bucket").agg(F.max_by("job_status", _order()).alias("last_status"))
    carry = last_of_bucket.select(
        "job_id", "bucket", F.lag("last_status").over(Window.partitionBy("job_id").orderBy("bucket")).alias("carry")
    )
    old = F.coalesce(F.col("prev"), F.col("carry"))
    return (
        with_prev.join(carry, ["job_id", "bucket"])
        .filter(old.isNull() | (old != F.col("job_status")))
        .select("job_id", "id", old.alias("old_status"), F.col("job_status").alias("new_status"), "tracked_ts")
    )


def current_status(log: DataFrame, transitions: DataFrame | None = None) -> DataFrame:
    """Latest status per job, its time, the time it reached a final status, and the row count.

    ``completed_ts`` is the time of the last transition when the current
    status is FINISHED, FAILED or CANCELLED (ERROR is not final).
    """
    transitions = transitions if transitions is not None else status_transitions(log)
    latest = log.groupBy("job_id").agg(
        F.max_by("job_status", _order()).alias("status"),
        F.max(_order()).alias("last"),
        F.count(F.lit(1)).alias("observations"),
    )
    entered = transitions.groupBy("job_id").agg(F.max_by("tracked_ts", _order()).alias("entered_ts"))
    return latest.join(entered, "job_id", "left").select(
        "job_id", "status", F.col("last.tracked_ts").alias("last_ts"),
        F.when(F.col("status").isin(*FINAL_STATUSES), F.col("entered_ts")).alias("completed_ts"),
        "observations",
    )


def durations(log: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Seconds from a job's first SUBMITTED observation to its final status, rounded down."""
    current = current if current is not None else current_status(log)
    submitted = log.groupBy("job_id").agg(
        F.min(F.when(F.col("job_status") == "SUBMITTED", F.col("tracked_ts"))).alias("submitted_ts")
    )
    micros = F.unix_micros("completed_ts") - F.unix_micros("submitted_ts")
    return submitted.join(current.select("job_id", "completed_ts"), "job_id").select(
        "job_id", "submitted_ts", "completed_ts",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("duration_s"),
    )


def job_batches(log: DataFrame) -> DataFrame:
    """(job_id, batch_id): batchId of the job's last row whose tracking JSON carries one."""
    parsed = log.select(
        "job_id", "tracked_ts", "id", F.from_json("tracking_data", TRACKING_SCHEMA).alias("t")
    ).filter(F.col("t.batchId").isNotNull())
    return parsed.groupBy("job_id").agg(F.max_by(F.col("t.batchId"), _order()).alias("batch_id"))


def batch_rollup(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Batch status from its jobs' current statuses, with a status histogram.

    ACTIVE if any job is still in flight; else CANCELLED if all are cancelled;
    else ERROR if any errored; else FAILED if any failed; else COMPLETED if all
    finished; else ACTIVE.
    """
    s = F.col("status")
    jobs = current.join(batches, "job_id")
    return jobs.groupBy("batch_id").agg(
        F.when(F.bool_or(s.isin(*ACTIVE_STATUSES)), F.lit("ACTIVE"))
        .when(F.bool_and(s == "CANCELLED"), F.lit("CANCELLED"))
        .when(F.bool_or(s == "ERROR"), F.lit("ERROR"))
        .when(F.bool_or(s == "FAILED"), F.lit("FAILED"))
        .when(F.bool_and(s == "FINISHED"), F.lit("COMPLETED"))
        .otherwise(F.lit("ACTIVE")).alias("status"),
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(s == "FINISHED").alias("finished"),
        F.count_if(s == "FAILED").alias("failed"),
        F.count_if(s == "ERROR").alias("errors"),
        F.count_if(s == "CANCELLED").alias("cancelled"),
    )
