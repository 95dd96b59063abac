"""Job-status jobs over the poller's status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.operators import job_status as js
from exposure_engine.session import scratch_path
from exposure_engine.sources.tables import Tables, table_path
from exposure_engine.streaming.job_status_stream import STATUS_COLUMNS, read_reconciliation_log, read_status_table, start_batch_monitor, start_status_stream


def job_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a job's status, with the previous status."""
    return js.status_transitions(Tables(spark, base_dir).job_status_log)


def current_job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest status of every job and when it reached a final status, from the log read as a stream.

    The status table and the stream's progress lie in a new folder under the session's checkpoint folder.
    """
    root = scratch_path(spark, "job-status")
    start_status_stream(spark, table_path(base_dir, "job_status_log"), f"{root}/status", f"{root}/progress").awaitTermination()
    return read_status_table(spark, f"{root}/status").select(*STATUS_COLUMNS)


def job_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from first submission to final status, per job."""
    return js.durations(Tables(spark, base_dir).job_status_log)


def batch_status_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch's status from its jobs' current statuses, with a histogram."""
    log = Tables(spark, base_dir).job_status_log
    return js.batch_rollup(js.current_status(log), js.job_batches(log))


def monitor_active_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the batch monitor over the status log as a stream and return its reconciliation log.

    The stream, its status table and its reconciliation log live in a fresh
    folder under the session's checkpoint folder.
    """
    root = scratch_path(spark, "batch-monitor")
    start_batch_monitor(
        spark, table_path(base_dir, "job_status_log"), f"{root}/status", f"{root}/reconciliation", f"{root}/progress"
    ).awaitTermination()
    return read_reconciliation_log(spark, f"{root}/reconciliation")
