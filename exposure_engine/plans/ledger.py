"""Reports over the jobs and batches of the run ledger, and the poller's pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import ledger, workbook
from exposure_engine.operators.cycles import ledger_jobs
from exposure_engine.sources.tables import Tables


def _entries_and_as_of(spark: SparkSession, base_dir: str, as_of):
    entries = Tables(spark, base_dir).ledger_entries
    if as_of is None:
        # Reports are as of the newest entry, so a rerun gives the same ages.
        as_of = entries.agg(F.max(F.greatest("created_ts", "submitted_ts", "completed_ts"))).first()[0]
    return entries, as_of


def job_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per job: report status, next action, terminal flag and age from the status rule table."""
    entries, as_of = _entries_and_as_of(spark, base_dir, as_of)
    return ledger.job_report(ledger_jobs(entries), as_of)


def batch_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per batch: counts, completion, age and what moves it on."""
    return ledger.batch_report(*_entries_and_as_of(spark, base_dir, as_of))


def pending_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unskipped job of the ledger: submit, resubmit, poll or nothing."""
    t = Tables(spark, base_dir)
    return ledger.pending_work(ledger_jobs(t.ledger_entries), workbook.made_entities(t.config_rows, t.platform_catalogue))
