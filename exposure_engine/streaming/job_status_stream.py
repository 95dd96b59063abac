"""Tables of job status kept current from the status log as a stream.

A micro-batch only says which jobs have news. These jobs are computed again
from all their rows with the batch operators, and replace their rows in the
table. However late a row arrives, the table therefore equals the batch result.

Arriving rows are added to a copy of the log beside the stream's checkpoint. The copy and the tables are partitioned by a hash of the
job, so that a micro-batch reads and rewrites only the parts with jobs it touches. One that is replayed after a failure writes the same
rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from exposure_engine.operators.job_status import batch_rollup, current_status, job_batches, status_transitions
from exposure_engine.session import materialize
from exposure_engine.sources.schemas import JOB_STATUS_LOG

STATUS_COLUMNS = ["job_id", "status", "last_ts", "completed_ts", "observations"]
# Parts of a table, by a hash of the job. More parts make each of them smaller; the number can't change later on.
PARTS = 32


def read_log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log's Parquet data, be it one file or a folder that files are added to."""
    reader = spark.readStream.schema(JOB_STATUS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take folders only, but a pattern may match a file as well. Then the folder above has to be named.
    log_path = log_path.rstrip("/")
    return reader.option("basePath", log_path.rpartition("/")[0]).parquet(f"{log_path[:-1]}[{log_path[-1]}]")


def read_table_if_any(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def part_of_job(parts: int) -> Column:
    return F.pmod(F.xxhash64("job_id"), F.lit(parts)).cast("int")


def replace_jobs(table_dir: str, jobs: DataFrame, rows: DataFrame, parts: int = PARTS) -> None:
    """Put ``rows`` in place of all rows of ``jobs`` (job_id) in the table."""
    spark = jobs.sparkSession
    part = part_of_job(parts)
    rows = rows.withColumn("part", part)
    old = read_table_if_any(spark, table_dir)
    if old is not None:
        touched = jobs.select(part.alias("part")).distinct()
        others = old.join(touched, "part", "left_semi").join(jobs, "job_id", "left_anti")
        # The table can't be read while it is written.
        rows = materialize(rows.unionByName(others.select(*rows.columns)), "job-rows")
    rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_dir)


def read_copied_log(spark: SparkSession, copy_dir: str) -> DataFrame:
    """The rows of all micro-batches, by ``part`` and ``stream_batch``."""
    return spark.read.schema(T.StructType([*JOB_STATUS_LOG.fields, T.StructField("part", T.IntegerType()), T.StructField("stream_batch", T.IntegerType())])).parquet(copy_dir)


def _follow(
    spark: SparkSession, log_path: str, checkpoint_dir: str, update: Callable[[DataFrame, DataFrame, int], None],
    available_now: bool, processing_time: str, max_files_per_trigger: int | None, parts: int,
) -> StreamingQuery:
    """Call ``update`` with the touched jobs (job_id, as_of), all their rows so far and the micro-batch's number."""
    copy_dir = f"{checkpoint_dir}/log-by-job"

    def run(batch: DataFrame, number: int) -> None:
        arrived = batch.select(*JOB_STATUS_LOG.fieldNames(), part_of_job(parts).alias("part"), F.lit(number).alias("stream_batch"))
        arrived.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "stream_batch").parquet(copy_dir)
        copy = read_copied_log(batch.sparkSession, copy_dir)
        mine = copy.where(F.col("stream_batch") == number)
        touched = materialize(mine.groupBy("job_id").agg(F.max("tracked_ts").alias("as_of")), "touched-jobs")
        # There are few parts. Naming them lets Spark skip the files of all others.
        named = [r.part for r in mine.select("part").distinct().collect()]
        log = copy.where(F.col("part").isin(named) & (F.col("stream_batch") <= number)).drop("part", "stream_batch")
        update(touched, log.join(touched.select("job_id"), "job_id", "left_semi"), number)

    writer = read_log_stream(spark, log_path, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _update_status(table_dir: str, jobs: DataFrame, log: DataFrame, parts: int) -> None:
    replace_jobs(table_dir, jobs.select("job_id"), current_status(log).join(job_batches(log), "job_id", "left"), parts)


def start_status_stream(
    spark: SparkSession, log_path: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, processing_time: str = "10 minutes", max_files_per_trigger: int | None = None, parts: int = PARTS,
) -> StreamingQuery:
    """Keep the table of each job's current status up to date.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query triggers every ``processing_time``.
    """
    update = lambda jobs, log, number: _update_status(table_dir, jobs, log, parts)
    return _follow(spark, log_path, checkpoint_dir, update, available_now, processing_time, max_files_per_trigger, parts)


def read_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("part")


def start_transitions_stream(
    spark: SparkSession, log_path: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, processing_time: str = "10 minutes", max_files_per_trigger: int | None = None, parts: int = PARTS,
) -> StreamingQuery:
    """Keep the table of status changes up to date."""
    update = lambda jobs, log, number: replace_jobs(table_dir, jobs.select("job_id"), status_transitions(log), parts)
    return _follow(spark, log_path, checkpoint_dir, update, available_now, processing_time, max_files_per_trigger, parts)


def read_transitions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select("job_id", "id", "old_status", "new_status", "tracked_ts")


def start_batch_monitor(
    spark: SparkSession, log_path: str, table_dir: str, reconciliation_dir: str, checkpoint_dir: str,
    available_now: bool = True, processing_time: str = "10 minutes", max_files_per_trigger: int | None = None, parts: int = PARTS,
) -> StreamingQuery:
    """Keep the status table up to date and reconcile the batches that each micro-batch touches.

    Each outcome, as of the newest observation in the micro-batch, is added to
    ``reconciliation_dir`` under the micro-batch's number; a replay replaces it.
    """

    def update(jobs: DataFrame, log: DataFrame, number: int) -> None:
        _update_status(table_dir, jobs, log, parts)
        current = read_status_table(jobs.sparkSession, table_dir).where("batch_id IS NOT NULL")
        touched = current.join(jobs, "job_id").groupBy("batch_id").agg(F.max("as_of").alias("as_of"))
        whole = current.join(touched, "batch_id", "left_semi")
        outcome = batch_rollup(whole.select(*STATUS_COLUMNS), whole.select("job_id", "batch_id"))
        outcome.join(touched, "batch_id").write.mode("overwrite").parquet(f"{reconciliation_dir}/stream_batch={number}")

    return _follow(spark, log_path, checkpoint_dir, update, available_now, processing_time, max_files_per_trigger, parts)


def read_reconciliation_log(spark: SparkSession, reconciliation_dir: str) -> DataFrame:
    return spark.read.parquet(reconciliation_dir).select(
        F.col("stream_batch").cast("bigint"), "as_of", "batch_id", "status", "jobs", "finished", "failed", "errors", "cancelled"
    )
