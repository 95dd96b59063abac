"""The streamed status table equals the batch result, across a restart and with late rows."""

import os

from pyspark.sql import functions as F

from exposure_engine.operators.job_status import current_status
from exposure_engine.sources.tables import read_table
from exposure_engine.streaming.job_status_stream import STATUS_COLUMNS, read_copied_log, read_status_table, start_status_stream


def _land(log, folder, part):
    log.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def test_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "job_status_log")
    # Land the log in arrival order (id) in three drops; the poller's late rows
    # arrive after newer observations of the same job.
    ids = log.agg(F.min("id"), F.max("id")).first()
    lo, hi = ids[0], ids[1]
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    src, table, ckpt = (os.path.join(scratch, n) for n in ("log", "status", "ckpt"))
    _land(log.filter(F.col("id") <= cut1), src, 1)
    start_status_stream(spark, src, table, ckpt).awaitTermination()
    _land(log.filter((F.col("id") > cut1) & (F.col("id") <= cut2)), src, 2)
    start_status_stream(spark, src, table, ckpt).awaitTermination()
    _land(log.filter(F.col("id") > cut2), src, 3)
    start_status_stream(spark, src, table, ckpt).awaitTermination()

    streamed = {r.job_id: r for r in read_status_table(spark, table).select(*STATUS_COLUMNS).collect()}
    batch = {r.job_id: r for r in current_status(log).collect()}
    assert streamed.keys() == batch.keys()
    for job_id, expected in batch.items():
        assert streamed[job_id] == expected, (streamed[job_id], expected)


def test_replayed_batch_is_not_double_counted(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "job_status_log")
    src, table, ckpt = (os.path.join(scratch, n) for n in ("log", "status", "ckpt"))
    _land(log, src, 1)
    start_status_stream(spark, src, table, ckpt).awaitTermination()
    # A second run over the same checkpoint finds nothing new.
    start_status_stream(spark, src, table, ckpt).awaitTermination()
    total = read_status_table(spark, table).agg(F.sum("observations")).first()[0]
    assert total == log.count()


def test_monitor_reconciles_touched_batches(spark, odd_dir, scratch):
    from exposure_engine.operators.job_status import batch_rollup, job_batches
    from exposure_engine.streaming.job_status_stream import read_reconciliation_log, start_batch_monitor

    log = read_table(spark, odd_dir, "job_status_log")
    src, table, recon, ckpt = (os.path.join(scratch, n) for n in ("log", "status", "recon", "ckpt"))
    _land(log, src, 1)
    start_batch_monitor(spark, src, table, recon, ckpt).awaitTermination()
    outcomes = {r.batch_id: r for r in read_reconciliation_log(spark, recon).collect()}
    expected = batch_rollup(current_status(log), job_batches(log)).collect()
    assert len(outcomes) == len(expected)
    for e in expected:
        got = outcomes[e.batch_id]
        assert (got.status, got.jobs, got.finished, got.failed, got.errors, got.cancelled) == tuple(e[1:])


def test_tables_equal_batch_with_rows_weeks_late_and_restarts(spark, odd_dir, scratch):
    from exposure_engine.operators.job_status import status_transitions
    from exposure_engine.streaming.job_status_stream import read_transitions_table, start_transitions_stream

    log = read_table(spark, odd_dir, "job_status_log")
    days = F.to_date("tracked_ts")
    # The oldest rows come last, weeks after newer ones of the same jobs.
    first = log.agg(F.min(days)).first()[0]
    early = days < F.date_add(F.lit(first), 12)
    src = os.path.join(scratch, "log")
    for i, cond in enumerate([~early & (F.col("id") % 2 == 0), ~early & (F.col("id") % 2 == 1), early], start=1):
        _land(log.filter(cond), src, i)
        start_status_stream(spark, src, f"{scratch}/status", f"{scratch}/p1").awaitTermination()
        start_transitions_stream(spark, src, f"{scratch}/changes", f"{scratch}/p2").awaitTermination()
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(read_status_table(spark, f"{scratch}/status").select(*STATUS_COLUMNS)) == rows(current_status(log))
    assert rows(read_transitions_table(spark, f"{scratch}/changes")) == rows(status_transitions(log))


def test_monitor_job_takes_a_log_of_several_files(spark, small_dir, scratch):
    from exposure_engine.plans.jobs import current_job_status, monitor_active_batches

    log = read_table(spark, small_dir, "job_status_log")
    log.repartition(3).write.parquet(os.path.join(scratch, "job_status_log.parquet"))
    assert monitor_active_batches(spark, scratch).count() == monitor_active_batches(spark, small_dir).count() > 0
    assert current_job_status(spark, scratch).count() == log.select("job_id").distinct().count()


def test_a_micro_batch_reads_only_the_parts_with_its_jobs(spark, small_dir, scratch):
    log = read_table(spark, small_dir, "job_status_log")
    src, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    job = log.agg(F.min("job_id")).first()[0]
    _land(log, src, 1)
    start_status_stream(spark, src, f"{scratch}/status", ckpt, parts=8).awaitTermination()
    copied = read_copied_log(spark, f"{ckpt}/log-by-job")
    assert copied.count() == log.count() and copied.select("part").distinct().count() == 8
    written = lambda: {name: os.path.getmtime(os.path.join(scratch, "status", name)) for name in os.listdir(f"{scratch}/status") if name.startswith("part=")}
    before = written()
    _land(log.filter(F.col("job_id") == job).limit(1).withColumn("id", F.col("id") + 10**9), src, 2)
    start_status_stream(spark, src, f"{scratch}/status", ckpt, parts=8).awaitTermination()
    assert sum(before[name] != at for name, at in written().items()) == 1
    assert read_status_table(spark, f"{scratch}/status").agg(F.sum("observations")).first()[0] == log.count() + 1
