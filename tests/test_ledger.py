"""Ledger reports on hand-built jobs."""

import datetime as dt

from exposure_engine.operators import ledger

T0 = dt.datetime(2025, 12, 1, 0, 0)


def _jobs(spark, rows):
    return spark.createDataFrame(rows, "job_id long, batch_id long, job_type string, status string, skipped boolean, "
                                       "created_ts timestamp, submitted_ts timestamp, completed_ts timestamp, "
                                       "updated_ts timestamp")


def test_job_report_rules_and_ages(spark):
    h = dt.timedelta(hours=1)
    jobs = _jobs(spark, [
        (1, 1, "ANALYSIS", "RUNNING", False, T0, T0 + h, None, T0 + 2 * h),
        (2, 1, "ANALYSIS", "FINISHED", False, T0, T0 + h, T0 + 4 * h, T0 + 4 * h),
        (3, 1, "ANALYSIS", "ERROR", False, T0, T0 + h, None, T0 + 3 * h),
        (4, 2, "EXPORT", "FINISHED", True, T0, T0 + h, T0 + 2 * h, T0 + 5 * h),
    ])
    got = {r.job_id: (r.report_status, r.age_hours, r.is_terminal, r.is_successful, r.needs_attention)
           for r in ledger.job_report(jobs, T0 + 10 * h).collect()}
    assert got == {
        1: ("ACTIVE", 9.0, False, False, False),
        2: ("FINISHED", 3.0, True, True, False),
        3: ("ERROR", 2.0, True, False, True),
        4: ("SKIPPED", 1.0, True, False, False),
    }


def test_pending_work_actions(spark):
    columns = "cycle_id long, job_id long, batch_id long, job_type string, status string, skipped boolean"
    jobs = spark.createDataFrame([
        (1, 1, 1, "Analysis", "ERROR", False), (1, 2, 1, "Analysis", "FAILED", False), (1, 3, 2, "Data Extraction", "FINISHED", False), (1, 4, 1, "Analysis", "QUEUED", False),
        (1, 5, 1, "Analysis", "FINISHED", False), (1, 6, 1, "Analysis", "FAILED", True), (2, 7, 3, "Analysis", "FINISHED", False), (1, 8, 4, "Grouping", "CANCELLED", False),
    ], columns)
    made = spark.createDataFrame([(1, "Analysis", 3, 1), (2, "Analysis", 2, 0)], "cycle_id long, job_type string, wanted long, present long")
    got = {r.job_id: r.action for r in ledger.pending_work(jobs, made).collect()}
    assert got == {1: "submit", 2: "resubmit", 3: "resubmit", 4: "poll", 5: "none", 7: "resubmit", 8: "none"}


CYCLES = "entry_id long, kind string, parent_id long, name string, num int, status string, skipped boolean, created_ts timestamp, submitted_ts timestamp, completed_ts timestamp, output_data string, override_id long"


def _entries(spark):
    """Two made-up cycles: an active one with a step run twice, and an archived one."""
    row = lambda i, kind, parent=None, name=None, num=None, status=None, skipped=None, output=None, override=None: (
        i, kind, parent, name, num, status, skipped, T0 + dt.timedelta(hours=i), None, None, output, override)
    return spark.createDataFrame([
        row(1, "cycle", name="now", status="ACTIVE"), row(2, "cycle", name="old", status="ARCHIVED"),
        row(10, "step", 1, "load", 1), row(11, "step", 1, "check", 2), row(12, "step", 2, "load", 1),
        row(20, "run", 10, num=1, status="COMPLETED", output="first"), row(21, "run", 10, num=2, status="FAILED"),
        row(30, "batch", 10, "Analysis", status="ACTIVE"), row(31, "batch", 12, "Analysis", status="COMPLETED"), row(32, "batch", 11, "Export", status="INITIATED"),
        row(40, "configuration", 30, skipped=False), row(41, "configuration", 30, skipped=True), row(42, "configuration", 31, skipped=False),
        row(50, "job", 40, status="FAILED", skipped=False), row(51, "job", 40, status="FINISHED", skipped=False), row(52, "job", 42, status="FINISHED", skipped=False),
    ], CYCLES)


def test_steps_cycles_and_configurations(spark):
    from exposure_engine.operators import cycles

    entries = _entries(spark)
    steps = {r.step_id: (r.run_status, r.next_run, r.last_output) for r in cycles.latest_runs(entries).collect()}
    assert steps == {10: ("FAILED", 3, "first"), 11: (None, 1, None), 12: (None, 1, None)}
    # The step that was completed once stays completed, though its latest run failed.
    assert {(r.is_active, r.cycle, r.steps_completed, r.steps, r.batches, r.jobs) for r in cycles.overview(entries).collect()} == {(True, "now", 1, 2, 2, 2), (False, "old", 0, 1, 1, 1)}
    found = {r.configuration_id: (r.jobs, r.finished, r.failed, r.fulfilled, r.needs_attention) for r in cycles.configurations(entries).collect()}
    assert found == {40: (2, 1, 1, True, False), 41: (0, 0, 0, True, False), 42: (1, 1, 0, True, False)}


def _batches(spark, *batches):
    """Made-up ledger: for each batch its status and its configurations, each a list of job statuses or None for a skipped one."""
    rows, entry = [(1, "cycle", None, "c", None, "ACTIVE", None, T0, None, None, None, None), (2, "step", 1, "s", 1, None, None, T0, None, None, None, None)], 100
    for at, (status, *settings) in enumerate(batches, 10):
        rows.append((at, "batch", 2, "Analysis", None, status, None, T0, None, None, None, None))
        for jobs in settings:
            entry += 1
            of = entry
            rows.append((of, "configuration", at, None, None, None, jobs is None, None, None, None, None, None))
            for job in jobs or ["INITIATED"]:
                if jobs != []:
                    entry += 1
                    done = T0 + dt.timedelta(hours=2) if job in ("FINISHED", "FAILED") else None
                    rows.append((entry, "job", of, None, None, job, False, None, T0 + dt.timedelta(hours=1), done, None, None))
    return spark.createDataFrame(rows, CYCLES)


def test_batches_are_reported_by_configuration(spark):
    entries = _batches(
        spark, ("ACTIVE", ["FAILED", "FINISHED"], ["FINISHED"]), ("INITIATED",), ("ACTIVE", ["INITIATED"], ["INITIATED"]), ("ACTIVE", ["FAILED"], ["FINISHED"], ["RUNNING"]),
        ("ACTIVE", None, None), ("ACTIVE", ["ERROR", "RUNNING"], ["FINISHED"]), ("ACTIVE", ["RUNNING"], None), ("COMPLETED", []), ("ACTIVE", [], ["FINISHED"]))
    found = {r.batch_id: (r.reporting_status, r.completion_percent, r.next_action) for r in ledger.batch_report(entries, T0 + dt.timedelta(hours=5)).collect()}
    assert found == {
        10: ("COMPLETED", 100.0, "none"), 11: ("INITIATED", 0.0, "none"), 12: ("UNSUBMITTED", 0.0, "submit"), 13: ("FAILED", 33.33, "repair"), 14: ("SKIPPED", 0.0, "none"),
        15: ("ERROR", 50.0, "wait"), 16: ("IN-PROGRESS", 0.0, "wait"), 17: ("COMPLETED", 0.0, "create"), 18: ("IN-PROGRESS", 50.0, "create"),
    }
    ages = {r.batch_id: r.age_hours for r in ledger.batch_report(entries, T0 + dt.timedelta(hours=5)).collect()}
    assert (ages[10], ages[11], ages[13]) == (1.0, 5.0, 4.0)


def test_jobs_of_replaced_configurations_are_counted_apart(spark):
    from exposure_engine.operators import cycles

    row = lambda i, kind, parent, skipped=None, override=None: (i, kind, parent, None, None, "INITIATED", skipped, T0, None, None, None, override)
    entries = spark.createDataFrame([row(1, "cycle", None), row(2, "step", 1), row(3, "batch", 2), row(4, "configuration", 3, True, 5), row(5, "configuration", 3, False), row(6, "configuration", 3, True),
                                     row(7, "job", 4, True), row(8, "job", 5, False), row(9, "job", 6, True), row(10, "job", 6, True)], CYCLES)
    found = {r.configuration_id: (r.override_id, r.jobs, r.skipped_jobs, r.overridden_jobs, r.unsubmitted) for r in cycles.configurations(entries).collect()}
    assert found == {4: (5, 1, 0, 1, 0), 5: (None, 1, 0, 0, 1), 6: (None, 2, 2, 0, 0)}


def test_purge_drops_all_below_an_archived_cycle(spark):
    from exposure_engine.operators import cycles

    assert sorted(r.entry_id for r in cycles.without_archived(_entries(spark)).collect()) == [1, 10, 11, 20, 21, 30, 32, 40, 41, 50, 51]


def test_exports_pairs_and_groups_against_the_catalogue(spark):
    from exposure_engine.operators import cycles

    catalogue = spark.createDataFrame(
        [(1, "exported_analysis", "RDM", "a"), (2, "exported_analysis", "RDM", "extra"), (3, "analysis", "D", "a"), (4, "analysis", "D", "twice"),
         (5, "analysis", "D", "twice"), (6, "group", None, "g")], "entity_id long, entity_type string, database string, name string")
    columns = "cycle_id long, sheet string, row_num int, export_name string, analysis_name string, portfolio string, group_name string, items array<string>, baseline_name string, baseline_database string, baseline_id long, candidate_name string, candidate_database string, candidate_id long"
    row = lambda sheet, n, **x: (1, sheet, n, *[x.get(c.split()[0]) for c in columns.split(", ")[3:]])
    config = spark.createDataFrame([
        row("metadata", 1, export_name="RDM"), row("analysis", 1, analysis_name="a"), row("analysis", 2, analysis_name="b"),
        row("group", 1, group_name="g", items=["a", "h", "a"]), row("group", 2, group_name="h", items=["g", "h"]),
        row("pair", 1, baseline_name=" a ", baseline_database="D", candidate_name="twice", candidate_database="D"),
        row("pair", 2, baseline_name="g", candidate_name="a", candidate_database="D", candidate_id=77),
    ], columns)
    assert {(r.name, r.problem) for r in cycles.export_differences(config, catalogue).collect()} == {("b", "missing"), ("g", "missing"), ("h", "missing"), ("extra", "unexpected")}
    assert {r.row_num: (r.baseline_id, r.candidate_id) for r in cycles.fill_pair_ids(config, catalogue).collect()} == {1: (3, None), 2: (6, 77)}
    assert {(r.group_name, r.item) for r in cycles.undefined_items(config).collect()} == {("g", "h"), ("h", "h")}


def test_group_losses_reach_nested_and_mutual_groups_once(spark):
    from exposure_engine.operators import loss_groups

    members = spark.createDataFrame(
        [("group_member", 1, 7, None), ("group_member", 1, None, 2), ("group_member", 2, 8, None), ("group_member", 2, 7, None), ("group_member", 2, None, 1),
         ("group_member", None, 9, None), ("group_member", 3, 99, None)], "entity_type string, group_id long, member_analysis_id long, member_group_id long")
    losses = spark.createDataFrame(
        [(7, "GR", 1, 5, 10.0, 3.0, 1.0, 2.0), (7, "GR", 2, 5, 20.0, 3.0, 1.0, 2.0), (8, "GR", 3, 5, None, 4.0, 1.0, 2.0), (8, "GR", 4, 6, None, 4.0, 1.0, 2.0)],
        "analysis_id long, perspective string, seq long, eventId long, positionValue double, stdDevI double, stdDevC double, expValue double")
    found = {(r.group_id, r.eventId): tuple(r)[3:] for r in loss_groups.group_event_losses(members, losses).collect()}
    assert found == {(g, e): x for g in (1, 2) for e, x in ((5, (2, 20.0, 5.0, 2.0, 4.0)), (6, (1, None, 4.0, 1.0, 2.0)))}
