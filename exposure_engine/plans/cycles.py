"""Jobs over the ledger of cycles, their workbooks and the modelling platform's catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.operators import cycles, groupings, loss_groups, requests, workbook
from exposure_engine.sources.tables import Tables


def configuration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs, fulfilment and progress of each job configuration."""
    return cycles.configurations(Tables(spark, base_dir).ledger_entries)


def latest_step_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest run of each step, also of steps never run."""
    return cycles.latest_runs(Tables(spark, base_dir).ledger_entries)


def cycle_progress_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress of each cycle."""
    return cycles.overview(Tables(spark, base_dir).ledger_entries)


def purge_archived_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger's next snapshot, without archived cycles. The old one stays as it is."""
    return cycles.without_archived(Tables(spark, base_dir).ledger_entries)


def verify_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and unexpected entries of each cycle's exported results."""
    t = Tables(spark, base_dir)
    return cycles.export_differences(t.config_rows, t.platform_catalogue)


def backfill_pair_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workbooks' analysis pairs with missing ids filled in."""
    t = Tables(spark, base_dir)
    return cycles.fill_pair_ids(t.config_rows, t.platform_catalogue)


def check_group_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group items that name nothing defined before them."""
    return cycles.undefined_items(Tables(spark, base_dir).config_rows)


def group_event_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event losses of each analysis group."""
    t = Tables(spark, base_dir)
    return loss_groups.group_event_losses(t.platform_catalogue, t.event_losses)


def build_job_manifests(spark: SparkSession, base_dir: str, vendor: str = "Vendor") -> DataFrame:
    """The jobs each cycle's workbook asks for, with import file names and target versions."""
    return workbook.job_manifests(Tables(spark, base_dir).config_rows, vendor)


def treaty_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treaties to create in each database, with their terms in the platform's codes."""
    return workbook.treaty_assignments(Tables(spark, base_dir).config_rows)


def check_reference_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles and rate schemes that workbooks name but the platform lacks."""
    t = Tables(spark, base_dir)
    return workbook.reference_problems(t.config_rows, t.platform_catalogue)


def preflight_batch_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stands in the way of batches that still have jobs to submit."""
    t = Tables(spark, base_dir)
    return workbook.preflight(t.config_rows, t.platform_catalogue, t.ledger_entries)


def validate_configuration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything wrong with the configuration workbooks, by sheet and row."""
    t = Tables(spark, base_dir)
    return workbook.configuration_violations(t.config_rows, t.platform_catalogue)


def step_run_history(spark: SparkSession, base_dir: str, fields: Sequence[str] = ("step_id", "run")) -> DataFrame:
    """Every run of every step with its duration and chosen fields of its output."""
    return cycles.run_history(Tables(spark, base_dir).ledger_entries, fields)


def resolve_group_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each group of each workbook, which members it can be built from."""
    t = Tables(spark, base_dir)
    return groupings.resolve_members(t.config_rows, t.platform_catalogue)


def resolve_groups_and_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each workbook exports, in order: analyses, then groups with the members they can be built from."""
    t = Tables(spark, base_dir)
    return groupings.export_manifest(t.config_rows, t.platform_catalogue)


def resolve_simulation_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event rates to simulate with, for groups of workbooks and of results that need them chosen."""
    t = Tables(spark, base_dir)
    reached = loss_groups.group_analyses(t.platform_catalogue)
    results = groupings.result_members(reached, t.platform_catalogue, t.event_losses, t.period_losses)
    return groupings.simulation_sets(groupings.workbook_members(t.config_rows, t.platform_catalogue).unionByName(results), t.platform_catalogue)


def resolve_analysis_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The platform's ids for every requested analysis, or which of its names are unknown."""
    t = Tables(spark, base_dir)
    return requests.resolve_requests(t.config_rows, t.platform_catalogue)
