"""Control-total checkpoints 3a and 3b and their reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import file_totals as ft
from exposure_engine.operators import reconcile as rec
from exposure_engine.operators import working_totals as wt
from exposure_engine.plans import exposure
from exposure_engine.session import scratch_path
from exposure_engine.sources.import_files import import_file_name, import_file_path, read_import_file
from exposure_engine.sources.tables import Tables

# Profiles with a 3b section: the non-flood files totalled per exposure group.
FILE_TOTAL_PROFILES = ("USEQ", "USFF", "USWF", "USOW", "USHU_Full", "USHU_Leak", "CBEQ", "CBHU")
FLOOD_TOTAL_PROFILES = ("USFL_Commercial", "USFL_Excess", "USFL_Other")


def working_totals_commercial_flood(spark: SparkSession, base_dir: str) -> DataFrame:
    """3a for commercial flood: policy terms per association group beside location terms."""
    t = Tables(spark, base_dir)
    return wt.working_totals_commercial(t.exposure_working, t.association_lookup)


def working_totals_other_flood(spark: SparkSession, base_dir: str) -> DataFrame:
    """3a for other flood per product group, lender PR/VI/GU rows relabelled Other_CB."""
    return wt.working_totals_other(Tables(spark, base_dir).exposure_working)


def working_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 3a totals in the ten-measure form."""
    t = Tables(spark, base_dir)
    return wt.working_checkpoint(t.exposure_working, t.product_group_lookup, t.association_lookup)


def file_checkpoint(
    spark: SparkSession, base_dir: str, files_dir: str | None = None, period: str = "202512", cycle_type: str = "Quarterly", vendor: str = "Vendor",
) -> DataFrame:
    """All 3b totals in the ten-measure form, read from the import files in ``files_dir``.

    Without a folder the files are written first, to a fresh one under the checkpoint folder.
    """
    t = Tables(spark, base_dir)
    if files_dir is None:
        files_dir = scratch_path(spark, "import-files")
        exposure.extract_import_files(spark, base_dir, files_dir, period, cycle_type, vendor, profiles=FILE_TOTAL_PROFILES + FLOOD_TOTAL_PROFILES)

    def files(profile: str) -> list[DataFrame]:
        # The plans only lend their column types.
        return [
            read_import_file(spark, import_file_path(files_dir, import_file_name(period, profile, kind, vendor, cycle_type)), planned.schema)
            for kind, planned in exposure.profile_files(t, profile).items()
        ]

    parts = [ft.file_totals(p, *files(p), t.product_group_lookup) for p in FILE_TOTAL_PROFILES]
    parts += [
        ft.flood_file_totals("commercial", *files("USFL_Commercial")), ft.flood_file_totals("excess", *files("USFL_Excess")),
        ft.other_flood_file_totals(*files("USFL_Other")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select("ExposureGroup", *wt.CONTROL_MEASURES)


def file_control_totals(spark: SparkSession, base_dir: str, files_dir: str | None = None) -> DataFrame:
    """3b: totals of the written account and location files per exposure group."""
    return file_checkpoint(spark, base_dir, files_dir)


def reconcile_checkpoints(left: DataFrame, right: DataFrame) -> DataFrame:
    """Right minus left per exposure group: ten measures for USFL groups, seven otherwise."""
    # One full outer join over all ten measures; the flood-only measures are
    # then dropped for non-flood groups.
    long = rec.reconcile(left, right, ["ExposureGroup"], list(wt.CONTROL_MEASURES))
    is_flood = F.col("ExposureGroup").startswith("USFL_")
    return long.filter(is_flood | F.col("measure").isin(*wt.NON_FLOOD_MEASURES))


def reconcile_working_vs_files(spark: SparkSession, base_dir: str, files_dir: str | None = None) -> DataFrame:
    """3b minus 3a per exposure group and measure with MATCH / MISMATCH / MISSING."""
    t = Tables(spark, base_dir)
    left = wt.working_checkpoint(t.exposure_working, t.product_group_lookup, t.association_lookup)
    return reconcile_checkpoints(left, file_checkpoint(spark, base_dir, files_dir))


# Profiles whose file groups are named "<profile>_<label>", longest first so
# that "USFL_Other" wins over a shorter prefix.
GROUP_PROFILES = tuple(sorted(
    FILE_TOTAL_PROFILES + FLOOD_TOTAL_PROFILES, key=len, reverse=True
))


def group_profile(group: F.Column) -> F.Column:
    expr = None
    for p in GROUP_PROFILES:
        cond = (group == p) | group.startswith(f"{p}_")
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def files_by_portfolio(files: DataFrame, name_map: DataFrame | None = None) -> DataFrame:
    """3b rolled up to the store's portfolio names.

    With a name map (ExposureGroup, Portname) groups are renamed and unmapped
    ones pass through; without one each group rolls up to its profile, which
    is the name of the profile's base portfolio in the store.
    """
    if name_map is not None:
        mapped = files.join(name_map.select("ExposureGroup", "Portname"), "ExposureGroup", "left")
        name = F.coalesce(F.col("Portname"), F.col("ExposureGroup"))
    else:
        mapped = files
        name = group_profile(F.col("ExposureGroup"))
    return mapped.groupBy(name.alias("PORTNAME")).agg(*[F.sum(c).alias(c) for c in wt.CONTROL_MEASURES])


def reconcile_files_vs_store(
    spark: SparkSession, base_dir: str, name_map: DataFrame | None = None, period: str = "202512",
    cycle_type: str = "Quarterly",
) -> DataFrame:
    """3d minus 3b per portfolio name: ten measures for flood portfolios, seven otherwise."""
    from exposure_engine.operators import store

    t = Tables(spark, base_dir)
    files = files_by_portfolio(file_checkpoint(spark, base_dir, period=period, cycle_type=cycle_type), name_map)
    stores = store.store_checkpoint(
        t.edm_portfolio, t.edm_portacct, t.edm_policy, t.edm_location, store.store_filter(period, cycle_type)
    )
    if name_map is None:
        base = t.edm_portfolio.filter(F.col("PORTINFOID") == 1).select("db_name", "PORTNAME")
        stores = stores.join(base, ["db_name", "PORTNAME"], "left_semi")
    store_side = stores.groupBy("PORTNAME").agg(*[F.sum(c).alias(c) for c in wt.CONTROL_MEASURES])
    return reconcile_checkpoints(
        files.withColumnRenamed("PORTNAME", "ExposureGroup"), store_side.withColumnRenamed("PORTNAME", "ExposureGroup")
    ).withColumnRenamed("ExposureGroup", "PORTNAME")


def control_totals_checkpoint(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, period: str = "202512",
    cycle_type: str = "Quarterly",
) -> DataFrame:
    """Checkpoints 3b, 3d and 3e compared, geocode thresholds tested, reports written.

    Writes the totals of 3a and 3e, the long and wide reports of 3b-vs-3d and 3d-vs-3e, the geocode
    distribution test and the verdict under ``out_dir`` (a fresh folder under the checkpoint
    folder when not given), and returns the verdict: one row per report and segment.
    """
    from exposure_engine.operators import store
    from exposure_engine.plans import store as store_jobs

    out_dir = out_dir or scratch_path(spark, "control-totals")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    written(exposure.working_control_totals(spark, base_dir), "working_totals")
    written(store_jobs.geocode_summary(spark, base_dir, period, cycle_type), "geocode_summary")
    written_fs = written(reconcile_files_vs_store(spark, base_dir, period=period, cycle_type=cycle_type), "files_vs_store")
    written_sg = written(store_jobs.reconcile_store_vs_geocode(spark, base_dir, period, cycle_type), "store_vs_geocode")
    written_gd = written(store_jobs.geocode_distribution_check(spark, base_dir, period, cycle_type), "geocode_distribution")
    fs_wide = written(rec.wide_report(written_fs.withColumn("db_name", F.col("PORTNAME")), ["db_name", "PORTNAME"], list(wt.CONTROL_MEASURES)), "files_vs_store_wide")
    sg_wide = written(rec.wide_report(written_sg, ["db_name", "PORTNAME"], store_jobs.STORE_VS_GEOCODE_MEASURES), "store_vs_geocode_wide")
    verdicts = [
        rec.summary(fs_wide, store.FLOOD_MARKER).select(F.lit("files_vs_store").alias("report"), "*"),
        rec.summary(sg_wide, store.FLOOD_MARKER).select(F.lit("store_vs_geocode").alias("report"), "*"),
        written_gd.agg(
            F.count_if("Passed").alias("matched"), F.count_if(~F.col("Passed")).alias("unmatched")
        ).select(F.lit("geocode_distribution").alias("report"), F.lit("all").alias("segment"), "matched",
                 "unmatched", (F.col("unmatched") == 0).alias("passed")),
    ]
    return written(reduce(DataFrame.unionByName, verdicts), "verdict")
