"""Extract jobs: working table to import files and working-table totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.functions.text import trimmed_in
from exposure_engine.operators import flood
from exposure_engine.operators.accumulations import accumulations
from exposure_engine.operators.extract import (
    EARTHQUAKE_ACCOUNT_COLUMNS,
    account_file,
    account_layout,
    location_file,
    location_layout,
    location_summary_columns,
)
from exposure_engine.operators.profiles import PROFILES, Profile, resolve_profile_set
from exposure_engine.operators.working_totals import working_totals, working_totals_excess
from exposure_engine.session import materialize, scratch_path
from exposure_engine.sources.import_files import file_lines, import_file_name, write_import_files
from exposure_engine.sources.tables import Tables

# (SQL LIKE pattern of the reporting bucket, line of business): the first match labels a hurricane or Caribbean account, "LOB" all others.
LobPatterns = tuple[tuple[str, str], ...]


def _profile(name: str, lob_patterns: LobPatterns = ()) -> Profile:
    p = PROFILES[name]
    return replace(p, lob_patterns=lob_patterns) if lob_patterns and p.lob == "bucket" else p


def earthquake_account_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """US earthquake accounts: one account and policy per modelled location outside PR, VI, GU."""
    t = Tables(spark, base_dir)
    return account_file(t.exposure_working, "USEQ").select(*EARTHQUAKE_ACCOUNT_COLUMNS)


def earthquake_location_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """US earthquake location terms: masked coordinates, year built, per-coverage terms."""
    t = Tables(spark, base_dir)
    return location_file(t.exposure_working, "USEQ").select(*location_summary_columns("EQ"))


def working_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkpoint 3a for the eight non-flood profiles, per exposure group."""
    t = Tables(spark, base_dir)
    return working_totals(t.exposure_working, t.product_group_lookup)


def working_totals_excess_flood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkpoint 3a for excess flood: one row."""
    t = Tables(spark, base_dir)
    return working_totals_excess(t.exposure_working)


def commercial_flood_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commercial flood accounts rolled up per association and flood terms."""
    t = Tables(spark, base_dir)
    return flood.commercial_accounts(t.exposure_working, t.association_lookup)


def excess_flood_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Excess flood accounts, one per association."""
    t = Tables(spark, base_dir)
    return flood.excess_accounts(t.exposure_working, t.association_lookup)


def attach_elevation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custom and floor elevation of commercial and excess flood locations, with the match code."""
    t = Tables(spark, base_dir)
    return flood.flood_elevation(t.exposure_working, t.location_elevation)


def _flood_locations(spark: SparkSession, base_dir: str, profiles: tuple[str, ...]) -> DataFrame:
    t = Tables(spark, base_dir)
    frames = [
        flood.flood_locations(t.exposure_working, t.association_lookup, t.location_elevation, p)
        .select(F.lit(p).alias("profile"), "*")
        for p in profiles
    ]
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def commercial_flood_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commercial flood location rows (flood and inland-flood twins) with elevation and campus split."""
    return _flood_locations(spark, base_dir, ("USFL_Commercial",))


def excess_flood_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Excess flood location rows with attachment points as deductibles, elevation and campus split."""
    return _flood_locations(spark, base_dir, ("USFL_Excess",))


def split_campus_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commercial and excess flood locations after the campus split (primary and contents rows)."""
    return _flood_locations(spark, base_dir, ("USFL_Commercial", "USFL_Excess")).select(
        "profile", "ACCNTNUM", "LOCNUM", "PRIMARYBLDG", "NUMSTORIES", "WSCV4VAL", "WSCV5VAL", "WSCV6VAL",
        "WSCV7VAL", "WSCV4LIMIT", "WSCV6LIMIT", "WSSITEDED",
    )


def _profile_extract(spark: SparkSession, base_dir: str, profiles: tuple[str, ...], lob_patterns: LobPatterns = ()) -> DataFrame:
    """Rows of the profiles' account and location files, told apart by ``profile`` and ``file``.

    Columns that only one of the files has are NULL in the other's rows.
    """
    t = Tables(spark, base_dir)
    return _union([
        df.select(F.lit(p).alias("profile"), F.lit(kind).alias("file"), "*") for p in profiles for kind, df in profile_files(t, p, lob_patterns).items()
    ])


def fire_following_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """US fire-following files: FF terms under the earthquake prefix."""
    return _profile_extract(spark, base_dir, ("USFF",))


def wildfire_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """US wildfire files: FR prefix, roof and skylight columns, California suppression flag."""
    return _profile_extract(spark, base_dir, ("USWF",))


def other_wind_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """US tornado and hail files under the TO prefix."""
    return _profile_extract(spark, base_dir, ("USOW",))


def hurricane_extract(spark: SparkSession, base_dir: str, lob_patterns: LobPatterns = ()) -> DataFrame:
    """US hurricane files: full-flood, leak, and the inland-flood twin of full."""
    return _profile_extract(spark, base_dir, ("USHU_Full", "USHU_Leak", "USIF_Full"), lob_patterns)


def caribbean_extract(spark: SparkSession, base_dir: str, lob_patterns: LobPatterns = ()) -> DataFrame:
    """Caribbean earthquake and hurricane files (PR gives PRI, VI gives VIR)."""
    return _profile_extract(spark, base_dir, ("CBEQ", "CBHU"), lob_patterns)


def other_flood_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Other-flood files: limit from modelled flood value, attachment, deductible fallback."""
    return _profile_extract(spark, base_dir, ("USFL_Other",))


def extract_import_files(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, period: str = "202512",
    cycle_type: str = "Quarterly", vendor: str = "Vendor", profiles: tuple[str, ...] | None = None,
    lob_patterns: LobPatterns = (),
) -> DataFrame:
    """Write account and location files of the given profiles, by default all of the cycle's; return (profile, kind, path, rows).

    Files go to the new folder ``out_dir``, by default below the checkpoint folder. One scan of the working table writes all
    files that take each location as it is. Commercial and excess flood files join and roll up their rows, which a filtered scan sets aside first.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "import-files")
    names = {(p, kind): import_file_name(period, p, kind, vendor, cycle_type) for p in profiles or resolve_profile_set(cycle_type) for kind in ("Account", "Location")}
    direct, lines, headers = {}, [], {}
    rolled_up = [p for p, kind in names if kind == "Account" and PROFILES[p].flood_kind in ("commercial", "excess")]
    if rolled_up:
        set_aside = materialize(t.exposure_working.filter(trimmed_in("ProductType", flood.FLOOD_TYPES)), "flood-rows")
        for profile in rolled_up:
            for kind, df in association_files(set_aside, t, profile).items():
                name = names[profile, kind]
                headers[name] = df.columns
                lines.append(file_lines(df, {name: (F.lit(True), [F.col(c) for c in df.columns])}))
    for profile in dict.fromkeys(p for p, _ in names if p not in rolled_up):
        p = _profile(profile, lob_patterns)
        of_accounts, of_locations = flood.other_flood_overrides(p) if p.is_flood else (None, None)
        direct[names[profile, "Account"]] = (p.row_filter(), account_layout(p, overrides=of_accounts))
        direct[names[profile, "Location"]] = (p.row_filter(), location_layout(p, overrides=of_locations))
    if direct:
        headers |= {name: t.exposure_working.select(*columns).columns for name, (_, columns) in direct.items()}
        lines.append(file_lines(t.exposure_working, direct))
    written = write_import_files(_union(lines), headers, out_dir)
    rows = [(profile, kind, written[name].path, written[name].rows) for (profile, kind), name in names.items()]
    return spark.createDataFrame(rows, "profile string, kind string, path string, rows bigint")


def association_files(working: DataFrame, t: Tables, profile: str) -> dict[str, DataFrame]:
    """The account and location file of a commercial or excess flood profile."""
    return {
        "Account": flood.association_account_file(working, t.association_lookup, profile),
        "Location": flood.flood_locations(working, t.association_lookup, t.location_elevation, profile),
    }


def profile_files(t: Tables, name: str, lob_patterns: LobPatterns = ()) -> dict[str, DataFrame]:
    """The account and location file of a profile."""
    p = _profile(name, lob_patterns)
    if p.flood_kind in ("commercial", "excess"):
        return association_files(t.exposure_working, t, name)
    if p.flood_kind == "other":
        accounts, locations = flood.other_flood_files(t.exposure_working, name)
        return {"Account": accounts, "Location": locations}
    return {"Account": account_file(t.exposure_working, p), "Location": location_file(t.exposure_working, p)}


def exposure_accumulations(spark: SparkSession, base_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Insured value and number of locations within ``radius_km`` of each location."""
    return accumulations(Tables(spark, base_dir).exposure_working, radius_km)
