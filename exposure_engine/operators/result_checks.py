"""Comparisons of settings and of rows by their position, and one verdict over all results of an analysis pair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_engine.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, values_match
from exposure_engine.operators.loss_diff import PAIR, align, differences

# Rows are numbered in ranges of so many order values, so that a large analysis is spread over many tasks.
RANGE = 100_000
# Settings are terms that someone entered: any difference counts.
EXACT = Tolerance(0.0, None)


def compare_fields(rows: DataFrame, baseline: str, candidate: str, keys: Sequence[str], tol: Tolerance = EXACT) -> DataFrame:
    """One row for each field in which the structs ``baseline`` and ``candidate`` differ: (keys, field, baseline_value, candidate_value).

    Fields may be nested. Nested values are shown as JSON. A missing struct gives one row without a field if the other is there.
    """
    kind = rows.schema[baseline].dataType
    a, b = F.col(baseline), F.col(candidate)
    shown = lambda value, f: F.to_json(value) if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else value.cast("string")
    entry = lambda field, x, y: F.struct(field.alias("field"), x.alias("baseline_value"), y.alias("candidate_value"))
    changed = [F.when(~values_match(a[f.name], b[f.name], f.dataType, tol), entry(F.lit(f.name), shown(a[f.name], f), shown(b[f.name], f))) for f in kind.fields]
    lone = F.when(a.isNull() != b.isNull(), F.array(entry(F.lit(None).cast("string"), F.to_json(a), F.to_json(b))))
    found = F.coalesce(lone, F.when(a.isNotNull(), F.array_compact(F.array(*changed))))
    return rows.select(*keys, F.inline(found))


def analysis_settings(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(cycle_id, name, database, settings) for each analysis of the workbooks.

    The settings are the model profile with its peril and region, the output profile, the rate schemes in order, and the terms of the treaties by name.
    """
    models = catalogue.where("entity_type = 'model_profile'").groupBy(F.col("name").alias("model_profile")).agg(F.min_by(F.struct("peril", "region"), "entity_id").alias("place"))
    terms = F.struct("treaty_type", "attachment_basis", "attachment_level", "occurrence_limit", "pct_covered", "inception_date", "expiration_date")
    treaties = config.where("sheet = 'treaty' AND treaty_name IS NOT NULL").groupBy("cycle_id", "treaty_name").agg(F.min_by(terms, "row_num").alias("terms"))
    defined = treaties.groupBy("cycle_id").agg(F.map_from_entries(F.collect_list(F.struct("treaty_name", "terms"))).alias("defined"))
    named = F.array_distinct(F.array_compact(F.array(*(f"treaty_{i}" for i in range(1, 6)))))
    analyses = config.where("sheet = 'analysis'").join(models, "model_profile", "left").join(defined, "cycle_id", "left")
    settings = F.struct(
        F.struct(F.col("model_profile").alias("name"), "place.peril", "place.region").alias("model"), F.col("output_profile").alias("output"),
        F.array_compact(F.array("rate_scheme")).alias("rate_schemes"),
        F.map_from_entries(F.transform(named, lambda name: F.struct(name.alias("name"), F.try_element_at("defined", name).alias("terms")))).alias("treaties"))
    found = analyses.withColumn("settings", settings)
    return found.groupBy("cycle_id", F.trim("analysis_name").alias("name"), F.trim("database").alias("database")).agg(F.min_by("settings", "row_num").alias("settings"))


def compare_settings(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """What differs between the settings of the two analyses of each workbook pair, one row for each setting.

    Pairs whose analyses the workbook doesn't define have no row; if it defines one of them, that one is shown whole.
    """
    settings = analysis_settings(config, catalogue)
    pairs = config.where("sheet = 'pair'").select("cycle_id", "row_num", *(F.trim(f"{side}_{c}").alias(f"{side}_{c}") for side in ("baseline", "candidate") for c in ("name", "database")))
    for side in ("baseline", "candidate"):
        known = settings.select("cycle_id", F.col("name").alias(f"{side}_name"), F.col("database").alias(f"{side}_database"), F.col("settings").alias(side))
        pairs = pairs.join(known, ["cycle_id", f"{side}_name", f"{side}_database"], "left")
    return compare_fields(pairs, "baseline", "candidate", ["cycle_id", "row_num", "baseline_name", "candidate_name"])


def with_position(results: DataFrame, order: str, width: int = RANGE) -> DataFrame:
    """``results`` with ``position``, the row's number from 1 by ``order``, an integer, within analysis and perspective."""
    key = ["analysis_id", "perspective"]
    ranged = results.withColumn("_range", F.floor(F.col(order) / width))
    counts = ranged.groupBy(*key, "_range").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*key, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*key, "_range").orderBy(order)
    return ranged.withColumn("_place", F.row_number().over(inside)).join(starts, [*key, "_range"]).select(*results.columns, (F.col("_start") + F.col("_place")).alias("position"))


def compare_by_position(results: DataFrame, pairs: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...], order: str = "seq", tol: Tolerance = DEFAULT_TOLERANCE) -> DataFrame:
    """Differences between rows that stand at the same place of baseline and candidate, per pair and perspective.

    If the two have unequal numbers of rows, their places mean nothing: there is one row of kind ``error`` with both numbers instead.
    """
    key = [*PAIR, "perspective"]
    sizes = results.groupBy("analysis_id", "perspective").agg(F.count("*").alias("rows"))
    sides = [pairs.join(sizes.select(F.col("analysis_id").alias(f"{side}_id"), "perspective", F.col("rows").alias(side)), f"{side}_id").select(*key, side) for side in ("baseline", "candidate")]
    counts = sides[0].join(sides[1], key, "full").na.fill(0, ["baseline", "candidate"])
    equal = counts.where("baseline = candidate").select(*key)
    aligned = align(with_position(results, order), pairs, ("position",), (*numeric, *text), "position").join(equal, key, "left_semi")
    columns = [*key, "position", "kind", "field", "baseline_value", "candidate_value"]
    none = F.lit(None)
    errors = counts.where("baseline <> candidate").select(
        *key, none.cast("long").alias("position"), F.lit("error").alias("kind"), F.lit("rows").alias("field"), F.col("baseline").cast("string").alias("baseline_value"), F.col("candidate").cast("string").alias("candidate_value"))
    return differences(aligned, ("position",), numeric, text, tol).select(*columns).unionByName(errors)


def result_settings(event_losses: DataFrame) -> DataFrame:
    """(analysis_id, settings): the perspectives, perils and regions that an analysis has losses for."""
    names = lambda c: F.sort_array(F.collect_set(c)).alias(f"{c}s")
    found = event_losses.groupBy("analysis_id").agg(*map(names, ("perspective", "peril", "region")))
    return found.select("analysis_id", F.struct("perspectives", "perils", "regions").alias("settings"))


def compare_result_settings(event_losses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Settings that differ between baseline and candidate, as their losses show them."""
    rows = pairs.select(*PAIR)
    for side in ("baseline", "candidate"):
        rows = rows.join(result_settings(event_losses).select(F.col("analysis_id").alias(f"{side}_id"), F.col("settings").alias(side)), f"{side}_id", "left")
    return compare_fields(rows, "baseline", "candidate", PAIR)


def verdicts(pairs: DataFrame, losses: Mapping[str, DataFrame], found: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each pair with a column for each kind of result, and ``passed`` if they all agree.

    ``found`` has the differences of each kind of result, ``losses`` the table that it is made from. A cell is PASS or the number of differences as
    ``FAIL (n)``; N/A if neither analysis has losses in the table, and ERROR if only one has.
    """
    result = pairs.select(*PAIR)
    for name, diffs in found.items():
        present = losses[name].select("analysis_id").distinct()
        has = [present.select(F.col("analysis_id").alias(f"{side}_id"), F.lit(True).alias(f"_{side}")) for side in ("baseline", "candidate")]
        count = diffs.groupBy(*PAIR).agg(F.count("*").alias("_count"))
        result = result.join(has[0], "baseline_id", "left").join(has[1], "candidate_id", "left").join(count, PAIR, "left")
        cell: Column = (
            F.when(F.col("_baseline").isNull() & F.col("_candidate").isNull(), "N/A").when(F.col("_baseline").isNull() | F.col("_candidate").isNull(), "ERROR")
            .when(F.col("_count") > 0, F.format_string("FAIL (%d)", "_count")).otherwise("PASS"))
        result = result.withColumn(name, cell).drop("_baseline", "_candidate", "_count")
    bad = [F.col(name).startswith("FAIL") | (F.col(name) == "ERROR") for name in found]
    return result.withColumn("passed", ~F.array_contains(F.array(*bad), True))
