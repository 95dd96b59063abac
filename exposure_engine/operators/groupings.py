"""Analysis groups of the configuration workbooks: what they consist of, whether they can be built, and what is exported.

A group's items name analyses and other groups of the workbook. An analysis exists if
the platform's catalogue has it. A group exists if the catalogue has it, or if it can be built because one of its members exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.operators.lookups import lookup_best
from exposure_engine.session import materialize

INCLUDED, SKIPPED, AMBIGUOUS = "included", "skipped", "ambiguous"


def group_items(config: DataFrame) -> DataFrame:
    """(cycle_id, row_num, group_name, place, item, is_group, database) for each item of each group.

    Repeated items count where they first stand. A name that a group and an analysis share means the group.
    ``database`` is that of the analysis; NULL if the workbook has no such analysis, as for items that name a portfolio.
    """
    rows = config.where("sheet = 'group' AND group_name IS NOT NULL")
    items = rows.select("cycle_id", "row_num", "group_name", F.posexplode(F.array_distinct(F.array_compact("items"))).alias("place", "item"))
    groups = rows.select("cycle_id", F.col("group_name").alias("item"), F.lit(True).alias("is_group")).distinct()
    analyses = config.where("sheet = 'analysis'").groupBy("cycle_id", F.col("analysis_name").alias("item")).agg(F.max_by("database", "row_num").alias("database"))
    found = items.join(groups, ["cycle_id", "item"], "left").join(analyses, ["cycle_id", "item"], "left")
    is_group = F.coalesce("is_group", F.lit(False))
    return found.select("cycle_id", "row_num", "group_name", "place", "item", is_group.alias("is_group"), F.when(~is_group, F.col("database")).alias("database"))


def catalogue_matches(catalogue: DataFrame) -> DataFrame:
    """(is_group, database, item, matches): how many analyses or groups of that name there are. Groups have no database."""
    kind = F.col("entity_type") == "group"
    return catalogue.where("entity_type IN ('analysis', 'group')").groupBy(
        kind.alias("is_group"), F.when(~kind, F.col("database")).alias("database"), F.col("name").alias("item")
    ).agg(F.count("*").alias("matches"))


def matched(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``rows`` (is_group, database, item) with ``matches``, 0 if there are none.

    Workbooks use the same few analysis names in databases of their own, so the database is part of the join's key. Groups all have an empty one there.
    """
    known = catalogue_matches(catalogue).select(*(F.col(c).alias(f"_{c}") for c in ("is_group", "database", "item")), "matches")
    place = lambda is_group, database: F.when(F.col(is_group), "").otherwise(F.col(database))
    same = (F.col("item") == F.col("_item")) & (F.col("is_group") == F.col("_is_group")) & (place("is_group", "database") == place("_is_group", "_database"))
    return rows.join(known, same, "left").select(*rows.columns, F.coalesce("matches", F.lit(0)).alias("matches"))


def existing_groups(items: DataFrame) -> DataFrame:
    """(cycle_id, group_name) of the groups that have or will have something to hold, from ``items`` with ``matches``.

    Starts from groups with an existing member. Each round adds the groups around those found last, so that there
    are as many rounds as levels of groups, and groups that only hold each other are never reached. A group with an ambiguous member fails.
    """
    key = ["cycle_id", "group_name"]
    failed = items.where("matches > 1").select(*key).distinct()
    on_platform = items.where("is_group AND matches = 1").select("cycle_id", F.col("item").alias("group_name"))
    begun = items.where("NOT is_group AND matches = 1").select(*key).join(failed, key, "left_anti")
    newest = found = materialize(on_platform.unionByName(begun).distinct(), "groups")
    around = items.where("is_group").select(*key, "item").join(failed, key, "left_anti")
    while not newest.isEmpty():
        inner = newest.withColumnRenamed("group_name", "item")
        newest = materialize(around.join(inner, ["cycle_id", "item"], "left_semi").select(*key).distinct().join(found, key, "left_anti"), "groups")
        found = found.unionByName(newest)
    return found


def resolve_members(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row for each group of each workbook, with its members in order as ``included``, ``skipped`` and ``ambiguous`` names.

    ``batch_type`` tells groups that hold other groups, which are built later, from those of analyses alone. Members that don't exist are
    skipped. A name with several entries in the catalogue is ambiguous and makes the group fail. ``outcome``:
    ``build``, ``skip`` if no member is left, or ``fail``. Groups without items are skipped.
    """
    items = materialize(matched(group_items(config), catalogue), "items")
    exists = existing_groups(items).select("cycle_id", F.col("group_name").alias("item"), F.lit(True).alias("exists"))
    there = F.when(F.col("is_group"), F.coalesce("exists", F.lit(False))).otherwise(F.col("matches") == 1)
    state = F.when(F.col("matches") > 1, AMBIGUOUS).when(there, INCLUDED).otherwise(SKIPPED)
    judged = items.join(exists, ["cycle_id", "item"], "left").withColumn("state", state)
    named = lambda wanted: F.sort_array(F.collect_list(F.when(F.col("state") == wanted, F.struct("place", "item"))))["item"].alias(wanted)
    members = judged.groupBy("cycle_id", "row_num").agg(F.bool_or("is_group").alias("rollup"), *map(named, (INCLUDED, SKIPPED, AMBIGUOUS)))
    groups = config.where("sheet = 'group' AND group_name IS NOT NULL").select("cycle_id", "row_num", "group_name")
    none = F.array().cast("array<string>")
    lists = [F.coalesce(name, none).alias(name) for name in (INCLUDED, SKIPPED, AMBIGUOUS)]
    outcome = F.when(F.size(AMBIGUOUS) > 0, "fail").when(F.size(INCLUDED) > 0, "build").otherwise("skip")
    batch_type = F.when(F.col("rollup"), "Grouping Rollup").otherwise("Grouping")
    return groups.join(members, ["cycle_id", "row_num"], "left").select("cycle_id", "row_num", "group_name", batch_type.alias("batch_type"), *lists).withColumn("outcome", outcome)


def export_manifest(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row for each analysis and group that a workbook wants exported, in the order of the export.

    Analyses come first, then groups, each by row. What exists has a ``position`` from 1; the first one is the seed, which
    creates the results database that the others are added to. What can't be exported has no position, and ``state`` says
    why: ``skipped`` or ``ambiguous``. Groups have the members that ``resolve_members`` finds.
    """
    is_group = F.col("sheet") == "group"
    named = config.where("sheet IN ('analysis', 'group')").select(
        "cycle_id", is_group.alias("is_group"), "row_num", F.when(is_group, F.col("group_name")).otherwise(F.col("analysis_name")).alias("item"), F.when(~is_group, F.col("database")).alias("database"))
    members = resolve_members(config, catalogue).withColumn("is_group", F.lit(True)).drop("group_name")
    entries = matched(named.where("item IS NOT NULL"), catalogue).join(members, ["cycle_id", "row_num", "is_group"], "left")
    state = F.when((F.col("matches") > 1) | (F.col("outcome") == "fail"), AMBIGUOUS).when((F.col("matches") == 1) | (F.col("outcome") == "build"), INCLUDED).otherwise(SKIPPED)
    exports = config.where("sheet = 'metadata'").select("cycle_id", "export_name")
    wanted = entries.withColumn("state", state).join(exports, "cycle_id", "left")
    order = Window.partitionBy("cycle_id").orderBy(F.col("state") != INCLUDED, "is_group", "row_num")
    position = F.when(F.col("state") == INCLUDED, F.row_number().over(order))
    return wanted.withColumn("position", position).select(
        "cycle_id", "export_name", "position", (F.coalesce("position", F.lit(0)) == 1).alias("is_seed"), "is_group", "row_num",
        F.col("item").alias("name"), "database", F.coalesce("batch_type", F.lit("Analysis")).alias("batch_type"), "state", INCLUDED, SKIPPED, AMBIGUOUS)


def reached_analyses(config: DataFrame) -> DataFrame:
    """(cycle_id, group_name, analysis_name) for each analysis of the workbook that a group reaches, also through other groups."""
    items = group_items(config)
    own = items.where("NOT is_group").select("cycle_id", "group_name", F.col("item").alias("analysis_name")).distinct()
    around = items.where("is_group").select("cycle_id", F.col("group_name").alias("outer"), F.col("item").alias("group_name")).distinct()
    newest = found = materialize(own, "reached")
    around = materialize(around, "around")
    while not newest.isEmpty():
        further = newest.join(around, ["cycle_id", "group_name"]).select("cycle_id", F.col("outer").alias("group_name"), "analysis_name").distinct()
        newest = materialize(further.join(found, found.columns, "left_anti"), "reached")
        found = found.unionByName(newest)
    return found


def descending_list(names: Column) -> Column:
    """The distinct names, last first, joined by commas."""
    return F.array_join(F.sort_array(F.collect_set(names), asc=False), ",")


def simulation_sets(members: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The event rates to simulate with, for groups that can't be combined without choosing them.

    ``members`` has a row for each analysis that a group reaches: (cycle_id, group_name, analysis_name, peril, region, model, rate_scheme, has_periods).
    A group needs sets if a member has period losses (``has_periods``), or if two members use different rate schemes for one peril
    and region. It then has one row for each peril, region and scheme: ``scheme_id`` is the platform's scheme of that name for peril and
    region, or else the newest for peril and region, or else the newest of that name for the peril; ``tier`` says which. Members that differ in their model only share
    a row, with the ``models`` listed.
    """
    schemes = catalogue.where("entity_type = 'rate_scheme'").select("entity_id", "name", F.col("peril").alias("of_peril"), F.col("region").alias("of_region"))
    place = {"peril": "of_peril", "region": "of_region"}
    tiers = [{"rate_scheme": "name", **place}, place, {"rate_scheme": "name", "peril": "of_peril"}]
    chosen = lookup_best(members, schemes, tiers, {"scheme_id": "entity_id", "scheme": "name"}, "entity_id")
    group = ["cycle_id", "group_name"]
    at = [*group, "peril", "region"]
    by_place = chosen.groupBy(*at).agg(F.count_distinct("scheme_id").alias("schemes"), F.bool_or("has_periods").alias("periods"))
    needy = by_place.groupBy(*group).agg(F.bool_or("periods").alias("has_periods"), F.bool_or(F.col("schemes") > 1).alias("has_conflict")).where("has_periods OR has_conflict")
    sets = chosen.groupBy(*at, "scheme_id", "scheme").agg(F.min("tier").alias("tier"), descending_list(F.col("model")).alias("models"), F.count("*").alias("analyses"))
    return sets.join(needy, group)


def workbook_members(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The members of workbook groups for ``simulation_sets``; peril and region are those of the analysis' model profile.

    Analyses whose profile the platform doesn't know can't be simulated and are left out.
    """
    profiles = catalogue.where("entity_type = 'model_profile'")
    analyses = config.where("sheet = 'analysis'").groupBy("cycle_id", "analysis_name").agg(F.max_by(F.struct("model_profile", "rate_scheme"), "row_num").alias("a"))
    known = lookup_best(analyses.select("cycle_id", "analysis_name", "a.*"), profiles, [{"model_profile": "name"}], {"peril": "peril", "region": "region"}, "entity_id")
    return reached_analyses(config).join(known.where("tier IS NOT NULL"), ["cycle_id", "analysis_name"]).select(
        "cycle_id", "group_name", "analysis_name", "peril", "region", F.col("model_profile").alias("model"), "rate_scheme", F.lit(False).alias("has_periods"))


def result_members(reached: DataFrame, groups: DataFrame, event_losses: DataFrame, period_losses: DataFrame) -> DataFrame:
    """The members of groups of results for ``simulation_sets``, from (group_id, analysis_id) and the groups' names.

    Peril and region are those of the analysis' losses; no scheme is named.
    """
    names = groups.where("entity_type = 'group_member' AND group_id IS NOT NULL").groupBy("group_id").agg(F.min("name").alias("group_name"))
    places = event_losses.select("analysis_id", "peril", "region").distinct()
    periods = period_losses.select("analysis_id").distinct().withColumn("has_periods", F.lit(True))
    none = F.lit(None).cast("string")
    return reached.join(names, "group_id").join(places, "analysis_id").join(periods, "analysis_id", "left").select(
        F.lit(None).cast("long").alias("cycle_id"), "group_name", F.col("analysis_id").cast("string").alias("analysis_name"), "peril", "region",
        none.alias("model"), none.alias("rate_scheme"), F.coalesce("has_periods", F.lit(False)).alias("has_periods"))
