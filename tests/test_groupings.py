"""Groups, exports, simulation sets and JSON details of small hand-made workbooks."""

import re

import pytest
from pyspark.sql import functions as F

from exposure_engine.functions.json_text import json_document, json_field
from exposure_engine.operators import groupings
from exposure_engine.operators.lookups import lookup_best

CONFIG = "cycle_id long, sheet string, row_num int, export_name string, analysis_name string, database string, model_profile string, rate_scheme string, group_name string, items array<string>"
CATALOGUE = "entity_id long, entity_type string, database string, name string, peril string, region string"


def table(spark, schema, rows):
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def joins_by_keys_alone(df):
    """For each join with the catalogue's names, whether it has no condition besides its keys. Such a condition would be tried on every pair of rows with one key."""
    joins = [line.strip() for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line and "_item#" in line]
    return [bool(re.search(r"LeftOuter(, Build\w+(, false)?)?$", line)) for line in joins]


@pytest.fixture(scope="module")
def catalogue(spark):
    entry = lambda i, kind, name, database=None, peril=None, region=None: {"entity_id": i, "entity_type": kind, "name": name, "database": database, "peril": peril, "region": region}
    return table(spark, CATALOGUE, [
        entry(1, "analysis", "quake", "D"), entry(2, "analysis", "wind", "D"), entry(3, "analysis", "twice", "D"), entry(4, "analysis", "twice", "D"),
        entry(5, "analysis", "elsewhere", "E"), entry(6, "group", "old"), entry(7, "analysis", "fire", "D"),
        entry(10, "model_profile", "EQ a", peril="EQ", region="NA"), entry(11, "model_profile", "EQ b", peril="EQ", region="NA"), entry(12, "model_profile", "WS", peril="WS", region="NA"),
        entry(20, "rate_scheme", "long", peril="EQ", region="NA"), entry(21, "rate_scheme", "short", peril="EQ", region="NA"), entry(22, "rate_scheme", "long", peril="WS", region="CB"),
    ])


@pytest.fixture(scope="module")
def config(spark):
    analysis = lambda n, name, **x: {"cycle_id": 1, "sheet": "analysis", "row_num": n, "analysis_name": name, "database": "D", **x}
    group = lambda n, name, *items: {"cycle_id": 1, "sheet": "group", "row_num": n, "group_name": name, "items": list(items) if items else None}
    return table(spark, CONFIG, [
        {"cycle_id": 1, "sheet": "metadata", "row_num": 1, "export_name": "R"},
        analysis(1, "gone"), analysis(2, "quake", model_profile="EQ a", rate_scheme="long"), analysis(3, "wind", model_profile="WS", rate_scheme="long"), analysis(4, "twice"),
        analysis(5, "elsewhere"), analysis(6, "fire", model_profile="EQ b", rate_scheme="short"),
        group(1, "low", "gone", "elsewhere"), group(2, "middle", "low"), group(3, "high", "middle", "low"),
        group(4, "mixed", "high", "wind", "gone", "quake", "wind", None), group(5, "torn", "twice", "quake"), group(6, "above", "torn", "mixed", "old"),
        group(7, "ring", "round"), group(8, "round", "ring", "round"), group(9, "empty"), group(10, "old", "nothing"), group(11, "shorter", "fire"), group(12, "all", "shorter", "mixed"),
    ])


def test_members_are_resolved_through_three_levels(config, catalogue):
    found = {r.group_name: (r.batch_type, r.included, r.skipped, r.ambiguous, r.outcome) for r in groupings.resolve_members(config, catalogue).collect()}
    plain, rollup = "Grouping", "Grouping Rollup"
    assert found == {
        "low": (plain, [], ["gone", "elsewhere"], [], "skip"), "middle": (rollup, [], ["low"], [], "skip"), "high": (rollup, [], ["middle", "low"], [], "skip"),
        "mixed": (rollup, ["wind", "quake"], ["high", "gone"], [], "build"), "torn": (plain, ["quake"], [], ["twice"], "fail"),
        "above": (rollup, ["mixed", "old"], ["torn"], [], "build"), "ring": (rollup, [], ["round"], [], "skip"), "round": (rollup, [], ["ring", "round"], [], "skip"),
        "empty": (plain, [], [], [], "skip"), "old": (plain, [], ["nothing"], [], "skip"), "shorter": (plain, ["fire"], [], [], "build"), "all": (rollup, ["shorter", "mixed"], [], [], "build"),
    }


def test_a_name_in_many_databases_is_compared_within_each_only(spark):
    entries = [{"entity_id": n, "entity_type": "analysis", "name": "wind", "database": f"D{n // 2 if n < 4 else n}"} for n in range(50)]
    entries += [{"entity_id": 50, "entity_type": "group", "name": "wind"}, {"entity_id": 51, "entity_type": "analysis", "name": "wind", "database": ""}, {"entity_id": 52, "entity_type": "analysis", "name": "wind"}]
    rows = spark.createDataFrame([(False, f"D{n}", "wind") for n in range(60)] + [(False, None, "wind"), (False, "", "wind"), (True, None, "wind"), (True, None, "fire")], "is_group boolean, database string, item string")
    found = groupings.matched(rows, table(spark, CATALOGUE, entries))
    counts = {f"D{n}": 2 if n < 2 else 1 if 4 <= n < 50 else 0 for n in range(60)}
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(False, d, "wind", n) for d, n in counts.items()] + [(False, None, "wind", 0), (False, "", "wind", 1), (True, None, "wind", 1), (True, None, "fire", 0)], key=str)
    assert joins_by_keys_alone(found) == [True]


def test_exports_are_ordered_and_the_first_that_exists_is_the_seed(config, catalogue):
    rows = sorted(groupings.export_manifest(config, catalogue).collect(), key=lambda r: (r.position or 99, r.is_group, r.row_num))
    placed = [r for r in rows if r.position]
    assert [(r.position, r.name) for r in placed] == list(enumerate(["quake", "wind", "fire", "mixed", "above", "old", "shorter", "all"], 1))
    assert [r.name for r in rows if r.is_seed] == ["quake"]
    assert {(r.name, r.database) for r in placed if not r.is_group} == {("quake", "D"), ("wind", "D"), ("fire", "D")} and {r.export_name for r in rows} == {"R"}
    left = {r.name: r.state for r in rows if not r.position}
    assert left == {"gone": "skipped", "twice": "ambiguous", "elsewhere": "skipped", "low": "skipped", "middle": "skipped", "high": "skipped", "torn": "ambiguous", "ring": "skipped", "round": "skipped", "empty": "skipped"}


def test_exports_of_workbooks_that_share_names_find_their_own_databases(spark):
    cycles = range(1, 41)
    rows = [{"cycle_id": c, "sheet": "analysis", "row_num": 1, "analysis_name": "wind", "database": f"D{c}"} for c in cycles]
    rows += [{"cycle_id": c, "sheet": "group", "row_num": 1, "group_name": f"all {c}", "items": ["wind"]} for c in cycles]
    entries = [{"entity_id": c, "entity_type": "analysis", "name": "wind", "database": f"D{c}"} for c in cycles if c % 2]
    found = groupings.export_manifest(table(spark, CONFIG, rows), table(spark, CATALOGUE, entries))
    expected = {(c, name, position if c % 2 else None, "included" if c % 2 else "skipped") for c in cycles for position, name in ((1, "wind"), (2, f"all {c}"))}
    assert {(r.cycle_id, r.name, r.position, r.state) for r in found.collect()} == expected and found.count() == 80
    assert joins_by_keys_alone(found) == [True]


def test_conflicting_rate_schemes_in_different_subgroups(spark, config, catalogue):
    members = groupings.workbook_members(config, catalogue)
    found = {(r.group_name, r.peril, r.region, r.scheme_id, r.tier, r.models, r.analyses) for r in groupings.simulation_sets(members, catalogue).collect()}
    # Only "all" reaches both earthquake analyses: "quake" in one subgroup, "fire" in the other.
    assert found == {("all", "EQ", "NA", 20, 1, "EQ a", 1), ("all", "EQ", "NA", 21, 1, "EQ b", 1), ("all", "WS", "NA", 22, 3, "WS", 1)}
    both = members.withColumns({"rate_scheme": F.lit(None).cast("string"), "has_periods": F.col("group_name") == "all"})
    merged = {(r.group_name, r.peril, r.scheme_id, r.tier, r.models, r.has_conflict) for r in groupings.simulation_sets(both, catalogue).collect()}
    assert merged == {("all", "EQ", 21, 2, "EQ b,EQ a", False), ("all", "WS", None, None, "WS", False)}


def test_the_best_match_comes_from_the_first_tier_that_has_one(spark):
    rows = spark.createDataFrame([(1, "x", "p"), (2, "y", "p"), (3, "y", "q"), (4, None, "p"), (5, "x", None)], "id int, name string, place string")
    reference = spark.createDataFrame([("x", "p", 1, "old"), ("x", "p", 2, "new"), ("z", "p", 9, "other")], "n string, p string, day int, value string")
    found = lookup_best(rows, reference, [{"name": "n", "place": "p"}, {"place": "p"}, {"name": "n"}], {"value": "value", "day": "day"}, "day").collect()
    assert {tuple(r)[0]: tuple(r)[3:] for r in found} == {1: ("new", 2, 1), 2: ("other", 9, 2), 3: (None, None, None), 4: ("other", 9, 2), 5: ("new", 2, 3)}


def test_json_fields_as_short_text(spark):
    # Made-up outputs, some of them broken on purpose.
    texts = {'{"a": [1, [2], {}]}': "3", '{"a": []}': "0", '{"a": 1e3}': "1000", '{"a": 12345678901}': "12345678901", '{"a": 2.5}': "2.5", '{"a": "%s"}' % ("é" * 31): "é" * 30 + "...",
             '{"a": "%s"}' % ("x" * 30): "x" * 30, '{"a": true}': "true", '{"a": null}': None, '{"b": 1}': None, '{"a": 1': None, '{"a": 1} x': None, '{"a": 1}, {"a": 2}': None, "[1]": None, "7": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    found = {r.t: r.a for r in rows.select("t", json_field(json_document(F.col("t")), "a").alias("a")).collect()}
    assert found == {**texts, None: None}
    with pytest.raises(ValueError):
        json_field(F.col("t"), "a'b")
