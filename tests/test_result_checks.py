"""Comparisons of nested values, settings and positions, and accumulations, on small made-up rows."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_engine.functions.tolerance import Tolerance, values_match
from exposure_engine.operators import accumulations, result_checks

PAIRS = "baseline_id long, candidate_id long"


def test_nested_values_match_by_type(spark):
    kind = "struct<list: array<double>, terms: map<string, struct<share: double, note: string>>, name: string>"
    base = ([1000.0, 0.5], {"a": (0.5, "x"), "b": (None, None)}, "n")
    others = {
        "same": base, "near": ([1000.004, 0.50001], {"b": (None, None), "a": (0.5, "x")}, "n"), "order": ([0.5, 1000.0], base[1], "n"), "longer": ([1000.0, 0.5, 1.0], base[1], "n"),
        "key": (base[0], {"a": (0.5, "x"), "c": (None, None)}, "n"), "value": (base[0], {"a": (0.6, "x"), "b": (None, None)}, "n"), "note": (base[0], {"a": (0.5, "y"), "b": (None, None)}, "n"),
        "null list": (None, base[1], "n"), "null": None,
    }
    rows = spark.createDataFrame([(name, base, other) for name, other in others.items()] + [("both null", None, None)], f"name string, a {kind}, b {kind}")
    found = {r.name: r.same for r in rows.select("name", values_match(F.col("a"), F.col("b"), rows.schema["a"].dataType, Tolerance(1e-3, 2, 0.01)).alias("same")).collect()}
    assert {name for name, same in found.items() if same} == {"same", "near", "both null"} and None not in found.values()


def test_settings_of_workbook_pairs(spark):
    columns = ("cycle_id long, sheet string, row_num int, analysis_name string, database string, model_profile string, output_profile string, rate_scheme string, treaty_1 string, treaty_2 string, treaty_3 string, "
               "treaty_4 string, treaty_5 string, treaty_name string, treaty_type string, attachment_basis string, attachment_level string, occurrence_limit decimal(18,2), pct_covered int, inception_date date, "
               "expiration_date date, baseline_name string, baseline_database string, candidate_name string, candidate_database string")
    names = [c.split()[0] for c in columns.split(", ")]
    row = lambda sheet, n, **x: tuple({"cycle_id": 1, "sheet": sheet, "row_num": n, **x}.get(c) for c in names)
    analysis = lambda n, name, **x: row("analysis", n, **{"analysis_name": name, "database": "D", "model_profile": "M", "output_profile": "O", "rate_scheme": "S", **x})
    pair = lambda n, a, b: row("pair", n, baseline_name=f" {a}", baseline_database="D", candidate_name=b, candidate_database="D ")
    config = spark.createDataFrame([
        analysis(1, "a", treaty_1="T", treaty_3="U"), analysis(2, "b", treaty_2="U", treaty_5="T"), analysis(3, "c", treaty_1="T", rate_scheme=None, model_profile="N"),
        row("treaty", 1, treaty_name="T", pct_covered=50), row("treaty", 2, treaty_name="U", pct_covered=60, inception_date=dt.date(2025, 1, 1)),
        pair(1, "a", "b"), pair(2, "a", "c"), pair(3, "a", "gone"), pair(4, "gone", "lost"),
    ], columns)
    catalogue = spark.createDataFrame([(1, "model_profile", "M", "EQ", "NA"), (2, "model_profile", "N", "EQ", "CB")], "entity_id long, entity_type string, name string, peril string, region string")
    found = result_checks.compare_settings(config, catalogue).collect()
    assert {(r.row_num, r.field) for r in found} == {(2, "model"), (2, "rate_schemes"), (2, "treaties"), (3, None)}
    shown = {r.field: (r.baseline_value, r.candidate_value) for r in found}
    assert shown["rate_schemes"] == ('["S"]', "[]") and shown["model"][1] == '{"name":"N","peril":"EQ","region":"CB"}'


def test_rows_are_compared_by_place_if_there_are_as_many(spark):
    columns = "analysis_id long, perspective string, seq long, loss double, peril string"
    rows = [(1, "GR", i * 3, float(i * 1000), "EQ") for i in range(300)] + [(2, "GR", 5000 + i, float(i * 1000 + (900 if i == 250 else 0)), "WS" if i == 7 else "EQ") for i in range(300)]
    rows += [(1, "GU", i, 5000.0, "EQ") for i in range(4)] + [(2, "GU", i, 9000.0, "EQ") for i in range(5)] + [(1, "RL", 1, 1.0, "EQ")]
    table = spark.createDataFrame(rows, columns).repartition(5)
    placed = result_checks.with_position(table, "seq", 50).where("analysis_id = 1 AND perspective = 'GR'").collect()
    assert {(r.seq, r.position) for r in placed} == {(i * 3, i + 1) for i in range(300)}
    found = {tuple(r)[2:] for r in result_checks.compare_by_position(table, spark.createDataFrame([(1, 2)], PAIRS), ("loss",), ("peril",)).collect()}
    assert found == {("GR", 8, "changed", "peril", "EQ", "WS"), ("GR", 251, "changed", "loss", "250000.0", "250900.0"), ("GU", None, "error", "rows", "4", "5"), ("RL", None, "error", "rows", "1", "0")}


def test_one_verdict_for_each_pair(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], PAIRS)
    losses = spark.createDataFrame([(1,), (2,)], "analysis_id long")
    diffs = spark.createDataFrame([(1, 2, "x"), (1, 2, "y")], f"{PAIRS}, field string")
    found = {(r.baseline_id, r.candidate_id): (r.a, r.b, r.passed) for r in result_checks.verdicts(pairs, {"a": losses, "b": losses}, {"a": diffs, "b": diffs.limit(0)}).collect()}
    assert found == {(1, 2): ("FAIL (2)", "PASS", False), (1, 3): ("ERROR", "ERROR", False), (4, 5): ("N/A", "N/A", True)}


@pytest.mark.parametrize("pairs_at_once", [1, 10_000])
def test_accumulations_equal_a_comparison_of_all(spark, pairs_at_once):
    pick = np.random.default_rng(2)
    centres = [(40.7, -74.0), (89.99, 10.0), (-17.0, 179.98), (-90.0, 0.0), (0.02, 0.0)]
    places = [(a + pick.normal() * 0.06, b + pick.normal() * 0.06) for a, b in centres for _ in range(60)]
    places = [(max(-90.0, min(90.0, a)), (b + 180) % 360 - 180) for a, b in places] + [(40.7, -74.0)] * 40
    odd = [(None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (10.0, 181.0), (0.0, 0.0)]
    row = lambda i, a, b: (f"L{i}", "Coordinate", a, b, decimal.Decimal(i), None, decimal.Decimal("0.50"), decimal.Decimal(0))
    rows = [row(i, *p) for i, p in enumerate(places + odd)] + [row(0, *places[0])]
    table = spark.createDataFrame(rows, "LocationID string, GeocodingLevel string, Latitude double, Longitude double, CovAValue decimal(18,2), CovBValue decimal(18,2), CovCValue decimal(18,2), CovDValue decimal(18,2)")
    found = {r.LocationID: (r.own_value, r.neighbours, r.accumulated_value) for r in accumulations.accumulations(table, 10.0, pairs_at_once).collect()}
    a, b = np.radians(np.array(places)).T
    half = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a[:, None]) * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(np.clip(half, 0, 1))) <= 10
    values = np.arange(len(places)) + 0.5
    assert found == {f"L{i}": (decimal.Decimal(str(values[i])), near[i].sum() - 1, decimal.Decimal(str(values[near[i]].sum()))) for i in range(len(places))}
