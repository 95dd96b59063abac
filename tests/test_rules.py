"""Declarative rules on hand-built rows: one violation per rule code."""

from exposure_engine.operators import rules as r


def test_each_rule_code(spark):
    # Made-up table rows: each row breaks one rule.
    df = spark.createDataFrame([
        (1, "A-1", "5", "a"), (2, None, "5", "b"), (3, "bad", "5", "c"), (4, "A-4", "99", "d"),
        (5, "A-5", "abc", "e"), (6, "A-6", "5", "dup"), (7, "A-7", "5", "dup"), (8, "A-8", None, None),
        (9, "A-9", None, None),
    ], "id long, code string, level string, k string")
    spec = r.TableSpec("t", "id", required=("id", "code"), not_null=("code",), patterns={"code": "A-[0-9]"},
                       ranges={"level": (0, 10)}, unique=(("k",),))
    got = sorted((int(v.row_id), v.code) for v in r.table_violations(df, spec).collect())
    assert got == [(2, "NULL-001"), (3, "FMT-001"), (4, "RANGE-001"), (5, "RANGE-001"),
                   (6, "BUS-005"), (7, "BUS-005"), (8, "BUS-005"), (9, "BUS-005")]


def test_structure_stops_row_rules(spark):
    df = spark.createDataFrame([(1, None)], "id long, other string")
    spec = r.TableSpec("t", "id", required=("id", "code"), not_null=("other",))
    got = [(v.column, v.code) for v in r.table_violations(df, spec).collect()]
    assert got == [("code", "STRUCT-002")]


def test_composite_key_ignores_null_parts_and_references(spark):
    child = spark.createDataFrame([(1, "d", 10), (2, "d", 10), (3, "d", None), (4, "d", None), (5, "e", 99)],
                                  "id long, db string, ref long")
    spec = r.TableSpec("c", "id", unique=(("db", "ref"),))
    assert sorted(int(v.row_id) for v in r.unique_violations(child, spec).collect()) == [1, 2]
    parent = spark.createDataFrame([("d", 10)], "db string, pid long")
    refs = r.reference_violations(child, "c", "id", ["db", "ref"], parent, ["db", "pid"]).collect()
    assert [(int(v.row_id), v.value) for v in refs] == [(5, "e|99")]


def test_defined_before_use(spark):
    # Made-up group definitions; G3 uses G4 before G4 is defined, G4 uses itself.
    groups = spark.createDataFrame([
        (1, "G1", ["P1", "A1"]), (2, "G2", ["G1", "P2"]), (3, "G3", ["G4"]), (4, "G4", ["G4", None]),
    ], "row_id long, group_name string, items array<string>")
    names = spark.createDataFrame([("P1",), ("P2",), ("A1",)], "name string")
    got = sorted((int(v.row_id), v.value) for v in r.defined_before_use(groups, names).collect())
    assert got == [(3, "G4"), (4, "G4")]


def test_report_lists_clean_tables(spark):
    a = spark.createDataFrame([(1,)], "id long")
    b = spark.createDataFrame([(1,), (2,)], "id long")
    v = spark.createDataFrame([("a", "1", "id", "NULL-001", "ERROR", None)],
                              "table string, row_id string, column string, code string, severity string, value string")
    got = {x.table: (x.status, x.errors, x.rows) for x in r.validation_report(v, {"a": a, "b": b}).collect()}
    assert got == {"a": ("FAILED", 1, 1), "b": ("PASSED", 0, 2)}
