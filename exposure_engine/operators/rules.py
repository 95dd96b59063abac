"""Declarative data-quality rules over any DataFrame.

Every rule returns violation rows ``(table, row_id, column, code, severity,
value)``; reports union them and count per table. Row rules are column
expressions evaluated in one pass (an array of optional violations, then
``inline``); uniqueness is a grouped count; references are anti joins.

Codes: STRUCT-002 missing column, NULL-001 missing value, FMT-001 pattern,
RANGE-001 out of range or not numeric, BUS-005 duplicate key, REF-001 unknown
reference, GROUP-001 item not defined on an earlier row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR, WARNING = "ERROR", "WARNING"
VIOLATION_COLUMNS = ["table", "row_id", "column", "code", "severity", "value"]


@dataclass(frozen=True)
class TableSpec:
    """Rules of one table. ``row_id`` names the column that identifies a row in reports."""

    name: str
    row_id: str
    required: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    patterns: dict[str, str] = field(default_factory=dict)
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()


def violation(table: str, row_id: Column, column: str, code: str, value: Column, severity: str = ERROR) -> Column:
    return F.struct(
        F.lit(table).alias("table"), row_id.cast("string").alias("row_id"), F.lit(column).alias("column"),
        F.lit(code).alias("code"), F.lit(severity).alias("severity"), value.cast("string").alias("value"),
    )


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    present = {c.lower() for c in df.columns}
    return [c for c in spec.required if c.lower() not in present]


def structure_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """STRUCT-002 per required column the table lacks (one row each, no row id)."""
    spark = df.sparkSession
    rows = [(spec.name, None, c, "STRUCT-002", ERROR, None) for c in missing_columns(df, spec)]
    return spark.createDataFrame(rows, "table string, row_id string, column string, code string, severity string, "
                                       "value string")


def row_checks(spec: TableSpec) -> list[Column]:
    """Not-null, start-anchored pattern and inclusive range rules: a violation or NULL each.

    Patterns match from the start of the text only; a range value that is not
    a number breaks the range rule; NULL passes pattern and range rules.
    """
    rid = F.col(spec.row_id)
    checks: list[Column] = []
    for c in spec.not_null:
        checks.append(F.when(F.col(c).isNull(), violation(spec.name, rid, c, "NULL-001", F.lit(None))))
    for c, pattern in spec.patterns.items():
        anchored = f"^(?:{pattern})"
        bad = F.col(c).isNotNull() & ~F.col(c).cast("string").rlike(anchored)
        checks.append(F.when(bad, violation(spec.name, rid, c, "FMT-001", F.col(c))))
    for c, (lo, hi) in spec.ranges.items():
        num = F.col(c).cast("string").try_cast("double")
        out = F.lit(False)
        if lo is not None:
            out = out | (num < lo)
        if hi is not None:
            out = out | (num > hi)
        bad = F.col(c).isNotNull() & (num.isNull() | out)
        checks.append(F.when(bad, violation(spec.name, rid, c, "RANGE-001", F.col(c))))
    return checks


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of the table's row rules, in one pass."""
    checks = row_checks(spec)
    if not checks:
        return df.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in VIOLATION_COLUMNS))
    return df.select(F.inline(F.array_compact(F.array(*checks))))


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """BUS-005 for every row whose key occurs more than once.

    A single-column key counts repeated NULLs as duplicates; a composite key
    ignores rows with a NULL part.
    """
    frames = []
    for key in spec.unique:
        rows = df if len(key) == 1 else df.filter(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False))
        dups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
            *[F.col(k).alias(f"_dup_{i}") for i, k in enumerate(key)])
        # NULL-safe equality: a repeated NULL in a single-column key is a duplicate too
        cond = [F.col(k).eqNullSafe(F.col(f"_dup_{i}")) for i, k in enumerate(key)]
        joined = rows.join(dups, cond, "left_semi")
        value = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
        frames.append(joined.select(F.inline(F.array(
            violation(spec.name, F.col(spec.row_id), "+".join(key), "BUS-005", value)))))
    return _union(frames, df)


def reference_violations(
    child: DataFrame, table: str, row_id: str, cols: list[str], parent: DataFrame, parent_cols: list[str],
) -> DataFrame:
    """REF-001 for child rows whose non-NULL reference has no parent row."""
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    present = child
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    orphans = present.join(keys, cols, "left_anti")
    value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return orphans.select(F.inline(F.array(violation(table, F.col(row_id), "+".join(cols), "REF-001", value))))


def defined_before_use(groups: DataFrame, names: DataFrame, table: str = "groups") -> DataFrame:
    """GROUP-001 for group items that are neither a known name nor a group defined on an earlier row.

    ``groups``: (row_id, group_name, items array); ``names``: (name) of
    portfolios and analyses. Requiring earlier rows also rules out cycles.
    """
    items = groups.select("row_id", F.posexplode("items").alias("pos", "item")).filter(F.col("item").isNotNull())
    defs = groups.select(F.col("group_name").alias("item"), F.col("row_id").alias("def_row"))
    known = items.join(names.select(F.col("name").alias("item")).distinct(), "item", "left_anti")
    undefined = known.join(defs, (known["item"] == defs["item"]) & (defs["def_row"] < known["row_id"]), "left_anti")
    return undefined.select(F.inline(F.array(
        violation(table, F.col("row_id"), "items", "GROUP-001", F.col("item")))))


def _union(frames: list[DataFrame], like: DataFrame) -> DataFrame:
    if not frames:
        return like.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in VIOLATION_COLUMNS))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Structure first: a table missing a required column gets no row rules."""
    structure = structure_violations(df, spec)
    if missing_columns(df, spec):
        return structure
    return _union([structure, row_violations(df, spec), unique_violations(df, spec)], df)


def validation_report(violations: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: status, error and warning counts, rows and columns.

    Row and column counts come from one aggregate per table; the report has a
    row for every table, also a clean one.
    """
    spark = violations.sparkSession
    counts = violations.groupBy("table").agg(
        F.count_if(F.col("severity") == ERROR).alias("errors"),
        F.count_if(F.col("severity") == WARNING).alias("warnings"),
    )
    sizes = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"))
        sizes = part if sizes is None else sizes.unionByName(part)
    if sizes is None:
        sizes = spark.createDataFrame([], "table string, rows bigint, columns int")
    report = sizes.join(counts, "table", "left")
    errors = F.coalesce(F.col("errors"), F.lit(0))
    return report.select(
        "table",
        F.when(errors > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("status"),
        errors.alias("errors"), F.coalesce(F.col("warnings"), F.lit(0)).alias("warnings"), "rows", "columns",
    )
