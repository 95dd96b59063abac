"""Tab-separated import files for the modelling vendor.

Files are named ``Modeling_<period>_<vendor>[_<cycle>]_<profile>[_<modifier>]_<kind>``
and written by the executors as a folder of part files, each with a header. Many files with
different columns are written in one pass as lines of text, into a folder ``file=<name>`` each.
Empty text is written as nothing and NULL as nothing, quotes are doubled, and
no blanks are trimmed, so the file reads back cell for cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "emptyValue": "",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def import_file_name(
    period: str, profile: str, kind: str, vendor: str = "Vendor", cycle_type: str | None = None,
    modifier: str | None = None,
) -> str:
    parts = ["Modeling", period, vendor]
    if cycle_type:
        parts.append(cycle_type)
    parts.append(profile)
    if modifier:
        parts.append(modifier)
    parts.append(kind)
    return "_".join(parts)


@dataclass(frozen=True)
class WrittenFile:
    path: str
    rows: int


def write_import_file(df: DataFrame, path: str, mode: str = "errorifexists") -> WrittenFile:
    """Write ``df`` tab-separated with a header and report the rows written.

    The row count is collected by an ``Observation`` during the write, so the
    data is produced once.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return WrittenFile(path, int(obs.get["rows"]))


def file_lines(rows: DataFrame, layouts: Mapping[str, tuple[Column, Sequence[Column]]]) -> DataFrame:
    """(file, is_row, line): the lines that each row has in the files whose condition it meets.

    ``layouts`` maps a file's name to the condition and the columns. ``rows`` is read once. The first row of each partition also
    yields the headers, as every partition writes its own part of each file.
    """
    names = {name: columns for name, (_, columns) in layouts.items()}
    headers = {name: rows.select(*columns).columns for name, columns in names.items()}
    line = lambda name, is_row, text: F.struct(F.lit(name).alias("file"), F.lit(is_row).alias("is_row"), text.alias("line"))
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    cells = [F.when(condition, line(name, True, F.to_csv(F.struct(*columns), options))) for name, (condition, columns) in layouts.items()]
    first = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) == 0
    heads = F.when(first, F.array(*(line(name, False, F.lit("\t".join(header))) for name, header in headers.items())))
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    return placed.select(F.inline(F.array_compact(F.concat(F.coalesce(heads, F.array()), F.array(*cells)))))


def import_file_path(folder: str, name: str) -> str:
    """Where ``write_import_files`` puts the file of that name."""
    return f"{folder}/file={name}"


def write_import_files(lines: DataFrame, headers: Mapping[str, Sequence[str]], folder: str) -> dict[str, WrittenFile]:
    """Write the ``file_lines`` of one or several tables to a new folder, in one job.

    ``headers`` names every file, so that one without rows exists too and has its header.
    """
    empty = lines.sparkSession.createDataFrame([(name, False, "\t".join(header)) for name, header in headers.items()], "file string, is_row boolean, line string")
    counts = Observation("lines")
    counted = lines.observe(counts, *(F.count_if((F.col("file") == name) & F.col("is_row")).alias(name) for name in headers))
    ordered = counted.unionByName(empty.coalesce(1)).sortWithinPartitions("file", "is_row")
    ordered.select("file", "line").write.partitionBy("file").text(folder)
    return {name: WrittenFile(import_file_path(folder, name), int(counts.get[name])) for name in headers}


def read_import_file(
    spark: SparkSession, path: str, schema: T.StructType | None = None,
    mapping: dict[str, str] | None = None,
) -> DataFrame:
    """Read a written import file back.

    With a schema, columns are typed (postal codes stay text). A source-to-
    destination ``mapping`` renames columns; headers it does not list, compared
    case-insensitively, map to their upper-case name.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    if mapping is None:
        return df
    lower = {k.lower(): v for k, v in mapping.items()}
    return df.select(*[F.col(f"`{c}`").alias(lower.get(c.lower(), c.upper())) for c in df.columns])
