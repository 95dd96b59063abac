"""Read the input tables of one cycle from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema.

    Filters and projections applied later reach the Parquet scan (pushed
    filters, pruned columns), so callers select only what they use.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).edm_policy`` is the scan of that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
