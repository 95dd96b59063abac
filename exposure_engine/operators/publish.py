"""Period variables published for downstream pricing.

Per exposure database of the period two rows are published: ``DB_<peril>``
(the database's full name, falling back to its raw name when the catalogue
does not know it) and ``srcedm_<peril>`` (the raw name), the peril being the
last ``_`` part of the name. The period itself, and optionally the results
database and model version, follow. All rows carry the period's month-end
in-force date.

Publishing replaces every row of that in-force date, but refuses when any
existing row of the date has a status other than NULL or FINISHED (a
downstream run is using them). New rows get a NULL status.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VARIABLES_SCHEMA = "inforce_date date, variable_name string, variable_value string, status string"


class PeriodInUse(RuntimeError):
    """Rows of the in-force date are being used and must not be replaced."""


def inforce_date(period: str) -> Column:
    """Month-end date of a ``YYYYMM`` period."""
    return F.last_day(F.to_date(F.lit(period), "yyyyMM"))


def period_variables(
    databases: DataFrame, period: str, catalog: DataFrame | None = None,
    results_database: str | None = None, model_version: str | None = None,
) -> DataFrame:
    """Name/value rows for one period from its databases (``db_name``)."""
    dbs = databases.select("db_name").distinct()
    if catalog is not None:
        dbs = dbs.join(catalog.select("db_name", "full_name"), "db_name", "left")
    else:
        dbs = dbs.withColumn("full_name", F.lit(None).cast("string"))
    peril = F.substring_index(F.col("db_name"), "_", -1)
    per_db = dbs.select(F.inline(F.array(
        F.struct(F.concat(F.lit("DB_"), peril).alias("variable_name"),
                 F.coalesce(F.col("full_name"), F.col("db_name")).alias("variable_value")),
        F.struct(F.concat(F.lit("srcedm_"), peril).alias("variable_name"), F.col("db_name").alias("variable_value")),
    )))
    spark = databases.sparkSession
    fixed = [("current_date_value", period)]
    if results_database:
        fixed.append(("DB_USAP", results_database))
    if model_version:
        fixed.append(("model_version", f"RM v{model_version}"))
    rows = per_db.unionByName(spark.createDataFrame(fixed, "variable_name string, variable_value string"))
    return rows.select(inforce_date(period).alias("inforce_date"), "variable_name", "variable_value",
                       F.lit(None).cast("string").alias("status"))


def replace_period(spark: SparkSession, rows: DataFrame, table_dir: str, period: str) -> DataFrame:
    """Replace the in-force date's rows in a table partitioned by ``inforce_date``.

    Only that date's partition is rewritten (dynamic partition overwrite);
    other dates are untouched. Rows of that date that are in use (a status other than FINISHED)
    raise ``PeriodInUse``. Returns the table as written.
    """
    try:
        current = spark.read.schema(VARIABLES_SCHEMA).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        busy = current.where((F.col("inforce_date") == inforce_date(period)) & (F.col("status") != "FINISHED"))
        if not busy.isEmpty():
            raise PeriodInUse(f"rows of period {period} are in use; not replaced")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("inforce_date").parquet(table_dir)
    return spark.read.schema(VARIABLES_SCHEMA).parquet(table_dir)
