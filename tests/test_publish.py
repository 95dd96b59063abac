"""Period variables: rows per database and the guarded replace of one in-force date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from exposure_engine.operators import publish


def test_rows_and_replace(spark, scratch):
    dbs = spark.createDataFrame([("EDM_202512_Quarterly_USEQ",), ("EDM_202512_Quarterly_USFL_Other",)], "db_name string")
    rows = publish.period_variables(dbs, "202512", model_version="23")
    got = {r.variable_name: (r.variable_value, r.inforce_date) for r in rows.collect()}
    end = dt.date(2025, 12, 31)
    assert got == {
        "DB_USEQ": ("EDM_202512_Quarterly_USEQ", end), "srcedm_USEQ": ("EDM_202512_Quarterly_USEQ", end),
        "DB_Other": ("EDM_202512_Quarterly_USFL_Other", end),
        "srcedm_Other": ("EDM_202512_Quarterly_USFL_Other", end),
        "current_date_value": ("202512", end), "model_version": ("RM v23", end),
    }
    table = os.path.join(scratch, "vars")
    older = publish.period_variables(dbs, "202509")
    publish.replace_period(spark, older, table, "202509")
    publish.replace_period(spark, rows, table, "202512")
    publish.replace_period(spark, rows, table, "202512")  # a rerun replaces, it does not add
    back = spark.read.parquet(table)
    assert back.filter(F.col("inforce_date") == dt.date(2025, 12, 31)).count() == 6
    assert back.filter(F.col("inforce_date") == dt.date(2025, 9, 30)).count() == 5


def test_refuses_when_period_in_use(spark, scratch):
    dbs = spark.createDataFrame([("EDM_202512_Quarterly_USEQ",)], "db_name string")
    table = os.path.join(scratch, "vars")
    used = publish.period_variables(dbs, "202512").withColumn("status", F.lit("RUNNING"))
    publish.replace_period(spark, used, table, "202512")
    with pytest.raises(publish.PeriodInUse):
        publish.replace_period(spark, publish.period_variables(dbs, "202512"), table, "202512")
