"""Publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.operators import publish, store
from exposure_engine.sources.tables import Tables


def publish_period_variables(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, period: str = store.DEFAULT_PERIOD,
    cycle_type: str = store.DEFAULT_CYCLE, results_database: str | None = None, model_version: str | None = None,
) -> DataFrame:
    """Publish the period's name/value rows, replacing that in-force date unless it is in use.

    Writes to ``table_dir`` (a fresh table under the checkpoint folder when not
    given) and returns the rows of the period as written.
    """
    from pyspark.sql import functions as F

    from exposure_engine.session import scratch_path

    t = Tables(spark, base_dir)
    dbs = store.current_databases(t.edm_portfolio, store.store_filter(period, cycle_type))
    rows = publish.period_variables(dbs, period, results_database=results_database, model_version=model_version)
    table_dir = table_dir or f"{scratch_path(spark, 'period-variables')}/variables"
    written = publish.replace_period(spark, rows, table_dir, period)
    return written.filter(F.col("inforce_date") == publish.inforce_date(period))
