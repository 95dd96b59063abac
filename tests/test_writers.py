"""Writers: validation reports, sub-portfolio snapshot, quarantine split."""

import json
import os

import pytest
from pyspark.sql import functions as F

from exposure_engine.plans import results, segmentation


def test_validation_reports(spark, small_dir, scratch):
    paths = results.write_validation_reports(spark, small_dir, scratch)
    card = spark.read.option("header", "true").csv(paths["scorecard"])
    assert "pass_rate_percent" in card.columns
    assert card.select("pass_rate_percent").distinct().count() == 1
    rejected = spark.read.option("header", "true").csv(paths["rejected"])
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    failures = [json.loads(line) for p in os.listdir(paths["failures"]) if p.endswith(".json")
                for line in open(os.path.join(paths["failures"], p))]
    assert failures
    for pair in failures:
        for cell in pair["cells"]:
            assert len(cell["samples"]) <= 10


def test_sub_portfolio_snapshot_and_refusal(spark, small_dir, scratch):
    out = os.path.join(scratch, "snapshot")
    paths = segmentation.apply_sub_portfolios(spark, small_dir, out)
    created = segmentation.create_sub_portfolios(spark, small_dir)
    before = spark.read.parquet(os.path.join(small_dir, "edm_portacct.parquet")).count()
    after = spark.read.parquet(paths["edm_portacct"])
    assert after.count() == before + created.count()
    assert after.groupBy("db_name", "PORTACCTID").count().filter("count > 1").count() == 0
    seeds = {r.db_name: r.portacct_seed for r in spark.read.parquet(paths["seeds"]).collect()}
    for r in created.groupBy("db_name").agg(F.max("PORTACCTID").alias("m")).collect():
        assert seeds[r.db_name] == r.m
    # segmenting the new snapshot again must refuse: the names exist now
    for name in ("edm_location", "edm_account", "edm_policy"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    with pytest.raises(segmentation.SubPortfoliosExist):
        segmentation.apply_sub_portfolios(spark, out, os.path.join(scratch, "again"))
