"""Writers for reports and checkpoint tables.

Each writer takes an output folder, writes with Spark (executors write the
parts; nothing passes through the driver) and returns the paths it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.operators.loss_diff import PAIR

MAX_SAMPLES = 10


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Overwrite a Parquet table (a checkpoint's totals, a verdict report)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_pairs(pairs: DataFrame, out_dir: str) -> dict[str, str]:
    """Accepted pairs and rejected pairs with their reason, side by side as CSV."""
    paths = {"accepted": f"{out_dir}/accepted_pairs", "rejected": f"{out_dir}/rejected_pairs"}
    pairs.filter("accepted").drop("reason").write.mode("overwrite").option("header", "true").csv(paths["accepted"])
    pairs.filter(~F.col("accepted")).write.mode("overwrite").option("header", "true").csv(paths["rejected"])
    return paths


def write_scorecard(scorecard: DataFrame, out_dir: str) -> str:
    """Scorecard CSV with the overall pass rate on every row (a window over the whole card).

    The card holds one row per pair; the rate is computed by a global
    aggregate joined back, not on the driver.
    """
    rate = scorecard.agg(
        F.round(F.lit(100.0) * F.count_if("passed") / F.greatest(F.count(F.lit(1)), F.lit(1)), 2)
        .alias("pass_rate_percent")
    )
    path = f"{out_dir}/scorecard"
    scorecard.join(F.broadcast(rate), how="cross").write.mode("overwrite").option("header", "true").csv(path)
    return path


def write_failures(diffs: DataFrame, outcomes: DataFrame, out_dir: str, endpoint: str = "ELT",
                   max_samples: int = MAX_SAMPLES) -> str:
    """Nested JSON per failed pair: per perspective and endpoint the counts and up to ``max_samples`` differences.

    Samples are capped with ``row_number() <= n`` before ``collect_list``, so
    no group gathers more than ``n`` rows however many differences a pair has.
    """
    w = Window.partitionBy(*PAIR, "perspective").orderBy("eventId", "kind", "field")
    samples = (
        diffs.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= max_samples)
        .groupBy(*PAIR, "perspective")
        .agg(F.sort_array(F.collect_list(F.struct(
            "eventId", "kind", "field", "baseline_value", "candidate_value")), True).alias("samples"))
    )
    failed = outcomes.filter(F.col("outcome").isin("FAIL", "ERROR")).join(samples, [*PAIR, "perspective"], "left")
    nested = failed.groupBy(*PAIR).agg(F.collect_list(F.struct(
        "perspective", F.lit(endpoint).alias("endpoint"), "outcome", "changed", "missing", "extra",
        F.coalesce("samples", F.array()).alias("samples"),
    )).alias("cells"))
    path = f"{out_dir}/failures"
    nested.write.mode("overwrite").json(path)
    return path
