"""Exceedance curves against a brute-force walk down the sorted losses."""

import math
import os

import pandas as pd

from exposure_engine.operators import loss_curves as lc
from exposure_engine.sources.tables import read_table


def _brute_force(events: pd.DataFrame, return_periods=lc.RETURN_PERIODS):
    out = {}
    for key, g in events.groupby(["analysis_id", "perspective"]):
        g = g[(g.positionValue > 0) & (g.rate > 0)].sort_values(["positionValue", "eventId"], ascending=[False, True])
        cum = g.rate.cumsum().tolist()
        losses = g.positionValue.tolist()
        values = []
        for t in return_periods:
            target = -math.log1p(-1.0 / t)
            hit = next((loss for loss, c in zip(losses, cum) if c >= target), 0.0)
            values.append(hit)
        out[key] = values
    return out


def test_curves_match_brute_force_on_odd_tables(spark, odd_dir):
    spark_events = lc.latest_events(read_table(spark, odd_dir, "event_losses"))
    got = {(r.analysis_id, r.perspective): r.positionValues for r in lc.occurrence_curves(spark_events).collect()}
    raw = pd.read_parquet(os.path.join(odd_dir, "event_losses.parquet"))
    latest = raw.sort_values("seq").groupby(["analysis_id", "perspective", "eventId"], as_index=False).last()
    expected = _brute_force(latest)
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


def test_hand_built_curve_with_ties(spark):
    rows = [(1, "GR", 1, e, l, r) for e, l, r in [
        (10, 500.0, 0.3), (11, 500.0, 0.3), (12, 100.0, 0.5), (13, 0.0, 0.9), (14, 50.0, 0.0),
    ]]
    df = spark.createDataFrame(rows, "analysis_id long, perspective string, seq long, eventId long, "
                                     "positionValue double, rate double")
    curve = lc.occurrence_curves(df, return_periods=(2.0, 5.0)).first()
    # rate needed: 2 -> 0.693 (reached at event 12), 5 -> 0.223 (reached at event 10)
    assert curve.positionValues == [100.0, 500.0]


def test_rates_too_low_for_any_return_period_give_zeros(spark):
    df = spark.createDataFrame([(1, "GR", 1, 10, 500.0, 1e-9), (2, "GR", 2, 10, None, 0.5)],
                               "analysis_id long, perspective string, seq long, eventId long, positionValue double, rate double")
    curves = lc.occurrence_curves(df, return_periods=(2.0, 5.0)).collect()
    assert {r.analysis_id: r.positionValues for r in curves} == {1: [0.0, 0.0], 2: [0.0, 0.0]}


def test_curves_missing_extra_and_differing(spark):
    curve = lambda i, values, grid=(2.0, 5.0): (i, "GR", "OEP", list(grid), list(values))
    curves = spark.createDataFrame(
        [curve(1, (1.0, 2.0)), curve(11, (1.0, 2.0)), curve(2, (1000.0, 2000.0)), curve(12, (1000.0, 3000.0)), curve(3, (1.0, 1.0)),
         curve(14, (1.0, 1.0)), curve(5, (1.0, 2.0)), curve(15, (1.0, 2.0), (2.0, 9.0))],
        "analysis_id long, perspective string, epType string, returnPeriods array<double>, positionValues array<double>")
    pairs = spark.createDataFrame([(i, i + 10) for i in range(1, 6)], "baseline_id long, candidate_id long")
    found = {r.baseline_id: (r.status, r.differing_points, r.first_points) for r in lc.compare_curves(curves, pairs).collect()}
    assert found == {1: ("match", 0, ""), 2: ("differs", 1, "5.0: 2000.0 -> 3000.0"), 3: ("missing", 0, None), 4: ("extra", 0, None),
                     5: ("grid_mismatch", 0, None)}
