"""Each geocode level's share of a portfolio's risks against its bounds, on made-up summaries."""

from exposure_engine.operators.store import distribution_check

COUNTS = "db_name string, PORTNAME string, GeocodeDescription string, RiskCount long"
LEVELS = (("Coordinate", 60.0, 25.0), ("Postcode", 10.0, 10.0), ("Null", 0.0, 5.0))


def checked(spark, counts, thresholds=LEVELS):
    rows = [("EDM_202512_Quarterly_USWF", name, level, n) for name, levels in counts.items() for level, n in levels.items()]
    found = distribution_check(spark.createDataFrame(rows, COUNTS), thresholds).collect()
    return {(r.PORTNAME, r.GeocodeDescription): r for r in found}


def test_a_share_on_its_bound_passes_and_just_beyond_fails(spark):
    found = checked(spark, {"on": {"Coordinate": 17, "Postcode": 3}, "beyond": {"Coordinate": 85001, "Postcode": 14999}})
    assert found["on", "Coordinate"].Passed and found["on", "Coordinate"].Share == 85.0
    assert not found["beyond", "Coordinate"].Passed
    # The test comes before rounding to three places.
    assert found["beyond", "Coordinate"].Share == 85.001


def test_bounds_stay_between_0_and_100_and_absent_levels_have_share_0(spark):
    found = checked(spark, {"p": {"Coordinate": 4}}, (("Coordinate", 90.0, 30.0), ("Null", 1.0, 3.0)))
    assert (found["p", "Coordinate"].Lower, found["p", "Coordinate"].Upper) == (60.0, 100.0)
    assert (found["p", "Null"].Share, found["p", "Null"].Lower, found["p", "Null"].Upper, found["p", "Null"].Passed) == (0.0, 0.0, 4.0, True)


def test_portfolios_without_risks_or_thresholds_give_no_rows(spark):
    assert checked(spark, {"none": {"Coordinate": 0}}) == {}
    rows = [("EDM_202512_Quarterly_USWF", "a", "Null", 2), ("EDM_202512_Quarterly_USEQ", "b", "Null", 2)]
    own = spark.createDataFrame([("USWF", "Null", 50.0, 1.0)], "import_file string, GeocodeDescription string, expected double, threshold double")
    assert [(r.PORTNAME, r.Passed) for r in distribution_check(spark.createDataFrame(rows, COUNTS), own).collect()] == [("a", False)]
