"""Every job that has a SQL statement of its result agrees with it on the small and odd tables."""

import pytest

from exposure_engine.plans.catalog import JOBS
from exposure_engine.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    base_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, base_dir)
    assert_same_rows(df, base_dir, reference_sql(name))
