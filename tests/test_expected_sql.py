"""Each job that has expected-result SQL returns exactly the rows the SQL returns."""

import pytest

from creditcast import jobs
from creditcast.sql import expected_names, expected_sql
from tests.compare import assert_same_rows, duckdb_result


def _sorted_frame(df):
    return df.toPandas()


@pytest.mark.parametrize("name", expected_names())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_dir, name, which):
    root = f"{data_dir}/{which}"
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(_sorted_frame(got), duckdb_result(expected_sql(name), root))
