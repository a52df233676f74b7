"""Each job with reference SQL returns the same rows as that SQL, at two scales and on odd data."""

from __future__ import annotations

import pytest

from serieslake import jobs
from serieslake.oracles import ORACLE_SQL
from tests.compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, root, name, scale):
    base = f"{root}/{scale}"
    df = getattr(jobs, name)(spark, base)
    con = duckdb_views(base)
    cols, expected = rows_of_duckdb(con, ORACLE_SQL[name])
    assert df.columns == cols
    only_spark, only_sql = multiset_diff(rows_of_spark(df), expected)
    assert not only_spark and not only_sql, (only_spark[:5], only_sql[:5])


# The larger scale, for the jobs where ties and cancelling sums are most likely.
LARGE = ["current_values_upsert", "series_best_year", "best_year_all_ties", "revision_history",
         "annual_average_check", "rolling_four_quarter_mean", "quality_rule_report"]
