"""Bronze landing, gold answers over population, the rule report and SQL/DataFrame parity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.operators.diff import surplus_rows
from serieslake.plans import silver
from tests.compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark
from tests.test_population import expected_clean, expected_landed

SCALES = ["sf0.01", "odd"]

LAND_OBSERVATIONS = """
SELECT v.line_id, v.release_id, v.line_no, trim(v.series_id, ' '), trim(v.year, ' '),
       trim(v.period, ' '), trim(v.value, ' '), trim(v.footnote_codes, ' '), r.file_name
FROM series_values v LEFT JOIN releases r ON r.release_id = v.release_id
"""
LAND_REGISTRY = """
SELECT trim(series_id, ' '), trim(sector_code, ' '), trim(class_code, ' '),
       trim(measure_code, ' '), trim(duration_code, ' '), trim(seasonal, ' '),
       trim(base_year, ' '), trim(footnote_codes, ' '), trim(begin_year, ' '),
       trim(begin_period, ' '), trim(end_year, ' '), trim(end_period, ' '), landed_at,
       'pr.series'
FROM series_registry
"""
LAND_LOOKUPS = "SELECT dim, trim(code, ' '), trim(name, ' '), source_file FROM code_lookups"


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", [("land_observations", LAND_OBSERVATIONS),
                                      ("land_registry", LAND_REGISTRY),
                                      ("land_code_lookups", LAND_LOOKUPS)])
def test_landing_trims_and_keeps_every_line(spark, root, scale, name, sql):
    base = f"{root}/{scale}"
    df = getattr(jobs, name)(spark, base)
    assert df.select("_ingest_ts").distinct().count() == 1
    _, exp = rows_of_duckdb(duckdb_views(base), sql)
    a, b = multiset_diff(rows_of_spark(df.drop("_ingest_ts")), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_series_vs_population_pairs_every_population_row(spark, root, scale):
    base = f"{root}/{scale}"
    _, obs = rows_of_duckdb(duckdb_views(base), silver.CLEAN_OBSERVATIONS_SQL)
    pops = expected_clean(base)
    exp = []
    for sid, year, period, value, _ in obs:
        if sid == "PXS00000000" and period == "Q01":
            matches = [p for y, _, p in pops if y == year]
            exp += [(year, value, p) for p in matches] or [(year, value, None)]
    df = jobs.series_vs_population(spark, base)
    got = rows_of_spark(df)
    a, b = multiset_diff(got, exp)
    assert not a and not b, (a[:3], b[:3])
    years = [r[0] for r in got]
    assert years == sorted(years)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_rule_report_counts_every_row(spark, root, scale):
    base = f"{root}/{scale}"
    con = duckdb_views(base)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.quality_rule_report(spark, base).collect()}
    n_lines = con.sql("SELECT count(*) FROM series_values").fetchall()[0][0]
    typed = con.sql(f"SELECT count(*) FILTER (WHERE coalesce(series_id, '') <> ''),"
                    f" count(year), count(*) FILTER (WHERE coalesce(period, '') <> ''), count(value)"
                    f" FROM ({silver.TYPED_LINES_SQL}) t").fetchall()[0]
    for rule, passed in zip(["valid_series_id", "valid_year", "valid_period", "valid_value"], typed):
        assert got[("data", rule)][1:] == (passed, n_lines - passed)
    assert got[("data", "valid_value")][0] == "warn"
    n_reg, reg_ok = con.sql("SELECT count(*), count(*) FILTER (WHERE coalesce(trim(series_id, ' '), '')"
                            " <> '') FROM series_registry").fetchall()[0]
    assert got[("series", "valid_series_id")][1:] == (reg_ok, n_reg - reg_ok)
    landed = expected_landed(base)
    clean_years = [y for _, _, _, _, y, _ in landed]
    import re
    year_ok = sum(1 for y in clean_years if y is not None and re.fullmatch(r"[+-]?[0-9]+", y))
    assert got[("population", "valid_year")][1:] == (year_ok, len(landed) - year_ok)
    pop_ok = sum(1 for r in landed if r[3] is not None and int(r[3]) > 0)
    assert got[("population", "valid_population")][1:] == (pop_ok, len(landed) - pop_ok)
    assert len(got) == 7


def test_parity_diff_gold_is_empty(spark, root):
    assert jobs.parity_diff_gold(spark, f"{root}/sf0.01").count() == 0


def test_surplus_rows_finds_planted_difference(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, None, None)],
                                 "k int, s string, v double")
    right = spark.createDataFrame([(1, "a", 1.0), (2, None, None), (3, "c", 0.5)],
                                  "k int, s string, v double")
    got = sorted(tuple(r) for r in surplus_rows(left, right, "sql_only", "dataframe_only").collect())
    assert got == [("dataframe_only", '{"k":3,"s":"c","v":0.5}', 1),
                   ("sql_only", '{"k":1,"s":"a","v":1.0}', 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_silver_account_for_every_line(spark, root, scale):
    base = f"{root}/{scale}"
    total = spark.read.parquet(f"{base}/series_values.parquet").count()
    kept = jobs.clean_observations(spark, base).count()
    rejected = jobs.quarantine_rejected_rows(spark, base)
    assert kept + rejected.count() == total
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_fixed_ingest_time_is_used(spark, root):
    from serieslake.plans import bronze
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    base = f"{root}/sf0.001"
    df = bronze.land_registry(spark.read.parquet(f"{base}/series_registry.parquet"), ts)
    assert {r[0] for r in df.select("_ingest_ts").collect()} == {ts}
