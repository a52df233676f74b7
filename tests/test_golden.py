"""A hand-sized case with ties, NULLs, duplicates, unknown codes and rejected lines.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from serieslake.plans import gold, silver

OBS = [  # series_id, year, period, value (landed text; footnotes blank)
    ("A", "2013", "Q01", "1.5"), ("A", "2013", "Q02", "2.5"), ("A", "2014", "Q01", "4.0"),
    ("A", "2014", "Q05", "100"), ("A", "2019", "Q01", "-1.0"),
    ("B", "2013", "Q01", "-1.0"), ("B", "2013", "Q02", "-1.0"), ("B", "2014", "Q01", "-1.5"),
    ("C", "2013", "Q01", None), ("C", "2014", "Q01", "-"),
    ("D", "2013", "Q01", "2.0"), ("D", "2013", "Q01", "2.0"), ("D", "2014", "Q01", "3.0"),
    ("E", "2013", "Q05", "9.0"),
    ("", "2013", "Q01", "1.0"), ("A", None, "Q01", "1.0"), ("A", "2013", "", "1.0"),
    ("A", "20x3", "Q01", "1.0"), ("A", "2014.0", "Q02", "1.0"), ("A", "2013", "q02", "7.0"),
]
REGISTRY = [  # series_id, sector, class, measure, duration, seasonal
    ("A", "01", "1", "M", "D", "S"), ("B", "01", "9", "M", "X", None), ("C", "1", "9", "Q", "X", "Q"),
]
LOOKUPS = [("sector", "01", "s"), ("class", "1", "c"), ("measure", "M", "m"),
           ("duration", "D", "d"), ("seasonal", "S", "z")]
POPULATION = [("2012", "Total", 90.0), ("2013", "Total", 100.0), ("2014", "Total", 110.0),
              ("2015", "Total", 0.0), ("2018", "Total", 120.0), (None, "Total", 50.0),
              ("2014", "Other", 7.0), ("2016", "Total", -3.5), ("2017", "Total", None),
              ("x", "Total", 5.0), ("2016", None, 8.9)]


@pytest.fixture(scope="module")
def frames(spark):
    obs = spark.createDataFrame(
        [(i, 1, i + 1, s, y, p, v, "") for i, (s, y, p, v) in enumerate(OBS)],
        "line_id long, release_id long, line_no int, series_id string, year string, "
        "period string, value string, footnote_codes string")
    reg = spark.createDataFrame(
        [(*r, "-", "", "2013", "Q01", "2019", "Q04") for r in REGISTRY],
        "series_id string, sector_code string, class_code string, measure_code string, "
        "duration_code string, seasonal string, base_year string, footnote_codes string, "
        "begin_year string, begin_period string, end_year string, end_period string")
    lk = spark.createDataFrame(LOOKUPS, "dim string, code string, name string")
    pop = spark.createDataFrame(POPULATION, "Year string, Nation string, Population double")
    clean = silver.clean_observations(obs)
    return obs, clean, silver.describe_series(reg, lk), silver.clean_population(pop)


def test_clean_observations(frames):
    obs, clean, _, _ = frames
    assert clean.count() == 15
    assert clean.filter("value IS NULL").count() == 2
    assert clean.filter("period = 'q02'").count() == 1


def test_rule_report(spark, frames):
    obs, *_ = frames
    rep = {r["rule"]: (r["passed"], r["failed"]) for r in
           silver.rule_report(silver.typed_observations(obs), silver.observation_rules()).collect()}
    assert rep == {"valid_series_id": (19, 1), "valid_year": (17, 3),
                   "valid_period": (19, 1), "valid_value": (18, 2)}


def test_quarantine_lists_every_failing_rule(spark, frames):
    obs, *_ = frames
    got = {r["line_id"]: r["reasons"] for r in silver.quarantine_rejected_rows(obs).collect()}
    assert got == {14: ["valid_series_id"], 15: ["valid_year"], 16: ["valid_period"],
                   17: ["valid_year"], 18: ["valid_year"]}


def test_clean_population(frames):
    *_, pop = frames
    assert sorted(tuple(r) for r in pop.collect()) == [
        (2012, "Total", 90), (2013, "Total", 100), (2014, "Other", 7), (2014, "Total", 110),
        (2016, None, 8), (2018, "Total", 120)]


def test_range_stats(frames):
    *_, pop = frames
    assert tuple(gold.population_range_stats(pop, "Total", 2013, 2018).collect()[0]) == \
        (110.0, 10.0, 3)
    assert tuple(gold.population_range_stats(pop, "total", 2013, 2018).collect()[0]) == \
        (None, None, 0)
    assert tuple(gold.population_range_stats(pop, "Total", 2018, 2018).collect()[0]) == \
        (120.0, None, 1)


def test_best_year_with_labels(frames):
    _, clean, series, _ = frames
    got = sorted(tuple(r) for r in gold.series_best_year(clean, series).collect())
    assert got == [("A", "s — c — m — d — z", 2013, 4.0), ("B", "s — m", 2014, -1.5),
                   ("C", "", 2013, None), ("D", "Unknown series", 2013, 4.0)]


def test_best_year_tie_variants(frames):
    _, clean, _, _ = frames
    latest = sorted(tuple(r) for r in gold.best_years(clean, "latest").collect())
    assert latest == [("A", 2014, 4.0), ("B", 2014, -1.5), ("C", 2014, None), ("D", 2013, 4.0)]
    ties = sorted(tuple(r) for r in gold.best_years(clean, "all").collect())
    assert ties == [("A", 2013, 4.0), ("A", 2014, 4.0), ("B", 2014, -1.5), ("C", 2013, None),
                    ("C", 2014, None), ("D", 2013, 4.0)]


def test_exact_sums_decide_near_ties(spark):
    # 0.1 + 0.2 differs from 0.3 in binary floating point; as decimals they tie.
    rows = [("S", 2001, "Q01", 0.1), ("S", 2001, "Q02", 0.2), ("S", 2002, "Q01", 0.3)]
    df = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    assert [tuple(r) for r in gold.best_years(df).collect()] == [("S", 2001, 0.3)]
    assert sorted(r[1] for r in gold.best_years(df, "all").collect()) == [2001, 2002]


def test_series_vs_population(frames):
    _, clean, _, pop = frames
    got = [tuple(r) for r in gold.series_vs_population(clean, pop, "A", "Q01").collect()]
    assert sorted(got[1:3]) == [(2014, 4.0, 7), (2014, 4.0, 110)]
    assert got[0] == (2013, 1.5, 100) and got[3] == (2019, -1.0, None)


def test_sql_forms_agree(spark, frames):
    _, clean, series, pop = frames
    assert gold.parity_diff_gold(spark, clean, series, pop).count() == 0


def test_release_diff_with_explicit_pair(spark):
    from serieslake.plans import revisions
    # Made-up lines of two releases.
    rows = [(1, 1, 1, "S", 2000, "Q01", 1.0, None), (2, 1, 2, "S", 2000, "Q02", 2.0, None),
            (3, 2, 1, "S", 2000, "Q01", 1.0, None), (4, 2, 2, "S", 2000, "Q02", None, None),
            (5, 2, 3, "S", 2000, "Q03", 3.0, None), (6, 1, 3, "T", 2000, "Q01", 9.0, None)]
    lines = spark.createDataFrame(rows, "line_id long, release_id long, line_no int, "
                                        "series_id string, year int, period string, "
                                        "value double, footnote_codes string")
    lines = lines.withColumn("published_at", F.timestamp_seconds(F.col("release_id")))
    got = sorted(tuple(r) for r in revisions.release_diff(lines, (1, 2)).collect())
    assert got == [("S", 2000, "Q02", "changed", 2.0, None), ("S", 2000, "Q03", "added", None, 3.0),
                   ("T", 2000, "Q01", "removed", 9.0, None)]


def test_warn_rule_is_counted_while_rows_flow(spark, frames):
    from pyspark.sql import Observation
    obs, *_ = frames
    seen = Observation("silver_rules")
    kept = silver.clean_observations(obs, observation=seen)
    assert kept.count() == 15
    counts = seen.get
    assert counts["valid_value"] == 2 and counts["valid_series_id"] == 1
    assert counts["valid_year"] == 3 and counts["valid_period"] == 1


def test_population_document_keeps_records_around_a_bad_element(spark):
    from serieslake.plans import bronze
    # Made-up documents: a number and a null inside the record array, a text population.
    docs = spark.createDataFrame(
        [(1, '{"data": [{"Nation": "A", "Year": 2013, "Population": 5}, 7,'
             ' {"Nation ID": "B1", "Nation": "B", "Year": "2014", "Population": 6.5}, null]}'),
         (2, '{"data": [{"Nation": "C", "Year": 2015, "Population": "x"}], "source": []}'),
         (3, '{"data": [{"Nation": "D"}]} trailing')],
        "doc_id long, body string")
    got = sorted((tuple(r) for r in bronze.land_population(docs).drop("_ingest_ts").collect()),
                 key=repr)
    assert got == sorted([(1, "A", None, 5.0, "2013", None), (1, None, None, None, None, None),
                          (1, "B", "B1", 6.5, "2014", None), (1, None, None, None, None, None),
                          (2, "C", None, None, "2015", None)], key=repr)
