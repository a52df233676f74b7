"""Single bad inputs and late arrivals leave all other rows right.  The inputs are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.functions.jsondoc import inspect_document
from serieslake.functions.text import parse_double, parse_int
from serieslake.plans import acquisition, analytics, files, gold, registry, revisions
from serieslake.session import run_dir
from serieslake.sources import read_raw
from serieslake.streaming import lines as streams


def test_numbers_with_a_line_end_are_refused(spark):
    df = spark.createDataFrame([("2014\n",), ("2014",)], "t string")
    assert [tuple(r) for r in df.select(parse_int("t"), parse_double("t")).collect()] == [
        (None, None), (2014, 2014.0)]


def test_a_body_cut_inside_a_character_is_parsed(spark):
    body = "series_id\tyear\r\nPXA\t2014\tQ01\t1.0\té".encode()[:-1]
    rows = spark.createDataFrame([(1, "http://x/pr.data.0.Current", 200, None, body)],
                                 "response_id long, url string, status int, error string, content binary")
    got = acquisition.parse_landed_lines(rows).collect()
    assert [(r["series_id"], r["year"]) for r in got] == [("PXA", "2014")]


def test_an_impossible_listing_date_is_null(spark):
    page = ('13/45/2020  8:30 AM  100 <A HREF="/p/pr.a">pr.a</A><br>'
            ' 1/15/2020  8:30 AM  200 <A HREF="/p/pr.b">pr.b</A><br>')
    pages = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), page)],
                                  "page_id long, fetched_at timestamp, html string")
    got = {r["file_name"]: r["modified_at"] for r in acquisition.listing_entries(pages).collect()}
    assert got["pr.a"] is None and got["pr.b"] is not None


def test_files_that_were_never_saved_are_skipped(spark):
    landing = f"{run_dir(spark, 'tests')}/files"
    body = b"sector_code\tsector_name\tmore\nA1\tMills \tx\n"
    files.write_landed_files(spark.createDataFrame([("pr.sector", body)], "file_name string, content binary"), landing)
    assert [tuple(r)[:3] for r in files.ingest_lookup_files(spark, landing).select(
        "dim", "code", "name").collect()] == [("sector", "A1", "Mills")]
    assert files.ingest_observation_files(spark, landing).count() == 0


def test_long_numbers_are_valid_json():
    assert inspect_document('{"data": [], "n": ' + "7" * 5000 + "}") == (True, True, True, 0)


def test_release_diff_refuses_several_pairs(spark, root):
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "old_release long, new_release long")
    with pytest.raises(ValueError, match="one pair"):
        revisions.release_diff(read_raw(spark, f"{root}/sf0.001", "series_values"), pairs)


def test_lines_fed_newest_first_pass_once(spark, root):
    lines = read_raw(spark, f"{root}/sf0.001", "series_values")
    middle = lines.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    work = run_dir(spark, "tests")
    for part in (F.col("landed_at") >= middle, F.col("landed_at") < middle, F.lit(True)):
        lines.where(part).write.mode("append").parquet(f"{work}/landing")
        streams.run_dedup(streams.line_stream(spark, f"{work}/landing", lines.schema),
                          f"{work}/out", f"{work}/checkpoint")
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == out.select("line_id").distinct().count() == lines.select("line_id").distinct().count()


def test_streams_read_a_table_of_many_files(spark, root):
    work = run_dir(spark, "tests")
    for name in ("series_values", "releases"):
        read_raw(spark, f"{root}/sf0.001", name).repartition(3).write.parquet(f"{work}/{name}.parquet")
    for job in (jobs.stream_dedup_redeliveries, jobs.stream_daily_landing_counts):
        one, many = job(spark, f"{root}/sf0.001"), job(spark, work)
        assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_sums_and_means_of_very_large_and_very_small_values(spark):
    rows = [("A", 2014, "Q01", 1e30), ("A", 2015, "Q01", 2.5), ("B", 2014, "Q01", 1e-16),
            ("B", 2015, "Q01", 3e-16), ("C", 2014, "Q01", 0.1), ("C", 2014, "Q02", 0.2),
            ("C", 2015, "Q01", 0.3), ("D", 2014, "Q01", None), ("D", 2015, "Q01", -1e30)]
    obs = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    want = {("A", 2014, 1e30), ("B", 2015, 3e-16), ("C", 2014, 0.3), ("D", 2015, -1e30)}
    assert {tuple(r) for r in gold.best_years(obs).collect()} == want
    assert {tuple(r) for r in gold.best_years(obs, "all").collect()} == want | {("C", 2015, 0.3)}
    series = spark.createDataFrame([], "series_id string, series_label string")
    found = gold.series_best_year_sql(spark, obs, series).select("series_id", "best_year", "summed_value")
    assert {tuple(r) for r in found.collect()} == want
    means = {(r["series_id"], r["year"]): r["rolling_mean"]
             for r in analytics.rolling_four_quarter_mean(obs).where("period = 'Q01'").collect()}
    assert means["A", 2014] == 1e30 and means["B", 2014] == 1e-16 and means["C", 2014] == 0.1
    assert {r["base_mean"] for r in analytics.rebase_index_to_year(obs, 2014).collect()} == {1e30, 1e-16, 0.15}


def test_sector_paths_with_one_level_and_with_a_repeated_parent(spark):
    schema = ("dim string, code string, name string, display_level int, selectable string, "
              "sort_sequence int, source_file string")
    flat = spark.createDataFrame([("sector", c, c, 0, "T", n, "f") for n, c in enumerate("ab")], schema)
    assert sorted(r["path"] for r in registry.sector_hierarchy_paths(flat).collect()) == ["a", "b"]
    twice = spark.createDataFrame([("sector", "a", "a", 0, "T", 1, "f"), ("sector", "a", "a", 0, "F", 1, "f"),
                                   ("sector", "b", "b", 1, "T", 2, "f")], schema)
    assert sorted(r["path"] for r in registry.sector_hierarchy_paths(twice).collect()) == ["a", "a", "a/b"]
    assert registry.sector_hierarchy_paths(flat.limit(0)).count() == 0


def test_a_series_without_growth_has_a_streak_of_length_zero(spark):
    rows = [("A", 2014, q, v) for q, v in (("Q01", 1.0), ("Q02", 2.0), ("Q03", 3.0), ("Q04", 2.0))]
    rows += [("B", 2014, "Q01", 2.0), ("B", 2014, "Q02", None)]
    obs = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    assert {tuple(r) for r in analytics.longest_growth_streak(obs).collect()} == {
        ("A", 2, 2014, "Q03"), ("B", 0, None, None)}
