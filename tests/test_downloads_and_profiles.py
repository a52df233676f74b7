"""Layers from downloaded files, profiles of columns and the history of best years, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from serieslake import jobs
from serieslake.operators.profile import profile_tables
from serieslake.plans import downloads, gold
from serieslake.sources.tables import TableStore
from tests.compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark

LANDED = "file_name string, response_id long, content binary"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetched_registry_matches_reference_sql_and_is_replaced(spark, root, scale):
    base = f"{root}/{scale}"
    jobs.land_fetched_registry(spark, base)
    found = jobs.land_fetched_registry(spark, base)
    _, expected = rows_of_duckdb(duckdb_views(base), downloads.FETCHED_REGISTRY_SQL)
    assert {r[0] for r in found.select("_source_file").distinct().collect()} <= {"pr.series"}
    assert multiset_diff(rows_of_spark(found.drop("_source_file", "_ingest_ts")), expected) == ([], [])
    assert TableStore(spark, base).read("bronze_fetched_registry").count() == len(expected)


def test_registry_columns_are_found_by_header(spark):
    body = b"\t seasonal \tseries_id\textra\tseries_id\r\n\r\nx\t 01 \tPRS1\tmore\tother\n\t\tPRS2\n   \nx\tS\tPR"
    landed = spark.createDataFrame([("pr.series", 7, body), ("pr.class", 8, b"series_id\nno")], LANDED)
    rows = downloads.registry_lines(landed).orderBy("line_no").collect()
    assert [(r.response_id, r.line_no, r.series_id, r.seasonal) for r in rows] == [
        (7, 3, "PRS1", "01"), (7, 4, "PRS2", None), (7, 5, None, None), (7, 6, "PR", "S")]
    assert all(r.sector_code is None for r in rows)
    for empty in (b"", None, b"series_id"):
        assert downloads.registry_lines(spark.createDataFrame([("pr.series", 1, empty)], LANDED)).count() == 0


def test_lookup_files_are_bound_by_position(spark):
    landed = spark.createDataFrame([("pr.sector", 1, b"any\tname\n 01\tFarms \tmore\n02\n")], LANDED)
    assert sorted((r.dim, r.code, r.name) for r in downloads.lookup_lines(landed).collect()) == [
        ("sector", "01", "Farms"), ("sector", "02", None)]


def test_best_year_moves_with_what_was_known(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [("a", 2001, "Q01", 5.0, day(1)), ("a", 2002, "Q01", 5.0, day(1)),   # equal: the earlier year
            ("a", 2002, "Q02", 0.1, day(2)), ("a", 2002, "Q03", 0.2, day(3)),   # 2002, then only a new sum
            ("a", 2002, "Q01", None, day(4)), ("a", 2003, "Q05", 99.0, day(4)),  # back to 2001
            ("b", 1999, "Q04", None, day(2)), ("b", 2005, "Q04", -1.0, day(5)),  # any number is above none
            ("c", 2001, "Q01", 0.3, day(1)), ("c", 2000, "Q01", 0.1, day(2)), ("c", 2000, "Q02", 0.2, day(2)),
            ("d", 2001, "Q01", 1e30, day(1)), ("d", 2002, "Q01", 2e30, day(2))]
    history = spark.createDataFrame(rows, "series_id string, year int, period string, value double, known_from timestamp")
    found = sorted(tuple(r) for r in gold.best_year_history(history).collect())
    assert found == [
        ("a", day(1), 2001, 5.0, None), ("a", day(2), 2002, 5.1, 2001), ("a", day(4), 2001, 5.0, 2002),
        ("b", day(2), 1999, None, None), ("b", day(5), 2005, -1.0, 1999),
        ("c", day(1), 2001, 0.3, None), ("c", day(2), 2000, 0.3, 2001),
        ("d", day(1), 2001, 1e30, None), ("d", day(2), 2002, 2e30, 2001)]
    assert gold.best_year_history(history.limit(0)).count() == 0


def test_few_nodes_cover_a_span_of_landings(spark):
    leaves = 11
    levels = range((2 * leaves).bit_length())
    spans = [(a + leaves, b + leaves) for a in range(leaves) for b in range(a + 1, leaves + 1)]
    nodes = spark.createDataFrame(spans, "a int, b int").select("a", "b", gold._covering_nodes("a", "b", levels))
    for first, end, found in nodes.collect():
        assert len(found) <= 2 * (end - first).bit_length()
        for leaf in range(leaves, 2 * leaves):
            assert sum(leaf >> k in found for k in levels) == (first <= leaf < end)


def test_profiles_count_each_column_without_copies_of_the_rows(spark):
    profile = profile_tables({"t": spark.range(9).selectExpr("id", "string(id % 2) AS name")})
    assert "Generate" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r)[1:] for r in profile.collect()) == [("id", 9, 0, 0, 9, 1, None, None), ("name", 9, 0, 0, 2, 5, 1, 1)]


def test_profiles_tell_values_apart_exactly(spark):
    long = "é" * 40
    rows = [("a", b"a", 1), ("A", b"", 1), (" ", None, None), ("", b"a", None), (long, b"x" * 99, 2), (long + " ", b"x" * 98, 2),
            (None, None, 2), (None, None, 3)]
    table = spark.createDataFrame(rows, "text string, `odd.name` binary, number int")
    found = {(r[0], r[1]): tuple(r)[2:] for r in profile_tables({"t": table, "none": table.limit(0)}).collect()}
    assert found == {
        ("t", "text"): (8, 2, 2, 6, 1, 0, 41), ("t", "odd.name"): (8, 3, 0, 4, 2, 0, 99), ("t", "number"): (8, 2, 0, 3, 3, None, None),
        **{("none", c): (0, 0, 0, 0, 0, None, None) for c in table.columns}}
