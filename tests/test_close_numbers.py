"""Comparisons at the edge of their tolerance."""

from __future__ import annotations

import json

from serieslake.operators.diff import surplus_rows
from serieslake.plans.analytics import annual_average_check, series_coverage

CURRENT = "series_id string, year int, period string, value double"


def years(spark, annual, *quarters):
    return spark.createDataFrame([("s", 2000, f"Q0{i}", v) for i, v in enumerate([*quarters, annual], 1)], CURRENT)


def test_a_difference_of_exactly_the_tolerance_is_consistent(spark):
    check = lambda annual, *quarters: annual_average_check(years(spark, annual, *quarters)).first()
    row = check(65.435, 65.436, 65.436, 65.436, 65.436)
    assert row.consistent and row.difference == -0.001 and row.quarter_mean == 65.436
    assert not check(65.435, 65.436, 65.436, 65.436, 65.4360000001).consistent
    assert check(0.3, 0.1, 0.2, 0.4, 0.5).difference == 0
    assert check(1e200, 1e200, 1e200, 1e200, 1e200).consistent
    assert check(None, 1.0, 1.0, 1.0, 1.0).consistent is None
    assert check(1.0, 1.0, None, 1.0, 1.0).quarter_mean is None


def test_doubles_pair_within_a_share_of_their_size(spark):
    schema = "k string, x double, y double"
    far, near = 1e15, 1e15 * (1 + 5e-10)
    left = spark.createDataFrame(
        [("a", far, None)] * 3 + [("b", 1.0, 2.0), ("c", 1e-12, 0.0), ("d", 1.0, 1.0), ("d", 1 + 8e-10, 1.0)], schema)
    right = spark.createDataFrame(
        [("a", near, None)] * 2 + [("b", 1.0, None), ("c", 2e-12, 0.0), ("d", 1 + 8e-10, 1.0), ("d", 1 + 16e-10, 1.0)], schema)
    got = {(r.side, *json.loads(r.row_json).values()): r.surplus for r in surplus_rows(left, right, tolerance=1e-9).collect()}
    assert {k[:2]: v for k, v in got.items()} == {
        ("left", "a"): 1, ("left", "b"): 1, ("right", "b"): 1, ("left", "c"): 1, ("right", "c"): 1}
    assert ("left", "a", far, None) in got  # shown as it is
    assert surplus_rows(left, left, tolerance=1e-9).count() == 0


def test_any_year_is_counted(spark):
    rows = [("s", y, "Q01", 1.0) for y in (-2147483648, 2147483647)]
    assert series_coverage(spark.createDataFrame(rows, CURRENT)).first().expected_quarters == 4 * 2**32
