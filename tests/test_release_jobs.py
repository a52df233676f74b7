"""Release checks, mirrored files and the forecast's test on the past, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.operators.sequence import with_running_totals
from serieslake.plans import refresh
from serieslake.plans.analytics import forecast_annual_value, forecast_backtest
from serieslake.plans.release_checks import withdrawn_observations
from serieslake.plans.revisions import values_as_of
from serieslake.sources.files import write_bytes
from serieslake.sources.raw import read_raw
from serieslake.sources.tables import TableStore

CURRENT = "series_id string, year int, period string, value double"


def test_running_totals_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-9, 9), None if i % 7 == 0 else rng.randint(0, 99)) for i in range(500)]
    df = spark.createDataFrame(rows, "place long, a long, b long").repartition(9)
    a = b = 0
    wanted = []
    for place, x, y in rows:
        a, b = a + x, b + (y or 0)
        wanted.append((place, a, b))
    assert sorted(map(tuple, with_running_totals(df, ["place"], ["a", "b"]).collect())) == wanted
    assert with_running_totals(df.limit(0), ["place"], ["a"]).count() == 0


def test_keys_that_came_back_are_withdrawn_only_when_lacking_again(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    releases = [(1, "full", day(1)), (2, "full", day(2)), (3, "current", day(3)), (4, "full", day(4)), (5, "full", day(5)),
                (6, "full", day(6)), (7, None, day(7))]
    holds = {"always": 6, "gone": 1, "back": 3, "late": 4, "unlisted": 7}
    current = spark.createDataFrame(
        [(k, 2000, "Q01", 1.0, r, releases[r - 1][2]) for k, r in holds.items()],
        CURRENT + ", release_id long, published_at timestamp")
    lines = spark.createDataFrame([(r,) for r in (1, 2, 3, 4, 6, 7)], "release_id long")  # release 5 has no lines
    table = spark.createDataFrame(releases, "release_id long, release_kind string, published_at timestamp")
    got = {r.series_id: (r.withdrawn_release_id, r.missed_releases)
           for r in withdrawn_observations(current, table, lines).collect()}
    assert got == {"gone": (2, 3), "back": (4, 2), "late": (6, 1)}
    assert withdrawn_observations(current, table.filter("release_kind = 'current'"), lines).count() == 0


def test_past_forecasts_use_earlier_years_alone(spark):
    rng = random.Random(1)
    rows = [(f"s{s}", y, "Q05", rng.uniform(50, 150)) for s in range(6) for y in range(1950, 2020) if rng.random() < 0.8]
    rows += [("gap", -2_000_000_000, "Q05", 1.0), ("gap", 0, "Q05", 2.0), ("gap", 2_000_000_000, "Q05", 3.0),
             ("one", 2000, "Q05", 1.0), ("none", 2000, "Q05", None), ("s0", 2019, "Q04", 9.0)]
    found = {(r.series_id, r.year): r for r in forecast_backtest(spark.createDataFrame(rows, CURRENT)).collect()}
    annual = sorted(r for r in rows if r[2] == "Q05" and r[3] is not None)
    assert len(found) == len(annual) - len({r[0] for r in annual})
    assert all(r.forecast is not None for r in found.values())
    for cut in (1960, 1985, 2010):
        before = spark.createDataFrame([r for r in rows if r[0] != "gap" and r[1] < cut], CURRENT)
        for r in forecast_annual_value(before).collect():
            if past := found.get((r.series_id, cut)):
                if r.forecast_year == cut:
                    assert past.forecast == pytest.approx(r.forecast_value, rel=1e-6)
                assert past.naive_forecast == r.last_value and past.history_years == r.n_years
    cut_off = spark.createDataFrame([r for r in rows if r[1] <= 1985], CURRENT)
    assert all(found[r.series_id, r.year].forecast == r.forecast for r in forecast_backtest(cut_off).collect())


def test_mirrored_files_are_the_bytes_last_saved(spark, root):
    for _ in range(2):
        report = jobs.mirror_downloads(spark, f"{root}/odd").collect()
    folder = TableStore(spark, f"{root}/odd").path("files").removeprefix("file:")
    responses = {r.response_id: r.content for r in read_raw(spark, f"{root}/odd", "fetch_responses").collect()}
    assert report and sorted(os.listdir(folder)) == sorted(r.file_name for r in report)
    for r in report:
        with open(f"{folder}/{r.file_name}", "rb") as f:
            assert f.read() == bytes(responses[r.response_id] or b"")


def test_a_file_that_fails_stops_no_other(spark, tmp_path):
    names = ["a b.txt", "x" * 300, "../up", "ü%41", "null", "big"]
    rows = [(n, None if n == "null" else b"\r\n\x00\xff" * (500_000 if n == "big" else 1)) for n in names]
    got = {r.file_name: r.error for r in write_bytes(
        spark.createDataFrame(rows, "file_name string, content binary"), str(tmp_path / "out")).collect()}
    assert {n for n, error in got.items() if error} == {"x" * 300, "../up"}
    kept = {n: c or b"" for n, c in rows if not got[n]}
    assert {p.name: p.read_bytes() for p in (tmp_path / "out").iterdir()} == kept


def test_load_audit_adds_up_to_the_table(spark, root):
    base = f"{root}/odd"
    audit = jobs.load_silver_with_audit(spark, base).agg(F.sum("lines_written"), F.sum("lines_read"), F.sum("lines_dropped")).first()
    assert audit[0] == TableStore(spark, base).read("silver_load/observations").count()
    assert audit[0] + audit[2] == audit[1] == read_raw(spark, base, "series_values").count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_value_history_holds_every_past_snapshot(spark, root, scale):
    base = f"{root}/{scale}"
    history = jobs.value_validity_history(spark, base).persist()
    lines = jobs.release_lines(spark, base).persist()
    columns = ["series_id", "year", "period", "value", "footnote_codes"]
    for (moment,) in read_raw(spark, base, "releases").select("landed_at").distinct().collect():
        known = history.filter((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
        wanted = values_as_of(lines, moment).select(*columns)
        assert known.select(*columns).exceptAll(wanted).count() == wanted.exceptAll(known.select(*columns)).count() == 0
    neighbours = history.alias("a").join(history.alias("b"), [
        F.col("a.known_to") == F.col("b.known_from"), *[F.col(f"a.{c}") == F.col(f"b.{c}") for c in columns[:3]],
        *[F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns[3:]]])
    assert neighbours.count() == 0  # spans are as long as they can be


def test_only_layers_with_changed_inputs_are_rebuilt(spark, root):
    base = f"{root}/sf0.001"
    raw = jobs._refreshed_tables(spark, base)
    store = TableStore(spark, base, "refresh-test")
    run = lambda **new: {r.dataset: r.action for r in refresh.refresh_changed_layers(spark, raw | new, store).collect()}
    rebuilt = lambda actions: {name for name, action in actions.items() if action == "rebuilt"}
    assert rebuilt(run()) == set(refresh.DATASETS)
    assert rebuilt(run()) == set()
    files = {name: store.read(name).inputFiles() for name in refresh.DATASETS}
    more = raw["code_lookups"].unionByName(raw["code_lookups"].limit(1))
    changed = rebuilt(run(code_lookups=more))
    assert {"bronze_lookups", "silver_series"} <= changed <= {"bronze_lookups", "silver_series", "gold_series_best_year"}
    assert all(store.read(name).inputFiles() == files[name] for name in set(files) - changed)
    same = raw["series_values"].repartition(7)
    assert rebuilt(run(code_lookups=more, series_values=same)) == set()

    report = {r.dataset: (r.action, r.row_count) for r in jobs.refresh_changed_layers(spark, base).collect()}
    counts = {r.dataset: r.row_count for r in jobs.refresh_all_layers(spark, base).collect()}
    assert {name: n for name, (_, n) in report.items()} == counts
    population = {"bronze_population", "silver_population", "gold_population_stats", "gold_series_vs_population"}
    assert {name for name, (action, _) in report.items() if action == "rebuilt"} <= population
