"""Plan shape: Python stays out of the core jobs, aggregates combine before shuffles,
lookups are broadcast, and the hot-key case stays correct."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import revisions
from serieslake.sources.tables import TableStore


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(autouse=True)
def plans_before_writing(monkeypatch):
    """Jobs return what they would write, so that its plan can be read."""
    monkeypatch.setattr(TableStore, "replace", lambda self, name, df, partition_by=None: df)


CORE = ["clean_observations", "series_best_year", "current", "revision_history",
        "quarter_over_quarter_change", "sector_measure_rollup", "duplicate_observation_keys",
        "parse_landed_lines", "discover_listing_files"]


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_run_without_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(jobs.series_best_year(spark, f"{root}/sf0.001"))
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "series_id" in ln
            and "period" in ln]
    assert read and "footnote_codes" not in read[0] and "landed_at" not in read[0]


def _exchanges_above_aggregates(df, expected):
    tree = _plan(df).split("\n\n")[0]
    lines = [ln.strip(" :+-") for ln in tree.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange")]
    assert len(exchanges) == expected
    for i in exchanges:
        assert "Aggregate" in " ".join(lines[i + 1:i + 4])


def test_current_values_shuffle_lines_once_after_combining(spark, root):
    _exchanges_above_aggregates(jobs.current(spark, f"{root}/sf0.001"), 1)


def test_revision_history_combines_per_release_before_shuffling(spark, root):
    # One exchange for the per-release winners, one for the per-key window.
    _exchanges_above_aggregates(jobs.first_vs_latest_estimate(spark, f"{root}/sf0.001"), 2)


def test_lookups_are_broadcast(spark, root):
    tree = _plan(jobs.describe_series(spark, f"{root}/sf0.001")).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 5


def test_hot_key_with_a_third_of_rows(spark):
    # One made-up key holds a third of the lines, spread over many releases.
    rows = []
    for i in range(3000):
        sid, rel = ("HOT", i % 50) if i % 3 == 0 else (f"S{i % 97}", i % 7)
        rows.append((i, rel, i, sid, 2000 + i % 3, "Q01", float(i), None))
    lines = spark.createDataFrame(
        rows, "line_id long, release_id long, line_no int, series_id string, year int, "
              "period string, value double, footnote_codes string")
    rel = (spark.range(50).withColumnRenamed("id", "release_id")
           .withColumn("published_at", F.timestamp_seconds(F.col("release_id") * 1000))
           .withColumn("landed_at", F.col("published_at")))
    cur = revisions.current_values(revisions.observations_with_release(lines, rel))
    hot = {r["year"]: r for r in cur.filter("series_id = 'HOT'").collect()}
    for year, r in hot.items():
        cands = [x for x in rows if x[3] == "HOT" and x[4] == year]
        best = max(cands, key=lambda x: (x[1], x[1], x[2], x[0]))
        assert (r["release_id"], r["value"]) == (best[1], best[6])
        assert r["versions"] == len({x[1] for x in cands})


def test_sequence_numbers_are_consecutive_in_order(spark):
    from serieslake.operators.sequence import with_sequence
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"),
                                           (F.col("id") % 3).alias("g"))
    got = with_sequence(df, ["k", "g"], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(5000))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)
