"""Persisted and streaming jobs: reruns, restarts, partial rewrites, and sketch tolerances."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import refresh, revisions
from serieslake.sources.raw import read_raw
from serieslake.streaming import lines as streams
from tests.compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark

BASE_SCALE = "sf0.01"


def _same(df_a, df_b, drop=()):
    a, b = multiset_diff(rows_of_spark(df_a.drop(*drop)), rows_of_spark(df_b.drop(*drop)))
    assert not a and not b, (a[:3], b[:3])


def test_stream_current_values_equals_batch_merge(spark, root):
    base = f"{root}/{BASE_SCALE}"
    _same(jobs.stream_current_values(spark, base), jobs.current_values_upsert(spark, base))


def test_incremental_ingest_equals_landing(spark, root):
    base = f"{root}/odd"
    _same(jobs.incremental_observation_ingest(spark, base), jobs.land_observations(spark, base),
          drop=["_ingest_ts"])


def test_incremental_ingest_resumes_without_double_writes(spark, root):
    """Two files land in turn; the second run only adds the new file's lines."""
    base = f"{root}/sf0.001"
    work = tempfile.mkdtemp(prefix="serieslake-test-")
    landing = os.path.join(work, "landing")
    lines = read_raw(spark, base, "series_values")
    releases = read_raw(spark, base, "releases")
    lines.filter("release_id % 2 = 0").write.parquet(f"{landing}/a")
    stream = streams.line_stream(spark, f"{landing}/*", lines.schema)
    streams.run_incremental_ingest(stream, releases, f"{work}/bronze", f"{work}/ck")
    first = spark.read.parquet(f"{work}/bronze").count()
    streams.run_incremental_ingest(stream, releases, f"{work}/bronze", f"{work}/ck")
    assert spark.read.parquet(f"{work}/bronze").count() == first
    lines.filter("release_id % 2 = 1").write.parquet(f"{landing}/b")
    streams.run_incremental_ingest(stream, releases, f"{work}/bronze", f"{work}/ck")
    assert spark.read.parquet(f"{work}/bronze").count() == lines.count()


def test_stream_dedup_passes_each_line_once(spark, root):
    base = f"{root}/odd"
    got = jobs.stream_dedup_redeliveries(spark, base)
    raw = read_raw(spark, base, "series_values")
    assert got.count() == raw.select("line_id").distinct().count()
    assert got.groupBy("line_id").count().filter("count > 1").count() == 0
    _same(got, raw.dropDuplicates(["line_id"]))


def test_stream_late_line_routing(spark, root):
    base = f"{root}/{BASE_SCALE}"
    sql = """SELECT v.line_id, v.release_id,
                    (epoch_us(v.landed_at) - epoch_us(r.published_at)) / 3600000000.0,
                    v.landed_at - r.published_at > INTERVAL 7 DAY
             FROM series_values v LEFT JOIN releases r USING (release_id)"""
    _, exp = rows_of_duckdb(duckdb_views(base), sql)
    a, b = multiset_diff(rows_of_spark(jobs.stream_late_line_routing(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


def test_stream_daily_landing_counts(spark, root):
    base = f"{root}/{BASE_SCALE}"
    sql = """SELECT date_trunc('day', v.landed_at AT TIME ZONE 'UTC') AS ws,
                    date_trunc('day', v.landed_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY,
                    r.release_kind, count(*), count(DISTINCT v.release_id)
             FROM series_values v LEFT JOIN releases r USING (release_id) GROUP BY ALL"""
    _, exp = rows_of_duckdb(duckdb_views(base), sql)
    a, b = multiset_diff(rows_of_spark(jobs.stream_daily_landing_counts(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


def test_refresh_counts_match_jobs_and_rerun_replaces(spark, root):
    base = f"{root}/sf0.001"
    out = tempfile.mkdtemp(prefix="serieslake-test-")
    raw = {n: read_raw(spark, base, n) for n in ["series_values", "releases", "series_registry",
                                                  "code_lookups", "population_docs"]}
    first = {r[0]: r[1] for r in refresh.refresh_all_layers(spark, raw, out).collect()}
    second = {r[0]: r[1] for r in refresh.refresh_all_layers(spark, raw, out).collect()}
    assert first == second and list(first) == refresh.DATASETS
    expected = {"bronze_observations": jobs.land_observations,
                "silver_observations": jobs.clean_observations,
                "silver_series": jobs.describe_series,
                "silver_population": jobs.clean_population,
                "gold_series_best_year": jobs.series_best_year,
                "gold_series_vs_population": jobs.series_vs_population}
    for name, job in expected.items():
        assert first[name] == job(spark, base).count(), name
    assert first["gold_population_stats"] == 1


def _files(path):
    out = {}
    for d, _, fs in os.walk(path):
        if "/_" in d[len(path):]:
            continue
        for f in fs:
            if f.endswith(".parquet"):
                full = os.path.join(d, f)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_publish_by_year_rewrites_only_changed_years(spark, root):
    base = f"{root}/sf0.001"
    cur = jobs.current_values_upsert(spark, base).persist()
    path = tempfile.mkdtemp(prefix="serieslake-test-")
    years = sorted(r[0] for r in cur.select("year").distinct().collect())
    assert refresh.publish_by_year(cur, path) == years
    _same(refresh.read_by_year(spark, path, revisions.CURRENT_COLUMNS), cur)
    before = _files(path)
    assert refresh.publish_by_year(cur, path) == []
    assert _files(path) == before
    target = years[len(years) // 2]
    changed = cur.withColumn("value", F.when(F.col("year") == target, F.col("value") + 1)
                             .otherwise(F.col("value")))
    assert refresh.publish_by_year(changed, path) == [target]
    after = _files(path)
    untouched = {f: m for f, m in before.items() if f"/year={target}/" not in f}
    assert all(after.get(f) == m for f, m in untouched.items())
    _same(refresh.read_by_year(spark, path, revisions.CURRENT_COLUMNS), changed)
    cur.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, root, scale):
    base = f"{root}/{scale}"
    cur = jobs.current_values_upsert(spark, base)
    reg = jobs.registry_current_upsert(spark, base).select("series_id", "measure_code")
    vals = (cur.filter(F.col("period").isin("Q01", "Q02", "Q03", "Q04", "Q05")
                       & F.col("value").isNotNull()).join(reg, "series_id"))
    groups = {}
    for m, v in vals.select("measure_code", "value").collect():
        groups.setdefault(m, []).append(v)
    got = {r[0]: r for r in jobs.approx_value_quantiles_by_measure(spark, base).collect()}
    assert set(got) == set(groups)
    for m, xs in groups.items():
        xs = sorted(xs)
        n = len(xs)
        assert got[m]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[m][col]]
            assert any(abs(r - q * n) <= 0.01 * n for r in ranks), (m, col, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_series_within_two_percent(spark, root, scale):
    base = f"{root}/{scale}"
    raw = read_raw(spark, base, "series_values")
    sid = F.trim("series_id")
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy("release_id").agg(
        F.count(F.lit(1)), F.count_distinct(F.when(sid != "", sid))).collect()}
    for rid, lines, approx in jobs.approx_distinct_series_per_release(spark, base).collect():
        assert lines == exact[rid][0]
        assert abs(approx - exact[rid][1]) <= 0.02 * exact[rid][1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_heavy_series_bounds(spark, root, scale):
    base = f"{root}/{scale}"
    raw = read_raw(spark, base, "series_values")
    total = raw.count()
    sid = F.trim("series_id")
    counts = {r[0]: r[1] for r in raw.filter(sid != "").groupBy(sid).count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_heavy_series(spark, base).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.005 * total for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_forecast_recovers_a_linear_trend_and_beats_naive(spark):
    from serieslake.plans.analytics import forecast_annual_value
    rows = []
    rng = np.random.default_rng(7)
    for k in range(20):
        slope, icpt = rng.uniform(-2, 2), rng.uniform(50, 150)
        for year in range(2000, 2021):
            rows.append((f"S{k:02d}", year, "Q05", float(icpt + slope * (year - 2000))))
    rows.append(("ONE", 2020, "Q05", 5.0))
    df = spark.createDataFrame(rows, "series_id string, year int, period string, value double")
    held_out = df.filter("year = 2020")
    fc = {r["series_id"]: r for r in forecast_annual_value(df.filter("year < 2020")).collect()}
    err_model, err_naive = [], []
    for sid, year, _, value in held_out.collect():
        if sid == "ONE":
            continue
        assert fc[sid]["forecast_year"] == 2020
        err_model.append(abs(fc[sid]["forecast_value"] - value))
        err_naive.append(abs(fc[sid]["last_value"] - value))
    assert max(err_model) < 1e-6 < np.mean(err_naive)
    one = forecast_annual_value(df.filter("series_id = 'ONE'")).collect()[0]
    assert one["method"] == "naive" and one["forecast_value"] == 5.0


def test_refresh_registers_commented_tables(spark, root):
    base = f"{root}/sf0.001"
    out = tempfile.mkdtemp(prefix="serieslake-test-")
    db = "serieslake_refresh_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{out}/db'")
    raw = {n: read_raw(spark, base, n) for n in ["series_values", "releases", "series_registry",
                                                  "code_lookups", "population_docs"]}
    counts = {r[0]: r[1] for r in
              refresh.refresh_all_layers(spark, raw, f"{out}/data", database=db).collect()}
    tables = {t.name: t for t in spark.catalog.listTables(db)}
    assert set(tables) == set(refresh.DATASETS)
    assert tables["silver_series"].description == refresh.COMMENTS["silver_series"]
    assert spark.table(f"{db}.gold_series_best_year").count() == counts["gold_series_best_year"]
    assert spark.table(f"{db}.bronze_lookups").count() == counts["bronze_lookups"]
    assert spark.table(f"{db}.bronze_lookups").select("dim").distinct().count() == 5
    refresh.refresh_all_layers(spark, raw, f"{out}/data", database=db)
    assert spark.table(f"{db}.bronze_observations").count() == counts["bronze_observations"]


def test_stream_merge_ignores_late_arrivals_of_older_releases(spark, root):
    """Newer releases land first; older ones arrive in a later run and must not win."""
    base = f"{root}/sf0.001"
    work = tempfile.mkdtemp(prefix="serieslake-test-")
    lines = read_raw(spark, base, "series_values")
    releases = read_raw(spark, base, "releases")
    newest = [r[0] for r in releases.orderBy(F.col("published_at").desc()).limit(3).collect()]
    lines.filter(F.col("release_id").isin(newest)).write.parquet(f"{work}/landing/a")
    stream = streams.line_stream(spark, f"{work}/landing/*", lines.schema)
    streams.run_current_values(stream, releases, f"{work}/current", f"{work}/ck")
    lines.filter(~F.col("release_id").isin(newest)).write.parquet(f"{work}/landing/b")
    streams.run_current_values(stream, releases, f"{work}/current", f"{work}/ck")
    from serieslake.sources.sinks import read_published
    _same(read_published(spark, f"{work}/current"), jobs.current_values_upsert(spark, base))


def test_stream_counts_and_dedup_keep_state_across_runs(spark, root):
    """Lines arrive in landing order over two runs; the second run also carries
    redeliveries of lines from the first.  Counts keep their window state, and no
    line passes the dedup twice."""
    from serieslake.sources.sinks import read_published
    base = f"{root}/sf0.001"
    work = tempfile.mkdtemp(prefix="serieslake-test-")
    lines = read_raw(spark, base, "series_values")
    releases = read_raw(spark, base, "releases")
    cut = sorted(r[0] for r in lines.select("landed_at").distinct().collect())[2]
    first = lines.filter(F.col("landed_at") < cut)
    first.write.parquet(f"{work}/landing/a")
    stream = streams.line_stream(spark, f"{work}/landing/*", lines.schema)
    streams.run_daily_landing_counts(stream, releases, f"{work}/counts", f"{work}/ck_counts")
    streams.run_dedup(stream, f"{work}/dedup", f"{work}/ck_dedup")
    lines.filter(F.col("landed_at") >= cut).unionByName(first).write.parquet(f"{work}/landing/b")
    streams.run_daily_landing_counts(stream, releases, f"{work}/counts", f"{work}/ck_counts")
    streams.run_dedup(stream, f"{work}/dedup", f"{work}/ck_dedup")
    counts = read_published(spark, f"{work}/counts")
    assert counts.agg(F.sum("lines")).collect()[0][0] == lines.count() + first.count()
    dedup = spark.read.parquet(f"{work}/dedup")
    assert dedup.count() == lines.select("line_id").distinct().count()
    assert dedup.groupBy("line_id").count().filter("count > 1").count() == 0


def test_deduplicated_lines_fill_few_files(spark):
    """Each landing day lies in one file or in a few, not in one of every task."""
    table = f"{tempfile.mkdtemp(prefix='serieslake-test-')}/lines"
    lines = spark.range(4000).selectExpr("id AS line_id", "timestamp_seconds(86400 * (id % 40)) AS landed_at")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # small tables would go to a single task
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        streams.append_new_lines(lines.filter("line_id < 3000").unionByName(lines.filter("line_id < 500")), table)
        streams.append_new_lines(lines, table)
    finally:
        spark.conf.set(setting, before)
    written = spark.read.parquet(table)
    assert sorted(r.line_id for r in written.collect()) == list(range(4000))
    assert len(written.inputFiles()) <= 2 * (40 + int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_current_values_stream_can_run_continuously(spark, root):
    base = f"{root}/sf0.001"
    work = tempfile.mkdtemp(prefix="serieslake-test-")
    lines = read_raw(spark, base, "series_values")
    lines.write.parquet(f"{work}/landing/a")
    stream = streams.line_stream(spark, f"{work}/landing/*", lines.schema)
    query = streams.run_current_values(stream, read_raw(spark, base, "releases"),
                                       f"{work}/current", f"{work}/ck", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from serieslake.sources.sinks import read_published
    _same(read_published(spark, f"{work}/current"), jobs.current_values_upsert(spark, base))
