"""Tables that jobs keep: rerun, merge of new releases, and parts that readers see together."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import refresh, revisions
from serieslake.sources.raw import read_raw
from serieslake.sources.tables import PartedTable, TableStore
from tests.compare import multiset_diff, rows_of_spark

TABLES = {
    "land_observations": "bronze_observations", "land_registry": "bronze_registry",
    "land_code_lookups": "bronze_lookups", "land_population": "bronze_population",
    "clean_observations": "silver_observations", "describe_series": "silver_series",
    "clean_population": "silver_population", "quarantine_rejected_rows": "rejected_observations",
    "population_range_stats": "gold_population_stats", "series_best_year": "gold_series_best_year",
    "series_vs_population": "gold_series_vs_population",
}
RAW = ["series_values", "releases", "series_registry", "code_lookups", "population_docs"]


def same(a, b, drop=("_ingest_ts",)):
    x, y = multiset_diff(rows_of_spark(a.drop(*drop)), rows_of_spark(b.drop(*drop)))
    assert not x and not y, (x[:3], y[:3])


def copy_of(spark, base, folder=None, **changed):
    """A folder with the raw tables of ``base``, some of them replaced."""
    folder = folder or tempfile.mkdtemp(prefix="serieslake-test-")
    for name in RAW:
        changed.get(name, read_raw(spark, base, name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names
            if f.endswith(".parquet") and "/_" not in d[len(path.removeprefix("file:")):]}


@pytest.mark.parametrize("job", TABLES)
def test_jobs_write_their_table_and_replace_it(spark, root, job):
    base = f"{root}/sf0.001"
    first = getattr(jobs, job)(spark, base)
    store = TableStore(spark, base)
    columns = first.columns
    same(store.read(TABLES[job]).select(columns), first)
    second = getattr(jobs, job)(spark, base)
    assert second.columns == columns
    same(store.read(TABLES[job]).select(columns), second)
    assert store.read(TABLES[job]).count() == first.count()


def test_new_releases_are_merged_into_current_values(spark, root):
    base = f"{root}/sf0.001"
    lines, releases = (read_raw(spark, base, n) for n in ("series_values", "releases"))
    last = releases.filter("release_kind = 'current'").agg(F.max("release_id")).first()[0]
    before = F.col("release_id") != last
    folder = copy_of(spark, base, series_values=lines.filter(before), releases=releases.filter(before))
    same(jobs.current_values_upsert(spark, folder), jobs.current(spark, folder))
    path = TableStore(spark, folder).path("current_values")
    old = set(PartedTable(spark, path, "years").state["parts"].items())

    copy_of(spark, base, folder)
    spark.catalog.clearCache()
    same(jobs.current_values_upsert(spark, folder), jobs.current(spark, base))
    new = set(PartedTable(spark, path, "years").state["parts"].items())
    years = {r[0] % 128 for r in jobs.release_lines(spark, base).filter(~before).select("year").distinct().collect()}
    assert {int(p) for p, _ in new - old} == years and old & new

    state = files(path)
    same(jobs.current_values_upsert(spark, folder), jobs.current(spark, base))
    assert files(path) == state  # merged before: nothing is written


def test_a_withdrawn_release_leaves_the_current_values(spark, root):
    base = f"{root}/sf0.001"
    folder = copy_of(spark, base)
    jobs.current_values_upsert(spark, folder)
    lines, releases = (read_raw(spark, base, n) for n in ("series_values", "releases"))
    first = releases.agg(F.min("release_id")).first()[0]
    copy_of(spark, base, folder, series_values=lines.filter(F.col("release_id") != first))
    spark.catalog.clearCache()
    same(jobs.current_values_upsert(spark, folder), jobs.current(spark, folder))


def test_new_registrations_are_merged(spark, root):
    base = f"{root}/odd"
    lines = read_raw(spark, base, "series_registry")
    last = lines.agg(F.max("landed_at")).first()[0]
    folder = copy_of(spark, base, series_registry=lines.filter(F.col("landed_at") < last))
    same(jobs.registry_current_upsert(spark, folder), jobs.registry_current(spark, folder), drop=())
    copy_of(spark, base, folder)
    same(jobs.registry_current_upsert(spark, folder), jobs.registry_current(spark, base), drop=())
    same(jobs.registry_current_upsert(spark, folder), jobs.registry_current(spark, base), drop=())


def test_a_year_without_rows_vanishes_and_readers_keep_their_state(spark, root):
    current = jobs.current(spark, f"{root}/sf0.001").persist()
    path = tempfile.mkdtemp(prefix="serieslake-test-")
    years = refresh.publish_by_year(current, path)
    reader = refresh.read_by_year(spark, path, revisions.CURRENT_COLUMNS)
    fewer = current.filter(F.col("year") != years[0])
    assert refresh.publish_by_year(fewer, path) == [years[0]]
    same(refresh.read_by_year(spark, path, revisions.CURRENT_COLUMNS), fewer)
    same(reader, current)  # opened before the change
    current.unpersist()


PERSISTED = [*TABLES, "current_values_upsert", "registry_current_upsert", "publish_current_values_by_year",
             "refresh_all_layers", "incremental_observation_ingest", "stream_daily_landing_counts",
             "stream_current_values", "stream_dedup_redeliveries", "stream_late_line_routing"]


def test_empty_tables_give_empty_results(spark, root):
    base = f"{root}/sf0.001"
    folder = copy_of(spark, base, **{n: read_raw(spark, base, n).limit(0) for n in RAW})
    for job in PERSISTED:
        rows = getattr(jobs, job)(spark, folder).count()
        assert rows == {"refresh_all_layers": 10, "population_range_stats": 1}.get(job, 0), job


def test_streamed_tables_go_on_where_they_stopped(spark, root):
    base = f"{root}/sf0.001"
    lines = read_raw(spark, base, "series_values")
    middle = F.col("release_id") % 2 == 0
    folder = copy_of(spark, base, series_values=lines.filter(middle))
    streamed = ["incremental_observation_ingest", "stream_current_values", "stream_dedup_redeliveries",
                "stream_late_line_routing", "stream_daily_landing_counts"]
    for job in streamed:
        getattr(jobs, job)(spark, folder)
    lines.filter(~middle).write.mode("append").parquet(f"{folder}/series_values.parquet")
    for job in streamed:
        got = getattr(jobs, job)(spark, folder)
        same(got, getattr(jobs, job)(spark, base))
        same(getattr(jobs, job)(spark, folder), got)


def test_the_smallest_and_largest_years_are_ranked(spark):
    rows = [("s", y, "Q01", 1.0, None) for y in (-2147483648, 2147483647, 2000)]
    observations = spark.createDataFrame(
        rows, "series_id string, year int, period string, value double, footnote_codes string")
    from serieslake.plans.gold import best_years
    assert best_years(observations).first().best_year == -2147483648
    assert best_years(observations, ties="latest").first().best_year == 2147483647
