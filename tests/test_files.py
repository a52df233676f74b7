"""Ingest from landed files agrees with parsing the same bodies in place."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import acquisition
from serieslake.sources.raw import read_raw
from tests.compare import multiset_diff, rows_of_spark

SCALES = ["sf0.01", "odd"]


def _winners(spark, base):
    classified = acquisition.classify_responses(read_raw(spark, base, "fetch_responses"))
    return acquisition.landed_files(classified)


@pytest.mark.parametrize("scale", SCALES)
def test_fetched_data_files_round_trip(spark, root, scale):
    base = f"{root}/{scale}"
    win = _winners(spark, base).select("response_id", F.col("file_name").alias("_source_file"))
    parsed = acquisition.parse_landed_lines(read_raw(spark, base, "fetch_responses"))
    exp = (parsed.join(win, "response_id")
           .select("series_id", "year", "period", "value", "footnote_codes", "_source_file"))
    got = jobs.land_fetched_observations(spark, base).drop("_ingest_ts")
    a, b = multiset_diff(rows_of_spark(got), rows_of_spark(exp))
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_fetched_lookups_bind_by_position(spark, root, scale):
    base = f"{root}/{scale}"
    bodies = {r["file_name"]: bytes(r["content"]).decode("utf-8")
              for r in _winners(spark, base).collect()}
    exp = []
    for dim in ["sector", "class", "measure", "duration", "seasonal"]:
        lines = [ln for ln in bodies[f"pr.{dim}"].replace("\r\n", "\n").split("\n") if ln][1:]
        for ln in lines:
            f = ln.split("\t") + [None]
            exp.append((dim, None if f[0] == "" else f[0].strip(" "),
                        None if f[1] in ("", None) else f[1].strip(" "), f"pr.{dim}"))
    got = jobs.land_fetched_lookups(spark, base).drop("_ingest_ts")
    a, b = multiset_diff(rows_of_spark(got), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_population_files_equal_in_table_landing(spark, root, scale):
    base = f"{root}/{scale}"
    got = jobs.land_population_files(spark, base).drop("_source_file", "_ingest_ts")
    exp = jobs.land_population(spark, base).drop("_ingest_ts")
    a, b = multiset_diff(rows_of_spark(got), rows_of_spark(exp))
    assert not a and not b, (a[:3], b[:3])
    docs = pq.read_table(f"{base}/population_docs.parquet").num_rows
    assert got.select("doc_id").distinct().count() < docs


def test_landed_bytes_are_exact_and_latest(spark, root):
    import tempfile
    base = f"{root}/sf0.01"
    responses = read_raw(spark, base, "fetch_responses")
    landing = tempfile.mkdtemp(prefix="serieslake-test-") + "/files"
    acquisition.write_landed_bytes(_winners(spark, base), landing)
    got = {r["file_name"]: (r["response_id"], bytes(r["content"]))
           for r in spark.read.parquet(landing).collect()}
    rows = pq.read_table(f"{base}/fetch_responses.parquet").to_pylist()
    saved = [r for r in rows if r["error"] is None and r["status"] == 200]
    exp = {}
    for r in saved:
        name = r["url"].rsplit("/", 1)[-1]
        if name not in exp or (r["fetched_at"], r["response_id"]) > exp[name][0]:
            exp[name] = ((r["fetched_at"], r["response_id"]), r["response_id"], r["content"] or b"")
    assert got == {n: (rid, c) for n, (_, rid, c) in exp.items()}
    assert responses.count() > len(got)
