"""Population jobs against a brute force over the raw documents with the standard library."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from serieslake import jobs
from tests.compare import multiset_diff, rows_of_spark

SCALES = ["sf0.01", "odd"]


def _reject(name):
    raise ValueError(name)


def _docs(base):
    return pq.read_table(f"{base}/population_docs.parquet").to_pylist()


def _parse(body):
    try:
        return True, json.loads(body, parse_constant=_reject)
    except ValueError:
        return False, None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def expected_landed(base):
    rows = []
    for d in _docs(base):
        ok, doc = _parse(d["body"])
        if not ok or not isinstance(doc, dict):
            continue
        data = doc.get("data")
        if not isinstance(data, list):
            continue
        for rec in data:
            rec = rec if isinstance(rec, dict) else {}
            rows.append((d["doc_id"], _text(rec.get("Nation")), _text(rec.get("Nation ID")),
                         _number(rec.get("Population")), _text(rec.get("Year")),
                         _text(rec.get("Nation Slug"))))
    return rows


def expected_clean(base, with_doc=False):
    fetched = {d["doc_id"]: d["fetched_at"] for d in _docs(base)}
    out = []
    for doc_id, nation, _, pop, year, _ in expected_landed(base):
        y = int(year) if year is not None and re.fullmatch(r"[+-]?[0-9]+", year) else None
        if y is not None and not -2**31 <= y < 2**31:
            y = None
        p = int(pop) if pop is not None and math.isfinite(pop) and abs(pop) < 2**63 else None
        if y is not None and p is not None and p > 0:
            out.append((y, nation, p, doc_id, fetched[doc_id]) if with_doc else (y, nation, p))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_land_population(spark, root, scale):
    base = f"{root}/{scale}"
    got = rows_of_spark(jobs.land_population(spark, base).drop("_ingest_ts"))
    a, b = multiset_diff(got, expected_landed(base))
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_clean_population(spark, root, scale):
    base = f"{root}/{scale}"
    got = rows_of_spark(jobs.clean_population(spark, base))
    a, b = multiset_diff(got, expected_clean(base))
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_population_range_stats(spark, root, scale):
    base = f"{root}/{scale}"
    sel = [p for y, n, p in expected_clean(base) if n == "United States" and 2013 <= y <= 2018]
    (mean, sd, n), = [tuple(r) for r in jobs.population_range_stats(spark, base).collect()]
    assert n == len(sel)
    if sel:
        assert mean == pytest.approx(statistics.fmean(sel), rel=1e-12)
    if len(sel) > 1:
        assert sd == pytest.approx(statistics.stdev(sel), rel=1e-9)
    else:
        assert sd is None


def expected_latest(base):
    groups = defaultdict(list)
    for y, n, p, doc, fetched in expected_clean(base, with_doc=True):
        groups[(n, y)].append((fetched, doc, p))
    out = []
    for (n, y), rows in groups.items():
        fetched, doc, p = max(rows)
        out.append((n, y, p, doc, len(rows)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_population_latest(spark, root, scale):
    base = f"{root}/{scale}"
    a, b = multiset_diff(rows_of_spark(jobs.population_latest(spark, base)),
                         expected_latest(base))
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_population_growth_rate(spark, root, scale):
    base = f"{root}/{scale}"
    latest = {(n, y): p for n, y, p, _, _ in expected_latest(base)}
    exp = [(n, y, p, latest[(n, y - 1)], float(f"{100.0 * (p / latest[(n, y - 1)] - 1):.9g}"))
           for (n, y), p in latest.items() if (n, y - 1) in latest]
    a, b = multiset_diff(rows_of_spark(jobs.population_growth_rate(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_population_stats_by_nation(spark, root, scale):
    base = f"{root}/{scale}"
    groups = defaultdict(list)
    for y, n, p in expected_clean(base):
        if 2013 <= y <= 2018:
            groups[n].append((y, p))
    got = {r["nation"]: r for r in jobs.population_stats_by_nation(spark, base).collect()}
    assert set(got) == set(groups)
    for n, rows in groups.items():
        pops = [p for _, p in rows]
        r = got[n]
        assert r["row_count"] == len(pops)
        assert r["distinct_years"] == len({y for y, _ in rows})
        assert r["mean_population"] == pytest.approx(statistics.fmean(pops), rel=1e-12)
        assert r["stddev_population"] == pytest.approx(statistics.pstdev(pops), rel=1e-6, abs=1e-6)
        if len(pops) > 1:
            assert r["stddev_sample"] == pytest.approx(statistics.stdev(pops), rel=1e-6)
        else:
            assert r["stddev_sample"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_validate_population_json(spark, root, scale):
    base = f"{root}/{scale}"
    exp = []
    for d in _docs(base):
        ok, doc = _parse(d["body"])
        has = ok and isinstance(doc, dict) and isinstance(doc.get("data"), list)
        exp.append((d["doc_id"], d["fetched_at"].replace(tzinfo=None), ok, has,
                    len(doc["data"]) if has else None))
    got = rows_of_spark(jobs.validate_population_json(spark, base))
    a, b = multiset_diff(got, exp)
    assert not a and not b, (a[:3], b[:3])
    assert any(not r[2] for r in got), "the tables hold cut-off documents"


@pytest.mark.parametrize("scale", SCALES)
def test_population_json_schema_drift(spark, root, scale):
    base = f"{root}/{scale}"
    counts = Counter()
    for d in _docs(base):
        ok, doc = _parse(d["body"])
        if ok and isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for rec in doc["data"]:
                if isinstance(rec, dict):
                    for k, v in rec.items():
                        t = ("null" if v is None else "boolean" if isinstance(v, bool) else
                             "integer" if isinstance(v, int) else "float" if isinstance(v, float)
                             else "string" if isinstance(v, str) else
                             "array" if isinstance(v, list) else "object")
                        counts[(d["doc_id"], k, t)] += 1
    exp = [(*k, n) for k, n in counts.items()]
    a, b = multiset_diff(rows_of_spark(jobs.population_json_schema_drift(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])
