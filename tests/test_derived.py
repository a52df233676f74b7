"""Jobs combining current values with population, label search, hierarchy and acquisition."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from serieslake import jobs
from serieslake.plans import revisions, silver
from tests.compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark
from tests.test_population import expected_latest

SCALES = ["sf0.01", "odd"]


def _current(base):
    return rows_of_duckdb(duckdb_views(base), revisions.CURRENT_VALUES_UPSERT_SQL)[1]


def _us(base):
    return {y: p for n, y, p, _, _ in expected_latest(base) if n == "United States"}


@pytest.mark.parametrize("scale", SCALES)
def test_per_capita_values(spark, root, scale):
    base = f"{root}/{scale}"
    us = _us(base)
    exp = [(s, y, v, us[y], None if v is None else float(f"{v / us[y] * 1e6:.9g}"))
           for s, y, p, v, *_ in _current(base) if p == "Q05" and y in us]
    a, b = multiset_diff(rows_of_spark(jobs.per_capita_values(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_series_vs_nation_population(spark, root, scale):
    base = f"{root}/{scale}"
    us = _us(base)
    exp = [(s, y, v, us.get(y)) for s, y, p, v, *_ in _current(base) if p == "Q01"]
    a, b = multiset_diff(rows_of_spark(jobs.series_vs_nation_population(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_series_population_correlation(spark, root, scale):
    base = f"{root}/{scale}"
    us = _us(base)
    pairs = defaultdict(list)
    for s, y, p, v, *_ in _current(base):
        if p == "Q05" and v is not None and y in us:
            pairs[s].append((v, float(us[y])))
    got = {r[0]: (r[1], r[2]) for r in jobs.series_population_correlation(spark, base).collect()}
    assert set(got) == set(pairs)
    for s, xy in pairs.items():
        n, corr = got[s]
        assert n == len(xy)
        x, y = np.array(xy).T
        if len(xy) < 3 or x.min() == x.max() or y.min() == y.max():
            assert corr is None
        else:
            assert corr == pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_search_series_by_label_folds_case(spark, root, scale):
    base = f"{root}/{scale}"
    _, desc = rows_of_duckdb(duckdb_views(base), silver.DESCRIBE_SERIES_SQL)
    exp = {(r[0], r[-1]) for r in desc if "factories" in r[-1].casefold()}
    got = rows_of_spark(jobs.search_series_by_label(spark, base))
    assert sorted(got) == sorted(exp) and len(got) == len(set(got))


def test_casefold_matches_accents_and_sharp_s(spark):
    from serieslake.plans.registry import search_series_by_label
    # Made-up labels for the test.
    df = spark.createDataFrame([("A", "ÉCOLE — Straße"), ("B", "ecole"), ("C", None)],
                               "series_id string, series_label string")
    assert {r[0] for r in search_series_by_label(df, " école ").collect()} == {"A"}
    assert {r[0] for r in search_series_by_label(df, "STRASSE").collect()} == {"A"}
    assert search_series_by_label(df, "  ").count() == 3


def _hierarchy(base):
    rows = pq.read_table(f"{base}/code_lookups.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["dim"] != "sector":
            continue
        key = (r["dim"], r["code"].strip(" "), (r["name"] or "").strip(" ") if r["name"] is not None
               else None, r["display_level"] or 0, r["selectable"], r["sort_sequence"],
               r["source_file"])
        if key not in seen:
            seen.add(key)
            out.append(key)
    out.sort(key=lambda k: (k[5], k[1], k[2] or ""))
    result, stack = [], []
    for _, code, name, level, _, seq, _ in out:
        while stack and stack[-1][1] >= level:
            stack.pop()
        path = [c for c, _ in stack] + [code]
        result.append((code, seq, name, len(stack), "/".join(path), path[0]))
        stack.append((code, level))
    return result


@pytest.mark.parametrize("scale", SCALES)
def test_sector_hierarchy_paths(spark, root, scale):
    base = f"{root}/{scale}"
    a, b = multiset_diff(rows_of_spark(jobs.sector_hierarchy_paths(spark, base)), _hierarchy(base))
    assert not a and not b, (a[:3], b[:3])


ENTRY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{2}) (AM|PM) +"
                   r"([0-9]+) (?:<[aA](?:\s[^>]*)?>([^<]*)|([^<\s]*))")


def _entries(html):
    out = {}
    for m in ENTRY.finditer(html):
        mo, d, y, h, mi, ap, size, anchor, plain = m.groups()
        hour = int(h) % 12 + (12 if ap == "PM" else 0)
        name = anchor if anchor is not None else plain
        when = dt.datetime(int(y), int(mo), int(d), hour, int(mi))
        out[name] = min(out.get(name, (when, int(size))), (when, int(size)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_listing_file_changes(spark, root, scale):
    base = f"{root}/{scale}"
    pages = sorted(pq.read_table(f"{base}/listing_pages.parquet").to_pylist(),
                   key=lambda p: (p["fetched_at"], p["page_id"]))
    exp, prev = [], None
    for p in pages:
        cur = _entries(p["html"])
        if not cur:
            continue
        for name, (when, size) in cur.items():
            if prev is None or name not in prev:
                exp.append((p["page_id"], name, "new", when, size))
            elif prev[name] != (when, size):
                exp.append((p["page_id"], name, "modified", when, size))
        for name in (prev or {}):
            if name not in cur:
                exp.append((p["page_id"], name, "removed", None, None))
        prev = cur
    a, b = multiset_diff(rows_of_spark(jobs.listing_file_changes(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_acquire_and_land(spark, root, scale):
    base = f"{root}/{scale}"
    pages = pq.read_table(f"{base}/listing_pages.parquet").to_pylist()
    resp = pq.read_table(f"{base}/fetch_responses.parquet").to_pylist()
    exp = []
    for p in pages:
        anchors = re.findall(r'<a href="([^"]+)">', p["html"], flags=re.I)
        if anchors:
            names = [t.rsplit("/", 1)[-1] for t in anchors
                     if not t.endswith("/") and not t.startswith("?")]
        else:
            names = [t.split("<", 1)[0] for t in re.findall(r"(?<!\S)pr\.\S*", p["html"])]
        for name in dict.fromkeys(names):
            tries = [r for r in resp if r["page_id"] == p["page_id"]
                     and r["url"].endswith("/" + name)]
            outs = ["skipped" if r["error"] is not None else
                    "failed" if r["status"] != 200 else "saved" for r in tries]
            outcome = next((o for o in ["saved", "failed", "skipped"] if o in outs),
                           "not_attempted")
            saved = [r for r, o in zip(tries, outs) if o == "saved"]
            size = (len(max(saved, key=lambda r: (r["fetched_at"], r["response_id"]))["content"]
                        or b"") if saved else None)
            exp.append((p["page_id"], name, len(tries), outcome, size))
    a, b = multiset_diff(rows_of_spark(jobs.acquire_and_land(spark, base)), exp)
    assert not a and not b, (a[:3], b[:3])
