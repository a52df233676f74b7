"""Acquisition operators on hand-built pages and responses (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from serieslake.functions.jsondoc import field_type_counts, inspect_document
from serieslake.plans import acquisition

PAGES = [
    (1, '<A HREF="/pub/pr/">[To Parent]</A> <A HREF="/pub/pr/pr.class">pr.class</A>'),
    (2, '<a href="?C=M;O=D">x</a> <a href="pr.series">pr.series</a> <a href="pr.class">c</a>'
        ' <a href="pr.class">c</a> <a href="/abs/pr/pr.txt">t</a>'),
    (3, "1/2/2020 12:00 AM   10 pr.data.0.Current<br>\nxpr.no _pr.no pr.last"),
    (4, "<html>Access Denied</html>"),
    (5, '<a  href="/x/pr/pr.two">spaces</a> <a href="/x/pr/pr.one" title="t">attr</a>'
        ' <A Href="/x/pr/pr.ok">ok</A> <a href="/x/PR/pr.case">case</a>'),
]


def _pages(spark):
    return spark.createDataFrame(
        [(i, "https://host/", dt.datetime(2020, 1, i), h) for i, h in PAGES],
        "page_id long, url string, fetched_at timestamp, html string")


def test_discover_listing_files(spark):
    got = sorted(tuple(r) for r in acquisition.discover_listing_files(_pages(spark)).collect())
    assert got == [
        (1, 1, 'pr.class">pr.class</A>'),
        (2, 1, "pr.class"), (2, 2, "pr.series"),
        (3, 1, "pr.data.0.Current<br>"), (3, 2, "pr.last"),
        (5, 1, 'pr.case">case</a>'), (5, 2, 'pr.ok">ok</A>'), (5, 3, 'pr.one"'),
        (5, 4, 'pr.two">spaces</a>'),
    ]


def test_extract_anchor_links_and_manifest(spark):
    links = acquisition.extract_anchor_links(_pages(spark))
    got = sorted(tuple(r) for r in links.collect())
    assert got == [(1, 1, "/pub/pr/pr.class"), (2, 1, "/abs/pr/pr.txt"), (5, 1, "/x/pr/pr.ok")]
    man = {r["link"]: r for r in acquisition.build_download_manifest(links, "https://h").collect()}
    assert man["/x/pr/pr.ok"]["url"] == "https://h/x/pr/pr.ok"
    assert man["/x/pr/pr.ok"]["file_name"] == "pr.ok"


def test_listed_names_prefer_anchors(spark):
    got = sorted(tuple(r) for r in acquisition.listed_names(_pages(spark)).collect())
    assert (1, "pr.class") in got and (2, "pr.series") in got
    assert not any(name in ("", "?C=M;O=D") for _, name in got)
    assert (3, "pr.data.0.Current") in got and (3, "pr.last") in got
    assert not any(p == 4 for p, _ in got)


RESPONSES = [
    (1, 1, "https://h/pr/pr.data.0.Current", 200, None,
     b"series_id  \tyear\tperiod\tvalue\tfootnote_codes\r\nA  \t2001\tQ01\t  1.5\t\r\n\r\n"
     b"B\t2002\tQ02\r\nC\t2003\tQ03\t2\tP\textra\r\n   \t\t\t\t\r\nD\t2004\tQ0"),
    (2, 1, "https://h/pr/pr.series", 200, None, b"x\ny\n"),
    (3, 1, "https://h/pr/pr.data.1.AllData", 503, None, b""),
    (4, 1, "https://h/pr/pr.data.1.AllData", None, "timeout", None),
    (5, 1, "https://h/pr/pr.data.1.AllData", 200, None, b""),
    (6, 1, "https://h/pr/pr.data.1.AllData", 200, None, b"h\nE\t2005\tQ04\t9\t\r"),
]


def _responses(spark):
    return spark.createDataFrame(
        [(r, p, u, dt.datetime(2021, 1, 1, 0, 0, r), s, e, c)
         for r, p, u, s, e, c in RESPONSES],
        "response_id long, page_id long, url string, fetched_at timestamp, status int, "
        "error string, content binary")


def test_parse_landed_lines(spark):
    got = sorted(tuple(r) for r in acquisition.parse_landed_lines(_responses(spark)).collect())
    assert got == [
        (1, 2, "A", "2001", "Q01", "1.5", None),
        (1, 4, "B", "2002", "Q02", None, None),
        (1, 5, "C", "2003", "Q03", "2", "P"),
        (1, 6, "", None, None, None, None),
        (1, 7, "D", "2004", "Q0", None, None),
        (6, 2, "E", "2005", "Q04", "9", "\r"),
    ]


def test_land_responses_and_latest_file(spark):
    resp = _responses(spark)
    got = {r["response_id"]: r for r in acquisition.land_responses(resp).collect()}
    assert [got[i]["outcome"] for i in range(1, 7)] == ["saved", "saved", "failed", "skipped",
                                                        "saved", "saved"]
    assert got[5]["content"] == bytearray(b"") and got[5]["byte_count"] == 0
    assert got[3]["content"] is None and got[3]["byte_count"] is None
    files = {r["file_name"]: r for r in
             acquisition.landed_files(acquisition.classify_responses(resp)).collect()}
    assert files["pr.data.1.AllData"]["response_id"] == 6


def test_json_gate_cases():
    # Made-up documents for the test.
    assert inspect_document('  {"data": [1, 2]}\n') == (True, True, True, 2)
    assert inspect_document('{"data": []}') == (True, True, True, 0)
    assert inspect_document('{"data": [1]} trailing') == (False, False, False, None)
    assert inspect_document('{"data": [1]} {"data": []}') == (False, False, False, None)
    assert inspect_document('{"data": [NaN]}') == (False, False, False, None)
    assert inspect_document('{"data": [{"a": 1}, ') == (False, False, False, None)
    assert inspect_document('{"a": 1, "a": 2}') == (True, True, False, None)
    assert inspect_document('[1, 2]') == (True, False, False, None)
    assert inspect_document('{"data": {"x": 1}}') == (True, True, False, None)
    assert inspect_document(None) == (False, False, False, None)


def test_field_type_counts():
    doc = '{"data": [{"Year": 2013, "P": 1.5, "Q": 1e3, "N": null, "S": "x", "B": true},' \
          ' {"Year": "2014", "Nation Slug": [1]}, 7]}'
    got = sorted(field_type_counts(doc))
    assert got == sorted([("Year", "integer", 1), ("P", "float", 1), ("Q", "float", 1),
                          ("N", "null", 1), ("S", "string", 1), ("B", "boolean", 1),
                          ("Year", "string", 1), ("Nation Slug", "array", 1)])
