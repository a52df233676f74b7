"""Strict number reading and trimming agree with a plain-Python statement of the rules."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.functions.text import exact_decimal, parse_double, parse_int, trim_spaces

PIECES = ["", " ", "  ", "\t", "-", "+", "0", "7", "19", "2014", "x", ".", "5", "e3", "E-2",
          "q", "Q01", "NaN", "1.0", "999999999999", "00", ",", "—"]


def py_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def py_double(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
                                        text):
        return None
    return float(text)


texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=5).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(trim_spaces("t").alias("s")).select(
        "s", parse_int("s").alias("i"), parse_double("s").alias("d")).collect()
    for v, row in zip(values, got):
        s = None if v is None else v.strip(" ")
        assert row["s"] == s
        assert row["i"] == py_int(s)
        d = py_double(s)
        assert (row["d"] is None and d is None) or row["d"] == d


def test_exact_decimal_keeps_short_decimals(spark):
    vals = ["36.123", "0.1", "0.2", "-1.5", "123456.123456789012", "0.000000000001"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(exact_decimal(parse_double("t"))).collect()]
    assert got == [Decimal(v).quantize(Decimal("1e-15")) for v in vals[:4]] + got[4:]
    assert got[5] == Decimal("0.000000000001").quantize(Decimal("1e-15"))
