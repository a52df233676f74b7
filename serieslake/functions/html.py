"""Patterns for reading directory-listing pages (Java regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative link targets: the lower-case text href=" and a target that does not
# start with '/', '?' or '"', running to the next '"'.
RELATIVE_HREF = r'href="([^/?"][^"]*)"'
# Plain-text file names: 'pr.' not preceded by a letter, digit or underscore,
# up to the next whitespace.
PLAIN_PR_NAME = r"(?U)(?<![\p{L}\p{N}_])pr\.\S*"
# Plain anchors: '<a href="' (letters in any case, one space) then the link then '">'.
PLAIN_ANCHOR = r'(?i)<a href="([^"]+)">'
# Whitespace-delimited tokens starting with 'pr.', cut before their first '<'.
PR_TOKEN = r"(?U)(?<!\S)(pr\.[^\s<]*)"
# One entry of a listing: date, time, size and the name, either an anchor's text
# or the run of characters up to '<' or whitespace.
LISTING_ENTRY = (r"(?U)([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{2}) (AM|PM) +"
                 r"([0-9]+) (?:<[aA](?:\s[^>]*)?>([^<]*)|([^<\s]*))")


def extract_all(c: str | Column, pattern: str, group: int = 1) -> Column:
    """All non-overlapping matches of ``pattern`` (its ``group``), in text order."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(pattern), group)
