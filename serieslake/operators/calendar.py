"""Calendar arithmetic on (year, period) keys.

Quarters 'Q01'-'Q04' map to a running quarter number ``year * 4 + q - 1``, so
"the previous calendar quarter" and "the four quarters ending here" become
range frames over one integer, and gaps are handled exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period codes: the four quarters, then the annual average.
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
ANNUAL = "Q05"
PERIODS = QUARTERS + [ANNUAL]


def quarter_number(period: str | Column) -> Column:
    """1-4 for the exact codes 'Q01'-'Q04', else NULL."""
    p = F.col(period) if isinstance(period, str) else period
    return (F.when(p == "Q01", 1).when(p == "Q02", 2).when(p == "Q03", 3)
            .when(p == "Q04", 4))


def quarter_index(year: str | Column, period: str | Column) -> Column:
    """Running quarter number; consecutive calendar quarters differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    return y.cast("long") * 4 + quarter_number(period) - 1


def index_to_year(idx: str | Column) -> Column:
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.floor(i / 4).cast("int")


def index_to_period(idx: str | Column) -> Column:
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.concat(F.lit("Q0"), (F.pmod(i, F.lit(4)) + 1).cast("string"))
