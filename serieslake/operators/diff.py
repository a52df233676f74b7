"""Multiset difference of two DataFrames with the same columns.

Rows compare on all columns with NULL equal to NULL.  For every distinct row, the side
holding more copies is reported with its surplus.  Forms that add doubles up in another
order differ in their last digits; with a tolerance, what is left of both sides is paired
where its doubles are close.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def surplus_rows(left: DataFrame, right: DataFrame, left_name: str = "left",
                 right_name: str = "right", tolerance: float | None = None) -> DataFrame:
    """(side, row_json, surplus) for every row one side holds more often than the other.

    Each side is counted per distinct row (partial-aggregated), then the two counts are
    added up with opposite signs.  With ``tolerance``, two doubles are equal when they differ
    by that share of the larger magnitude at most.
    """
    cols = left.columns
    counted = [df.select(*cols).groupBy(*cols).agg((sign * F.count(F.lit(1))).alias("_d"))
               for df, sign in ((left, 1), (right, -1))]
    both = counted[0].unionByName(counted[1]).groupBy(*cols).agg(
        F.sum("_d").alias("_d"), F.sum(F.greatest("_d", F.lit(0))).alias("_l"))
    row = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json")
    doubles = [f.name for f in left.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    if tolerance is None or not doubles:
        diff = both.select(row, "_d")
    else:
        rest = [F.col(c) for c in cols if c not in doubles] + [F.col(c).isNull() for c in doubles]
        both = both.select(
            F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(rest)])).alias("_same"), row,
            F.array_compact(F.array(*[F.col(c).cast("double") for c in doubles])).alias("_numbers"), "_l", "_d")
        # Only where both sides have rows over can closeness bring more of them together.
        open_groups = both.groupBy("_same").agg(F.max("_d").alias("_most"), F.min("_d").alias("_least")).filter(
            "_most > 0 AND _least < 0")
        diff = both.join(open_groups, "_same", "left_anti").select("row_json", "_d").unionByName(
            both.join(open_groups, "_same", "left_semi").groupBy("_same").applyInPandas(
                lambda rows: _pair_close(rows, tolerance), "row_json string, _d long"))
    return diff.filter("_d <> 0").select(
        F.when(F.col("_d") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        "row_json", F.abs("_d").alias("surplus"))


def _pair_close(rows: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Rows that stay without a partner, of rows that differ in their doubles only.

    Rows are taken in rising order, and each is paired with the smallest one still waiting
    on the other side, which leaves the fewest over.
    """
    close = lambda a, b: a == b or abs(a - b) <= tolerance * max(abs(a), abs(b))
    waiting, left_over = {1: deque(), -1: deque()}, []
    each = list(zip(map(tuple, rows["_numbers"]), rows["row_json"], rows["_l"].tolist(), rows["_d"].tolist(), strict=True))
    sides = [(n, text, left) for n, text, left, _ in each] + [(n, text, d - left) for n, text, left, d in each]
    for numbers, text, count in sorted(s for s in sides if s[2]):
        side, others = (1 if count > 0 else -1), waiting[-1 if count > 0 else 1]
        while others and numbers and not close(others[0][0][0], numbers[0]):
            left_over.append(others.popleft())
        for other in list(others):
            if count and all(map(close, other[0], numbers)):
                paired = min(abs(count), abs(other[2]))
                count, other[2] = count - side * paired, other[2] + side * paired
        waiting[-side] = deque(o for o in others if o[2])
        if count:
            waiting[side].append([numbers, text, count])
    left_over += [*waiting[1], *waiting[-1]]
    return pd.DataFrame([r[1:] for r in left_over], columns=["row_json", "_d"])
