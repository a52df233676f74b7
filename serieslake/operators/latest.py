"""Latest-value selection per key, with map-side combining.

Picking "the row with the greatest ordering tuple" is written as ``max`` over a
struct whose leading fields are the ordering.  That is an ordinary aggregate,
so Spark combines it partially before the shuffle: a key that holds a third of
all rows collapses on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_row(order: list[str | Column], carry: list[str]) -> Column:
    """Aggregate giving the struct of the row greatest in ``order``, with ``carry`` fields."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                          *[F.col(c).alias(c) for c in carry]))


def least_row(order: list[str | Column], carry: list[str]) -> Column:
    """Aggregate giving the struct of the row least in ``order``, with ``carry`` fields."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                          *[F.col(c).alias(c) for c in carry]))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   carry: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys`` with the ``carry`` columns of the row greatest in ``order``.

    Struct comparison is field by field with NULL lowest; ``order`` fields should
    be non-NULL for a total order.  ``extra`` adds named aggregates of the group.
    """
    extra = extra or {}
    out = df.groupBy(*keys).agg(greatest_row(order, carry).alias("_w"),
                                *[agg.alias(name) for name, agg in extra.items()])
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carry], *extra.keys())
