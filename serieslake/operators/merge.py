"""Fold new batches into a table with one row for each key.

Each row carries ``best``, the greatest struct among the key's lines, and ``n``, a count.
Both can be put together from parts, so a merge reads only batches that the table has not
seen, and rewrites only the parts of the table that hold their keys.  The table remembers
its batches; merging one again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.sources.tables import PartedTable


def merge_batches(table: PartedTable, batches: DataFrame, rows_of: Callable[[DataFrame], DataFrame],
                  key: list[str]) -> DataFrame:
    """Bring ``table`` up to date with ``batches`` and return all of its rows.

    ``batches`` describes every batch there is, one row each.  ``rows_of`` turns the rows of
    new batches into the table's rows: its part column, ``key``, ``best`` and ``n``.  When a
    batch that was merged is gone or described otherwise now, the table is built anew.
    """
    batches = batches.persist()  # a few numbers for each batch
    seen = table.side("batches")
    if seen is not None and seen.subtract(batches).head(1):
        seen = None
    new = batches if seen is None else batches.subtract(seen)
    if seen is not None and not new.head(1):
        return table.read()
    fresh, parts = rows_of(new), None
    if seen is not None:
        fresh = fresh.persist()  # serves the list of parts and the merge
        parts = [r[0] for r in fresh.select(table.column).distinct().collect()]
        fresh_and_old = table.read(parts).unionByName(fresh)
        merged = fresh_and_old.groupBy(table.column, *key).agg(F.max("best").alias("best"), F.sum("n").alias("n"))
        table.replace(merged, parts, batches=batches)
        fresh.unpersist()
    else:
        table.replace(fresh, None, batches=batches)
    return table.read()
