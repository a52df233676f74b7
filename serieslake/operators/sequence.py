"""Consecutive numbers and running totals over rows in a global order, computed in parallel.

The rows are range-partitioned and sorted by the order (a distributed sort).
``monotonically_increasing_id`` then gives each row its partition number (the
high bits) and its position inside the partition (the low bits).  Counting
rows per partition gives a table with one row per partition, whose running
sum is each partition's offset; a row's number is its partition's offset plus
its position.  The numbered rows are checkpointed to the shared checkpoint
folder first, so both uses see the same ids.  No task ever holds the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.session import shared_dir

_POSITION_BITS = 33


def with_sequence(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """``df`` with a 0-based consecutive number ``name`` following ``order`` (a total order)."""
    shared_dir(df.sparkSession)
    ids = (df.repartitionByRange(*order).sortWithinPartitions(*order)
           .withColumn("_id", F.monotonically_increasing_id())
           .checkpoint())
    part = F.shiftright(F.col("_id"), _POSITION_BITS)
    pos = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small, so a running sum over it is cheap.
    offsets = counts.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, ["_off"])
    return (ids.withColumn("_part", part).withColumn("_pos", pos)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_off", "_id"))


def with_running_totals(df: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over all rows up to this one.

    ``order`` should be a total order.  Each partition of the sorted rows adds up its own;
    the totals of the partitions before it are added to that.
    """
    shared_dir(df.sparkSession)
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_id", F.monotonically_increasing_id())
            .checkpoint().withColumn("_part", F.shiftright(F.col("_id"), _POSITION_BITS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values])  # one row per partition
    offsets = sums.select("_part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    own = Window.partitionBy("_part").orderBy("_id")
    return rows.join(F.broadcast(offsets), "_part").withColumns(
        {v: F.coalesce(F.sum(v).over(own), F.lit(0)) + F.col(f"_before_{v}") for v in values}).select(*df.columns)
