"""Top row per group.

``ties="earliest"`` and ``"latest"`` pick exactly one row per group with a
struct ``max`` aggregate (partial-aggregated, skew-safe).  ``ties="all"`` keeps
every row equal to the group's best, found with the same aggregate and an
equi-join back on (group keys, best metric).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str], metric: str, tiebreak: str,
                  ties: str = "earliest", carry: list[str] | None = None) -> DataFrame:
    """Rows with the largest ``metric`` per ``keys``; NULL metrics rank below numbers.

    ``tiebreak`` orders equal metrics: ``earliest`` keeps its smallest value,
    ``latest`` its largest, ``all`` keeps every tied row.
    """
    carry = [c for c in (carry or []) if c not in (metric, tiebreak)]
    if ties in ("earliest", "latest"):
        # As a long, so that the smallest int can be negated.
        tb = -F.col(tiebreak).cast("long") if ties == "earliest" else F.col(tiebreak)
        best = df.groupBy(*keys).agg(F.max(F.struct(
            F.col(metric).alias("_m"), tb.alias("_t"), F.col(tiebreak).alias(tiebreak),
            F.col(metric).alias(metric), *[F.col(c) for c in carry])).alias("_w"))
        return best.select(*keys, F.col(f"_w.{tiebreak}").alias(tiebreak),
                           F.col(f"_w.{metric}").alias(metric),
                           *[F.col(f"_w.{c}").alias(c) for c in carry])
    if ties == "all":
        best = df.groupBy(*keys).agg(F.max(F.struct(
            F.col(metric).isNotNull().alias("_n"), F.col(metric).alias("_m"))).alias("_w"))
        best = best.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           F.col("_w._m").alias("_best"))
        cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
        cond.append(F.col(metric).eqNullSafe(F.col("_best")))
        return (df.join(best, cond, "inner")
                .select(*keys, tiebreak, metric, *carry))
    raise ValueError(f"unknown ties mode {ties!r}")
