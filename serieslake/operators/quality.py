"""Named data-quality rules ("expectations") as DataFrame operators.

A rule is a named row predicate with an action: ``drop`` removes violating rows,
``warn`` keeps them and only counts them.  A NULL predicate counts as a
violation.  Counting is one aggregate pass (``count_if`` per rule) and is
partial-aggregated on the map side, so it costs one tiny shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    dataset: str
    name: str
    predicate: Column
    action: str = "drop"  # "drop" or "warn"

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def not_null(c: str) -> Column:
    return F.col(c).isNotNull()


def non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def positive(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) > F.lit(0))


def enforce(df: DataFrame, rules: list[Rule], observation: Observation | None = None) -> DataFrame:
    """Keep rows that pass every drop rule; warn rules never remove rows.

    When an ``Observation`` is given, violations of every rule are counted while
    the data flows (read the observation after an action has run).
    """
    if observation is not None:
        df = df.observe(observation, *[F.count_if(~r.passes()).alias(r.name) for r in rules])
    drops = [r.passes() for r in rules if r.action == "drop"]
    if not drops:
        return df
    cond = drops[0]
    for c in drops[1:]:
        cond = cond & c
    return df.filter(cond)


def rejected(df: DataFrame, rules: list[Rule], reasons_col: str = "reasons") -> DataFrame:
    """Rows that some drop rule rejects, with the failing rule names in rule order."""
    drops = [r for r in rules if r.action == "drop"]
    reasons = F.filter(
        F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in drops]),
        lambda x: x.isNotNull())
    return df.withColumn(reasons_col, reasons).filter(F.size(reasons_col) > 0)


def rule_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(dataset, rule, action, passed, failed), counted over all input rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.dataset).alias("dataset"), F.lit(r.name).alias("rule"),
                        F.lit(r.action).alias("action"),
                        F.col(f"_p{i}").alias("passed"),
                        (F.col("_total") - F.col(f"_p{i}")).alias("failed"))
               for i, r in enumerate(rules)]
    return counts.select(F.inline(F.array(*entries)))
