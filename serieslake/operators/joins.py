"""Join helpers: size-checked broadcast and code decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is broadcast explicitly.  Beyond it the
# join is left to the planner (sort-merge, or an adaptive broadcast when the
# runtime size turns out small).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on large inputs.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def decode(df: DataFrame, lookup: DataFrame, code_col: str, name_col: str,
           lookup_code: str = "code", lookup_name: str = "name",
           bounded: bool = False) -> DataFrame:
    """Left-join a code lookup; unknown or NULL codes give a NULL name.

    Matching is exact on text, so '01' does not match '1'; a code listed k times
    multiplies the row k times.  ``bounded`` says the lookup's size was already
    checked (and hinted) by the caller.
    """
    dim = lookup.select(F.col(lookup_code).alias("_code"), F.col(lookup_name).alias(name_col))
    dim = dim if bounded else broadcast_if_bounded(dim)
    return (df.join(dim, F.col(code_col) == F.col("_code"), "left")
            .drop("_code"))
