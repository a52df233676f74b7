"""Line-level checks and sketches over landed observation lines.

Counts that need "distinct X per group" are written as two grouped
aggregations (first by group and X, then by group), both combined on the map
side, instead of collecting X per group.  Approximate answers use Spark's
sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.text import trim_spaces
from serieslake.operators.calendar import PERIODS
from serieslake.plans.silver import CLEAN_LINES_SQL

KEY = ["series_id", "year", "period"]
CONTENT = ["release_id", "series_id", "year", "period", "value", "footnote_codes"]


def duplicate_observation_keys(lines: DataFrame) -> DataFrame:
    """Keys occurring on more than one line of the same release, flagging conflicts."""
    per_value = lines.groupBy("release_id", *KEY, "value").agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.groupBy("release_id", *KEY).agg(
        F.sum("_n").cast("long").alias("line_count"),
        F.count("value").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("_has_null"))
    conflicting = (F.col("distinct_values") > 1) | (F.col("_has_null") & (F.col("distinct_values") > 0))
    return (out.filter(F.col("line_count") > 1)
            .select("release_id", *KEY, "line_count", "distinct_values",
                    conflicting.alias("conflicting")))


def exact_duplicate_lines(series_values: DataFrame) -> DataFrame:
    """Groups of raw lines with identical content in one release, and their line ids."""
    per_id = series_values.groupBy(*CONTENT, "line_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per_id.groupBy(*CONTENT).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_line_ids"),
        F.min("line_id").alias("first_line_id"))
    return out.filter(F.col("copies") > 1)


def footnote_frequency(observations: DataFrame) -> DataFrame:
    """Lines and distinct series carrying each footnote code character."""
    codes = F.array_distinct(F.filter(F.split(F.col("footnote_codes"), "", -1),
                                      lambda ch: ~ch.isin(" ", ",", "")))
    per = (observations.filter(F.col("footnote_codes").isNotNull())
           .select("series_id", F.explode(codes).alias("code")))
    per_series = per.groupBy("code", "series_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_series.groupBy("code").agg(F.sum("_n").cast("long").alias("line_count"),
                                          F.count(F.lit(1)).alias("series_count"))


def approx_value_quantiles_by_measure(current: DataFrame, registry_current: DataFrame,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current values per measure."""
    vals = current.filter(F.col("period").isin(*PERIODS) & F.col("value").isNotNull())
    joined = vals.join(registry_current.select("series_id", "measure_code"), "series_id")
    out = joined.groupBy("measure_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return out.select("measure_code", "n", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_distinct_series_per_release(series_values: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Lines per release and an estimate of its distinct trimmed series ids."""
    sid = trim_spaces("series_id")
    sid = F.when(sid != "", sid)
    return series_values.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(sid, rsd).cast("double").alias("approx_series"))


def approx_heavy_series(series_values: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Series holding at least ``min_share`` of all landed lines.

    Counts are combined on the map side per series, so the shuffle carries at
    most one row per series and partition; the total is a scalar subquery.
    """
    sid = trim_spaces("series_id")
    total = series_values.agg(F.count(F.lit(1))).scalar()
    per = (series_values.select(F.when(sid != "", sid).alias("series_id"))
           .filter(F.col("series_id").isNotNull())
           .groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")))
    share = F.col("_n") / total
    return (per.filter(share >= F.lit(min_share))
            .select("series_id", F.col("_n").cast("double").alias("approx_lines"),
                    share.alias("share")))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

DUPLICATE_OBSERVATION_KEYS_SQL = f"""
SELECT release_id, series_id, year, period, count(*) AS line_count,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) > 1 OR (count(value) < count(*) AND count(DISTINCT value) > 0)
         AS conflicting
FROM ({CLEAN_LINES_SQL}) c
GROUP BY release_id, series_id, year, period
HAVING count(*) > 1
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT release_id, series_id, year, period, value, footnote_codes, count(*) AS copies,
       count(DISTINCT line_id) AS distinct_line_ids, min(line_id) AS first_line_id
FROM series_values
GROUP BY release_id, series_id, year, period, value, footnote_codes
HAVING count(*) > 1
"""

FOOTNOTE_FREQUENCY_SQL = f"""
WITH per_line AS (
  SELECT series_id,
         list_distinct(list_filter(string_split(footnote_codes, ''),
                                   lambda ch: ch NOT IN (' ', ',', ''))) AS codes
  FROM ({CLEAN_LINES_SQL}) c WHERE footnote_codes IS NOT NULL)
SELECT code, count(*) AS line_count, count(DISTINCT series_id) AS series_count
FROM (SELECT series_id, unnest(codes) AS code FROM per_line) t
GROUP BY code
"""
