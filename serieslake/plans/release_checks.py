"""Checks of whole releases: what a load kept, how complete a file is, what it no longer carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.text import parse_int
from serieslake.operators.calendar import QUARTERS, quarter_index
from serieslake.operators.joins import broadcast_if_bounded
from serieslake.operators.sequence import with_running_totals
from serieslake.plans.revisions import CURRENT_VALUES_UPSERT_SQL, KEY
from serieslake.plans.registry import REGISTRY_CURRENT_UPSERT_SQL
from serieslake.plans.silver import CLEAN_LINES_SQL, TYPED_LINES_SQL, observation_rules, typed_observations


def load_audit(landed: DataFrame) -> DataFrame:
    """Per release: lines read, written and dropped, lines breaking each drop rule, and NULL values written.

    A line that breaks several rules counts for each of them.
    """
    rules = [r for r in observation_rules() if r.action == "drop"]
    passes = rules[0].passes()
    for rule in rules[1:]:
        passes = passes & rule.passes()
    return typed_observations(landed, keep=["release_id"]).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(passes).alias("lines_written"),
        F.count_if(~passes).alias("lines_dropped"),
        *[F.count_if(~r.passes()).alias(r.name.replace("valid_", "bad_")) for r in rules],
        F.count_if(passes & F.col("value").isNull()).alias("null_values"))


def withdrawn_observations(current: DataFrame, releases: DataFrame, series_values: DataFrame,
                           whole: str = "full") -> DataFrame:
    """Current values that a later full release no longer carries.

    A release of kind ``whole`` states the complete history, so a key that it lacks was
    withdrawn.  Releases without lines don't count.  Full releases are numbered in the order
    of publication; the first one after a key's current release is the next number.
    """
    landed = releases.join(series_values.select("release_id").distinct(), "release_id", "left_semi")
    is_full = F.col("release_kind").eqNullSafe(whole)
    numbered = with_running_totals(
        landed.select("release_id", "published_at", is_full.alias("is_full"), is_full.cast("long").alias("full")),
        ["published_at", "release_id"], ["full"])
    number_of_all = numbered.agg(F.max("full")).scalar()
    following = numbered.filter("is_full").select(
        (F.col("full") - 1).alias("full"), F.col("release_id").alias("withdrawn_release_id"),
        F.col("published_at").alias("withdrawn_at"))
    outdated = numbered.select("release_id", "full").join(broadcast_if_bounded(following), "full").select(
        "release_id", "withdrawn_release_id", "withdrawn_at",
        (number_of_all - F.col("full")).cast("long").alias("missed_releases"))
    return current.join(broadcast_if_bounded(outdated), "release_id").select(
        *KEY, "value", "release_id", "published_at", "withdrawn_release_id", "withdrawn_at", "missed_releases")


def release_completeness(lines: DataFrame, releases: DataFrame, registry_current: DataFrame) -> DataFrame:
    """Per release, the share of registered series and of expected quarterly keys that it carries.

    A key is expected when it lies in its series' registered span and in the release's own
    range of quarters.  Expected keys are counted without listing them: the number of span
    quarters up to any quarter follows from how many spans have begun and ended by then, and
    from the sums of their first and last quarters.
    """
    spans = registry_current.select(
        "series_id", quarter_index(parse_int("begin_year"), F.col("begin_period")).alias("begin"),
        quarter_index(parse_int("end_year"), F.col("end_period")).alias("end")).filter("begin <= end")
    held = lines.filter(F.col("period").isin(*QUARTERS)).select(
        "release_id", "series_id", quarter_index("year", "period").alias("q")).distinct()
    ranges = held.groupBy("release_id").agg(F.min("q").alias("low"), F.max("q").alias("high"))

    carried = held.join(broadcast_if_bounded(spans), "series_id").filter(F.col("q").between(F.col("begin"), F.col("end")))
    carried = carried.groupBy("release_id", "series_id").agg(F.count(F.lit(1)).alias("keys")).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("carried_series"), F.sum("keys").alias("carried_keys"))

    # Spans that begin or have ended, and the sums of these quarters, up to each point asked for.
    none = [F.lit(0).cast("long").alias(c) for c in ("begun", "begins", "ended", "ends")]
    one, after = F.lit(1).cast("long"), F.col("end") + 1
    events = spans.select(F.explode(F.array(
        F.struct(F.col("begin").alias("q"), one.alias("begun"), F.col("begin").alias("begins"), *none[2:]),
        F.struct(after.alias("q"), *none[:2], one.alias("ended"), after.alias("ends")))).alias("e")).groupBy("e.q").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("begun", "begins", "ended", "ends")])
    asked = ranges.select(F.explode(F.array("high", "low", F.col("low") - 1)).alias("q")).distinct()
    totals = with_running_totals(
        events.withColumn("asked", F.lit(0)).unionByName(asked.select("q", *none, F.lit(1).alias("asked"))),
        ["q", "asked"], ["begun", "begins", "ended", "ends"]).filter("asked = 1").drop("asked")
    covered = (F.col("q") + 1) * (F.col("begun") - F.col("ended")) - F.col("begins") + F.col("ends")
    totals = totals.select("q", "begun", "ended", covered.alias("covered"))
    expected = ranges.withColumn("before", F.col("low") - 1)
    for name in ("high", "low", "before"):
        expected = expected.join(broadcast_if_bounded(totals.select(
            F.col("q").alias(name), F.struct("begun", "ended", "covered").alias(f"at_{name}"))), name)
    expected = expected.select(
        "release_id", (F.col("at_high.begun") - F.col("at_low.ended")).alias("expected_series"),
        (F.col("at_high.covered") - F.col("at_before.covered")).alias("expected_keys"))

    counts = ["expected_series", "carried_series", "expected_keys", "carried_keys"]
    out = releases.select("release_id").join(expected, "release_id", "left").join(carried, "release_id", "left").fillna(0, counts)
    share = lambda part: (F.col(f"carried_{part}") / F.nullif(F.col(f"expected_{part}"), F.lit(0))).alias(
        "series_share" if part == "series" else "key_share")
    return out.select("release_id", "expected_series", "carried_series", share("series"),
                      "expected_keys", "carried_keys", share("keys"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

LOAD_AUDIT_SQL = f"""
SELECT release_id, count(*) AS lines_read,
       count(*) FILTER (WHERE good) AS lines_written, count(*) FILTER (WHERE NOT good) AS lines_dropped,
       count(*) FILTER (WHERE coalesce(series_id, '') = '') AS bad_series_id,
       count(*) FILTER (WHERE year IS NULL) AS bad_year,
       count(*) FILTER (WHERE coalesce(period, '') = '') AS bad_period,
       count(*) FILTER (WHERE good AND value IS NULL) AS null_values
FROM (SELECT *, coalesce(series_id <> '' AND year IS NOT NULL AND period <> '', false) AS good
      FROM ({TYPED_LINES_SQL}) t) u
GROUP BY release_id
"""

WITHDRAWN_OBSERVATIONS_SQL = f"""
WITH whole AS (SELECT * FROM releases r WHERE release_kind = 'full'
                 AND EXISTS (SELECT 1 FROM series_values v WHERE v.release_id = r.release_id))
SELECT c.series_id, c.year, c.period, c.value, c.release_id, c.published_at,
       arg_min(w.release_id, (w.published_at, w.release_id)) AS withdrawn_release_id,
       min(w.published_at) AS withdrawn_at, count(*) AS missed_releases
FROM ({CURRENT_VALUES_UPSERT_SQL}) c
JOIN whole w ON (w.published_at, w.release_id) > (c.published_at, c.release_id)
GROUP BY ALL
"""

# Lists every expected quarter of every series, which is slow but plain.
RELEASE_COMPLETENESS_SQL = f"""
WITH k AS (SELECT DISTINCT release_id, series_id, CAST(year AS BIGINT) * 4 + CAST(substr(period, 3) AS INTEGER) - 1 AS q
           FROM ({CLEAN_LINES_SQL}) c WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')),
n AS (SELECT series_id, TRY_CAST(begin_year AS BIGINT) * 4 + CAST(substr(begin_period, 3) AS INTEGER) - 1 AS b,
             TRY_CAST(end_year AS BIGINT) * 4 + CAST(substr(end_period, 3) AS INTEGER) - 1 AS e
      FROM ({REGISTRY_CURRENT_UPSERT_SQL}) g
      WHERE begin_period IN ('Q01', 'Q02', 'Q03', 'Q04') AND end_period IN ('Q01', 'Q02', 'Q03', 'Q04')
        AND regexp_full_match(begin_year, '[+-]?[0-9]+') AND regexp_full_match(end_year, '[+-]?[0-9]+')),
x AS (SELECT series_id, unnest(generate_series(b, e)) AS q FROM n WHERE b <= e),
r AS (SELECT release_id, min(q) AS lo, max(q) AS hi FROM k GROUP BY release_id),
d AS (SELECT r.release_id, count(DISTINCT x.series_id) AS es, count(*) AS ek, count(DISTINCT k.series_id) AS cs, count(k.q) AS ck
      FROM r JOIN x ON x.q BETWEEN r.lo AND r.hi
      LEFT JOIN k ON k.release_id = r.release_id AND k.series_id = x.series_id AND k.q = x.q
      GROUP BY r.release_id)
SELECT release_id, coalesce(es, 0) AS expected_series, coalesce(cs, 0) AS carried_series, cs / es AS series_share,
       coalesce(ek, 0) AS expected_keys, coalesce(ck, 0) AS carried_keys, ck / ek AS key_share
FROM releases LEFT JOIN d USING (release_id)
"""
