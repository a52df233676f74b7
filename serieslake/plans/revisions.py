"""Release-aware views of the observations: current values, history and revisions.

Every landed line belongs to a release (a published data file).  A key
``(series_id, year, period)`` may appear in many releases; inside one release
the line with the highest ``line_no`` (then ``line_id``) states its value.
Releases are ordered by publication (``published_at``, then ``release_id``),
never by landing time, so a file that lands late cannot overwrite a newer one.

All selections are ``max``/``min`` over structs, which Spark combines on the
map side; per-key windows only ever see one row per release holding the key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.joins import broadcast_if_bounded
from serieslake.operators.latest import greatest_row, least_row
from serieslake.operators.merge import merge_batches
from serieslake.plans.silver import CLEAN_LINES_SQL as _CLEAN_LINES_SQL
from serieslake.sources.tables import PartedTable

KEY = ["series_id", "year", "period"]
CURRENT_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "release_id",
                   "published_at", "versions"]


def observations_with_release(clean_lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Clean typed lines (carrying release_id, line_no, line_id) with their release's times."""
    rel = broadcast_if_bounded(releases.select("release_id", "published_at",
                                               F.col("landed_at").alias("release_landed_at")))
    return clean_lines.join(rel, "release_id", "inner")


def release_values(lines: DataFrame) -> DataFrame:
    """One row per key and release: the value of that release's winning line."""
    out = lines.groupBy(*KEY, "release_id", "published_at").agg(
        greatest_row(["line_no", "line_id"], ["value", "footnote_codes"]).alias("_w"))
    return out.select(*KEY, "release_id", "published_at",
                      F.col("_w.value").alias("value"),
                      F.col("_w.footnote_codes").alias("footnote_codes"))


def _preliminary(footnote: Column) -> Column:
    return F.coalesce(footnote.contains("P"), F.lit(False))


def current_values(lines: DataFrame, with_preliminary: bool = False) -> DataFrame:
    """One row per key: the line of the last release in publication order holding it.

    ``versions`` counts distinct releases holding the key.  Merging a release
    twice changes nothing.

    The winner is the greatest (published_at, release_id, line_no, line_id) -
    the last release's last line - found in one grouped ``max`` combined on the
    map side, so the lines are shuffled once.  The release count is the size of
    the key's set of release ids, which holds at most one entry per published
    release whatever the data volume.  ``with_preliminary`` adds
    ``preliminary_releases``, which needs each release's own winning line and
    so goes through per-release values first.
    """
    if with_preliminary:
        return _current_from_release_values(release_values(lines))
    out = lines.groupBy(*KEY).agg(
        greatest_row(["published_at", "release_id", "line_no", "line_id"],
                     ["value", "footnote_codes", "release_id", "published_at"]).alias("_w"),
        F.size(F.collect_set("release_id")).cast("int").alias("versions"))
    return out.select(*KEY, F.col("_w.value").alias("value"),
                      F.col("_w.footnote_codes").alias("footnote_codes"),
                      F.col("_w.release_id").alias("release_id"),
                      F.col("_w.published_at").alias("published_at"), "versions")


def published_releases(releases: DataFrame, series_values: DataFrame) -> DataFrame:
    """Each release with lines: its id, publication time and number of lines."""
    counts = series_values.groupBy("release_id").agg(F.count(F.lit(1)).alias("lines"))
    return releases.select("release_id", "published_at").join(counts, "release_id")


def merge_releases(table: PartedTable, clean_lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Current values kept in ``table``, into which only releases new to it are merged.

    ``clean_lines`` carry release_id, line_no and line_id; ``releases`` is as returned by
    ``published_releases``.  The table is cut by year, so a release of recent years leaves
    the folders of older ones alone.
    """
    def rows_of(new: DataFrame) -> DataFrame:
        # The range reaches the scan; the join then picks the releases themselves.
        first, last = new.agg(F.min("release_id"), F.max("release_id")).first()
        lines = clean_lines.filter(F.col("release_id").between(first, last)).join(
            broadcast_if_bounded(new.select("release_id", "published_at")), "release_id")
        return lines.groupBy(F.pmod("year", F.lit(128)).alias(table.column), *KEY).agg(
            greatest_row(["published_at", "release_id", "line_no", "line_id"],
                         ["value", "footnote_codes", "release_id", "published_at"]).alias("best"),
            F.size(F.collect_set("release_id")).cast("long").alias("n"))

    rows = merge_batches(table, releases, rows_of, KEY)
    return rows.select(*KEY, *[F.col(f"best.{c}").alias(c) for c in CURRENT_COLUMNS[3:7]],
                       F.col("n").cast("int").alias("versions"))


def _current_from_release_values(per_release: DataFrame) -> DataFrame:
    out = per_release.groupBy(*KEY).agg(
        greatest_row(["published_at", "release_id"],
                     ["value", "footnote_codes", "release_id", "published_at"]).alias("_w"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_if(_preliminary(F.col("footnote_codes"))).cast("int")
        .alias("preliminary_releases"))
    return out.select(*KEY, F.col("_w.value").alias("value"),
                      F.col("_w.footnote_codes").alias("footnote_codes"),
                      F.col("_w.release_id").alias("release_id"),
                      F.col("_w.published_at").alias("published_at"), "versions",
                      "preliminary_releases")


def values_as_of(lines: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Current values as known at ``as_of``: only releases landed by then count."""
    known = lines.filter(F.col("release_landed_at") <= F.lit(as_of).cast("timestamp"))
    return current_values(known)


def without_release(lines: DataFrame, release_id: int | None) -> DataFrame:
    """Current values as if a release had never been published."""
    return current_values(lines.filter(~F.col("release_id").eqNullSafe(F.lit(release_id))))


def last_release(lines: DataFrame) -> int | None:
    """The last release in publication order that has lines."""
    return lines.agg(F.max(F.struct("published_at", "release_id")).alias("r")).select("r.release_id").first()[0]


def retracted_values(before: DataFrame, after: DataFrame, release_id: int | None) -> DataFrame:
    """Each value that a release had set, and the one that returns when it is taken back."""
    returning = after.select(*KEY, F.col("value").alias("restored_value"), F.col("release_id").alias("restored_release_id"))
    outcome = (F.when(F.col("restored_release_id").isNull(), "removed")
               .when(F.col("value").eqNullSafe(F.col("restored_value")), "unchanged").otherwise("restored"))
    return before.filter(F.col("release_id") == F.lit(release_id)).join(returning, KEY, "left").select(
        *KEY, "value", "restored_value", "restored_release_id", outcome.alias("outcome"))


def value_validity_history(lines: DataFrame) -> DataFrame:
    """Each value with the span of time in which it was the known one.

    Per key, releases are taken as they landed; the known value is that of the last published
    one so far.  A moment at which value and footnotes stay the same starts no new span.
    """
    landings = lines.groupBy(*KEY, "release_landed_at").agg(greatest_row(
        ["published_at", "release_id", "line_no", "line_id"], ["value", "footnote_codes"]).alias("_w"))
    order = Window.partitionBy(*KEY).orderBy("release_landed_at")
    known = landings.withColumn("_w", F.max("_w").over(order)).select(
        *KEY, F.struct("_w.value", "_w.footnote_codes").alias("_state"), F.col("release_landed_at").alias("known_from"))
    before = F.lag(F.struct("_state")).over(order.orderBy("known_from"))
    changes = known.withColumn("_before", before).filter(
        F.col("_before").isNull() | ~F.col("_before._state").eqNullSafe(F.col("_state")))
    return changes.select(*KEY, "_state.value", "_state.footnote_codes", "known_from",
                          F.lead("known_from").over(order.orderBy("known_from")).alias("known_to"))


def pending_preliminary_values(lines: DataFrame) -> DataFrame:
    """Keys whose current footnote carries 'P', with how many releases marked them so."""
    cur = current_values(lines, with_preliminary=True)
    return (cur.filter(_preliminary(F.col("footnote_codes")))
            .select(*KEY, "value", "release_id", "published_at", "preliminary_releases"))


def _history(lines: DataFrame) -> DataFrame:
    """Per key and release, in publication order, with the previous holding release's value."""
    per_release = release_values(lines)
    w = Window.partitionBy(*KEY).orderBy("published_at", "release_id")
    return (per_release
            .withColumn("previous_value", F.lag("value").over(w))
            .withColumn("is_first", F.row_number().over(w) == 1))


def revision_history(lines: DataFrame) -> DataFrame:
    """Releases that first published or changed each key's value, with the previous value.

    Two NULLs are equal; NULL against a number is a change.
    """
    hist = _history(lines)
    changed = ~F.col("value").eqNullSafe(F.col("previous_value"))
    return (hist.filter(F.col("is_first") | changed)
            .select(*KEY, "release_id", "published_at",
                    F.when(~F.col("is_first"), F.col("previous_value")).alias("previous_value"),
                    "value", (F.col("value") - F.col("previous_value")).alias("change"),
                    "is_first")
            .withColumn("change", F.when(~F.col("is_first"), F.col("change"))))


def first_vs_latest_estimate(lines: DataFrame) -> DataFrame:
    """Per key: first and latest published values, releases holding it and revisions."""
    hist = _history(lines).withColumn(
        "_changed", (~F.col("is_first")) & ~F.col("value").eqNullSafe(F.col("previous_value")))
    out = hist.groupBy(*KEY).agg(
        least_row(["published_at", "release_id"], ["release_id", "value"]).alias("_f"),
        greatest_row(["published_at", "release_id"], ["release_id", "value"]).alias("_l"),
        F.count(F.lit(1)).cast("int").alias("releases"),
        F.count_if("_changed").cast("int").alias("revisions"))
    return out.select(*KEY, F.col("_f.release_id").alias("first_release_id"),
                      F.col("_f.value").alias("first_value"),
                      F.col("_l.release_id").alias("latest_release_id"),
                      F.col("_l.value").alias("latest_value"), "releases", "revisions",
                      F.abs(F.col("_l.value") - F.col("_f.value")).alias("abs_revision"))


def revision_magnitude_by_series(first_vs_latest: DataFrame) -> DataFrame:
    """Per series: keys, revised keys, total revisions and mean / max absolute revision."""
    return first_vs_latest.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("revisions") > 0).alias("revised_keys"),
        F.sum("revisions").cast("long").alias("total_revisions"),
        F.avg("abs_revision").alias("mean_abs_revision"),
        F.max("abs_revision").alias("max_abs_revision"))


def default_release_pair(releases: DataFrame, kind: str = "full") -> DataFrame:
    """(old_release, new_release): the two last releases of ``kind`` in publication order.

    Two aggregate passes over the releases (no ordering of the whole table); the
    newest is a scalar subquery of the second.  Empty with fewer than two.
    """
    rel = releases.filter(F.col("release_kind") == kind).select(
        F.struct("published_at", "release_id").alias("_o"))
    newest = rel.agg(F.max("_o")).scalar()
    older = rel.filter(F.col("_o") < newest).agg(F.max("_o").alias("_old"))
    return older.select(F.col("_old.release_id").alias("old_release"),
                        newest.release_id.alias("new_release")).filter(
        F.col("old_release").isNotNull())


def release_diff(lines: DataFrame, pair: DataFrame | tuple[int, int]) -> DataFrame:
    """Keys added, removed or changed in value between two releases.

    ``pair`` is (old_release, new_release), as a tuple or a one-row DataFrame
    (such as ``default_release_pair``); more than one row is an error, and none
    gives an empty result.  Only the lines of the two releases are read and grouped.
    """
    if not isinstance(pair, tuple):
        found = pair.select("old_release", "new_release").take(2)
        if len(found) > 1:
            raise ValueError("release_diff compares one pair of releases")
        pair = tuple(found[0]) if found else (None, None)

    def side(release: int | None, name: str) -> DataFrame:
        own = lines.filter(F.col("release_id") == F.lit(release).cast("long"))
        return release_values(own).select(*KEY, F.col("value").alias(f"{name}_value"),
                                          F.lit(True).alias(f"_in_{name}"))

    old, new = side(pair[0], "old"), side(pair[1], "new")
    both = old.join(new, KEY, "full_outer")
    status = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed")))
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*KEY, "status", "old_value", "new_value"))


def late_release_report(releases: DataFrame, series_values: DataFrame,
                        max_delay: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Releases landed more than ``max_delay`` after publication.

    ``line_count`` counts their landed lines; ``overtaken`` counts releases
    published later but landed earlier.  The overtaking count compares each
    late release with the (size-checked, broadcast) release table.
    """
    delay_s = F.unix_micros("landed_at") - F.unix_micros("published_at")
    late = releases.filter(delay_s > F.lit(int(max_delay.total_seconds() * 1_000_000)))
    counts = series_values.groupBy("release_id").agg(F.count(F.lit(1)).alias("line_count"))
    others = broadcast_if_bounded(releases.select(
        F.col("release_id").alias("_o_id"), F.col("published_at").alias("_o_pub"),
        F.col("landed_at").alias("_o_landed")))
    overtaken = (late.select("release_id", "published_at", "landed_at")
                 .join(others, (F.col("_o_id") != F.col("release_id"))
                       & (F.col("_o_pub") > F.col("published_at"))
                       & (F.col("_o_landed") < F.col("landed_at")), "left")
                 .groupBy("release_id").agg(F.count("_o_id").cast("int").alias("overtaken")))
    return (late.join(counts, "release_id", "left").join(overtaken, "release_id", "left")
            .select("release_id", "file_name", "published_at", "landed_at",
                    ((F.unix_micros("landed_at") - F.unix_micros("published_at"))
                     / F.lit(3_600_000_000.0)).alias("delay_hours"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
                    "overtaken"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Per key and release: the value of the release's winning line, with release times.
RELEASE_VALUES_SQL = f"""
SELECT series_id, year, period, release_id, published_at, release_landed_at, value,
       footnote_codes
FROM (SELECT c.*, r.published_at, r.landed_at AS release_landed_at,
             row_number() OVER (PARTITION BY c.series_id, c.year, c.period, c.release_id
                                ORDER BY c.line_no DESC, c.line_id DESC) AS rn
      FROM ({_CLEAN_LINES_SQL}) c JOIN releases r ON r.release_id = c.release_id) t
WHERE rn = 1
"""


def _current_sql(release_filter: str = "TRUE") -> str:
    return f"""
SELECT series_id, year, period, value, footnote_codes, release_id, published_at,
       CAST(versions AS INTEGER) AS versions
FROM (SELECT rv.*, row_number() OVER (PARTITION BY series_id, year, period
                                      ORDER BY published_at DESC, release_id DESC) AS rn,
             count(*) OVER (PARTITION BY series_id, year, period) AS versions
      FROM ({RELEASE_VALUES_SQL}) rv WHERE {release_filter}) t
WHERE rn = 1
"""


CURRENT_VALUES_UPSERT_SQL = _current_sql()

VALUES_AS_OF_SQL = _current_sql("release_landed_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'")

# Per key and release in publication order, with the previous holding release's value.
_HISTORY = f"""
SELECT *, lag(value) OVER w AS previous_value, row_number() OVER w = 1 AS is_first
FROM ({RELEASE_VALUES_SQL}) rv
WINDOW w AS (PARTITION BY series_id, year, period ORDER BY published_at, release_id)
"""

REVISION_HISTORY_SQL = f"""
SELECT series_id, year, period, release_id, published_at, previous_value, value,
       value - previous_value AS change, is_first
FROM ({_HISTORY}) h
WHERE is_first OR previous_value IS DISTINCT FROM value
"""

FIRST_VS_LATEST_ESTIMATE_SQL = f"""
SELECT series_id, year, period,
       first(release_id ORDER BY published_at, release_id) AS first_release_id,
       first(value ORDER BY published_at, release_id) AS first_value,
       last(release_id ORDER BY published_at, release_id) AS latest_release_id,
       last(value ORDER BY published_at, release_id) AS latest_value,
       CAST(count(*) AS INTEGER) AS releases,
       CAST(count(*) FILTER (WHERE NOT is_first AND previous_value IS DISTINCT FROM value)
            AS INTEGER) AS revisions,
       abs(last(value ORDER BY published_at, release_id)
           - first(value ORDER BY published_at, release_id)) AS abs_revision
FROM ({_HISTORY}) h
GROUP BY series_id, year, period
"""

REVISION_MAGNITUDE_BY_SERIES_SQL = f"""
SELECT series_id, count(*) AS keys, count(*) FILTER (WHERE revisions > 0) AS revised_keys,
       CAST(sum(revisions) AS BIGINT) AS total_revisions,
       avg(abs_revision) AS mean_abs_revision, max(abs_revision) AS max_abs_revision
FROM ({FIRST_VS_LATEST_ESTIMATE_SQL}) f
GROUP BY series_id
"""

RELEASE_DIFF_SQL = f"""
WITH full_rel AS (
  SELECT release_id, row_number() OVER (ORDER BY published_at DESC, release_id DESC) AS pos
  FROM releases WHERE release_kind = 'full'),
pair AS (
  SELECT (SELECT release_id FROM full_rel WHERE pos = 2) AS old_release,
         (SELECT release_id FROM full_rel WHERE pos = 1) AS new_release),
rv AS ({RELEASE_VALUES_SQL}),
o AS (SELECT rv.* FROM rv, pair WHERE rv.release_id = pair.old_release),
n AS (SELECT rv.* FROM rv, pair WHERE rv.release_id = pair.new_release)
SELECT coalesce(n.series_id, o.series_id) AS series_id, coalesce(n.year, o.year) AS year,
       coalesce(n.period, o.period) AS period,
       CASE WHEN o.series_id IS NULL THEN 'added' WHEN n.series_id IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       o.value AS old_value, n.value AS new_value
FROM o FULL OUTER JOIN n
  ON o.series_id = n.series_id AND o.year = n.year AND o.period = n.period
WHERE o.series_id IS NULL OR n.series_id IS NULL OR o.value IS DISTINCT FROM n.value
"""

LATE_RELEASE_REPORT_SQL = """
SELECT r.release_id, r.file_name, r.published_at, r.landed_at,
       (epoch_us(r.landed_at) - epoch_us(r.published_at)) / 3600000000.0 AS delay_hours,
       CAST(coalesce((SELECT count(*) FROM series_values v WHERE v.release_id = r.release_id), 0)
            AS BIGINT) AS line_count,
       CAST((SELECT count(*) FROM releases o
             WHERE o.release_id <> r.release_id AND o.published_at > r.published_at
               AND o.landed_at < r.landed_at) AS INTEGER) AS overtaken
FROM releases r
WHERE r.landed_at - r.published_at > INTERVAL 7 DAY
"""

PENDING_PRELIMINARY_VALUES_SQL = f"""
SELECT c.series_id, c.year, c.period, c.value, c.release_id, c.published_at,
       CAST((SELECT count(*) FROM ({RELEASE_VALUES_SQL}) rv
             WHERE rv.series_id = c.series_id AND rv.year = c.year AND rv.period = c.period
               AND contains(coalesce(rv.footnote_codes, ''), 'P')) AS INTEGER)
         AS preliminary_releases
FROM ({CURRENT_VALUES_UPSERT_SQL}) c
WHERE contains(coalesce(c.footnote_codes, ''), 'P')
"""

_LAST = f"(SELECT arg_max(release_id, (published_at, release_id)) FROM ({RELEASE_VALUES_SQL}) l)"

RETRACT_RELEASE_SQL = f"""
SELECT b.series_id, b.year, b.period, b.value, a.value AS restored_value, a.release_id AS restored_release_id,
       CASE WHEN a.release_id IS NULL THEN 'removed' WHEN a.value IS NOT DISTINCT FROM b.value THEN 'unchanged'
            ELSE 'restored' END AS outcome
FROM ({CURRENT_VALUES_UPSERT_SQL}) b
LEFT JOIN ({_current_sql(f"release_id <> {_LAST}")}) a
  ON a.series_id = b.series_id AND a.year = b.year AND a.period = b.period
WHERE b.release_id = {_LAST}
"""
