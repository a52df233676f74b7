"""Registry and lookup views: current entries, change log, code checks, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.text import build_label
from serieslake.operators.joins import broadcast_if_bounded, decode
from serieslake.operators.latest import latest_per_key
from serieslake.operators.merge import merge_batches
from serieslake.plans.silver import CLEAN_OBSERVATIONS_SQL, DESCRIBE_SERIES_SQL
from serieslake.sources.tables import PartedTable

# The eleven registry text columns after series_id, in file order.
ENTRY_COLUMNS = ["sector_code", "class_code", "measure_code", "duration_code", "seasonal",
                 "base_year", "footnote_codes", "begin_year", "begin_period", "end_year",
                 "end_period"]
# Lookup dimension and the registry column holding its code.
DIM_COLUMNS = [("sector", "sector_code"), ("class", "class_code"),
               ("measure", "measure_code"), ("duration", "duration_code"),
               ("seasonal", "seasonal")]


def _registered(landed_registry: DataFrame) -> DataFrame:
    return landed_registry.filter(F.col("series_id").isNotNull() & (F.col("series_id") != ""))


def registry_current_upsert(landed_registry: DataFrame) -> DataFrame:
    """One entry per series: the latest-landed line (text columns break ties)."""
    return latest_per_key(_registered(landed_registry), ["series_id"],
                          ["landed_at", *ENTRY_COLUMNS], [*ENTRY_COLUMNS, "landed_at"],
                          {"registrations": F.count(F.lit(1)).cast("int")})


def merge_registrations(table: PartedTable, landed_registry: DataFrame) -> DataFrame:
    """Current entries kept in ``table``, into which only new registry batches are merged.

    A batch is what landed at one time.
    """
    lines = _registered(landed_registry)
    batches = lines.groupBy("landed_at").agg(F.count(F.lit(1)).alias("lines"))

    def rows_of(new: DataFrame) -> DataFrame:
        own = lines.join(broadcast_if_bounded(new.select("landed_at")), "landed_at", "left_semi")
        return own.groupBy(F.pmod(F.hash("series_id"), F.lit(64)).alias(table.column), "series_id").agg(
            F.max(F.struct("landed_at", *ENTRY_COLUMNS)).alias("best"), F.count(F.lit(1)).alias("n"))

    rows = merge_batches(table, batches, rows_of, ["series_id"])
    return rows.select("series_id", *[F.col(f"best.{c}").alias(c) for c in [*ENTRY_COLUMNS, "landed_at"]],
                       F.col("n").cast("int").alias("registrations"))


def registry_change_log(landed_registry: DataFrame) -> DataFrame:
    """Insert and update events per series in landing order, with the changed columns."""
    per_time = _registered(landed_registry).groupBy("series_id", "landed_at").agg(
        F.max(F.struct(*ENTRY_COLUMNS)).alias("_e"))
    w = Window.partitionBy("series_id").orderBy("landed_at")
    hist = per_time.withColumn("_prev", F.lag("_e").over(w))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_e.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c))
                  for c in ENTRY_COLUMNS]),
        lambda x: x.isNotNull())
    hist = hist.withColumn("changed_columns",
                           F.when(F.col("_prev").isNull(), F.array().cast("array<string>"))
                           .otherwise(changed))
    hist = hist.withColumn("change", F.when(F.col("_prev").isNull(), F.lit("insert"))
                           .when(F.size("changed_columns") > 0, F.lit("update")))
    return (hist.filter(F.col("change").isNotNull())
            .select("series_id", "landed_at", "change", "changed_columns"))


def registry_label_history(landed_registry: DataFrame, landed_lookups: DataFrame) -> DataFrame:
    """Per series, each readable label it has carried, with the landing time it took effect.

    A line that leaves the label as it was gives no row.
    """
    lines = _registered(landed_registry).groupBy("series_id", "landed_at").agg(
        F.max(F.struct(*ENTRY_COLUMNS)).alias("_e"))
    lines = lines.select("series_id", "landed_at", *[F.col(f"_e.{column}") for _, column in DIM_COLUMNS])
    names = broadcast_if_bounded(landed_lookups.groupBy("dim", "code").agg(F.min("name").alias("name")))
    for dim, column in DIM_COLUMNS:
        own = names.filter(F.col("dim") == dim).select("code", "name")
        lines = decode(lines, own, column, f"{dim}_name", bounded=True)
    lines = lines.select("series_id", "landed_at", build_label(*[f"{dim}_name" for dim, _ in DIM_COLUMNS]).alias("series_label"))
    before = F.lag("series_label").over(Window.partitionBy("series_id").orderBy("landed_at"))
    return lines.withColumn("_before", before).filter(~F.col("series_label").eqNullSafe(F.col("_before"))).select(
        "series_id", F.col("landed_at").alias("effective_from"), "series_label")


def unknown_codes_report(landed_registry: DataFrame, landed_lookups: DataFrame) -> DataFrame:
    """Codes used by registered series that no lookup row of their dimension decodes."""
    used = _registered(landed_registry).select(
        "series_id",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(c).alias("code"))
                            for d, c in DIM_COLUMNS])).alias("_u"))
    used = used.select("series_id", "_u.dim", "_u.code")
    known = broadcast_if_bounded(landed_lookups.select("dim", "code").distinct())
    unknown = used.join(known, ["dim", "code"], "left_anti")
    per_series = unknown.groupBy("dim", "code", "series_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_series.groupBy("dim", "code").agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("series_count"))


def unregistered_series(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Series with observations but no registry entry, with row count and year span."""
    per = observations.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observation_rows"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return per.join(series.select("series_id"), "series_id", "left_anti")


def unused_registry_series(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Registered series that never appear among the observations."""
    per = series.groupBy("series_id").agg(F.count(F.lit(1)).alias("registry_rows"))
    seen = observations.select("series_id").distinct()
    return per.join(seen, "series_id", "left_anti")


def code_lookup_conflicts(landed_lookups: DataFrame) -> DataFrame:
    """Codes listed more than once in a lookup and whether their descriptions disagree."""
    per_name = landed_lookups.groupBy("dim", "code", "name").agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_name.groupBy("dim", "code").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count("name").alias("distinct_names"),
        F.max(F.col("name").isNull()).alias("has_null_name"))
    return (out.filter(F.col("lines") > 1)
            .select("dim", "code", "lines", "distinct_names", "has_null_name",
                    (F.col("distinct_names") > 1).alias("conflicting")))


def search_series_by_label(series: DataFrame, term: str = "factories") -> DataFrame:
    """Distinct (series_id, series_label) whose label contains ``term``, ignoring case.

    Case folding is full Unicode folding (so 'É' matches 'é'); accents stay.
    """
    from serieslake.functions.casefold import casefold
    needle = term.strip(" ").casefold()
    labels = series.select("series_id", "series_label").distinct()
    if needle == "":
        return labels
    return labels.filter(F.instr(casefold("series_label"), needle) > 0)


def sector_hierarchy_paths(code_lookups: DataFrame, dim: str = "sector") -> DataFrame:
    """Each sector's chain of ancestors from the lookup's display levels.

    The parent of a row is the nearest earlier row (by sort_sequence) with a
    smaller display level.  For every level present, a running "last row at
    this level" is kept with one window over the lookup; the parent is the
    latest of those below the row's own level.  Paths are then resolved by one
    equi-join per hierarchy level.
    """
    rows = (code_lookups.filter(F.col("dim") == dim)
            .select(F.trim("code").alias("code"), F.trim("name").alias("name"),
                    F.coalesce(F.col("display_level"), F.lit(0)).alias("level"),
                    "selectable", "sort_sequence", "source_file")
            .distinct())
    levels = sorted(r[0] for r in rows.select("level").distinct().collect()) or [0]
    # One partition: a code list is short.  The number tells rows with the same code apart.
    place = Window.partitionBy(F.lit(dim)).orderBy("sort_sequence", "code", "name", "selectable", "source_file", "level")
    rows = rows.withColumn("_n", F.row_number().over(place))
    before = Window.partitionBy(F.lit(dim)).orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    node = F.struct("_n", "code")
    for lv in levels:
        rows = rows.withColumn(f"_last{lv}",
                               F.last(F.when(F.col("level") == lv, node), ignorenulls=True)
                               .over(before))
    parent = F.array_max(F.array(*[F.when(F.col("level") > lv, F.col(f"_last{lv}")) for lv in levels]))
    nodes = rows.select("code", "name", "sort_sequence",
                        node.alias("_self"),
                        parent.alias("_parent"))
    links = nodes.select(F.col("_self").alias("_child"), F.col("_parent").alias("_up"))
    walk = nodes.select("code", "name", "sort_sequence",
                        F.array(F.col("_self.code")).alias("_path"),
                        F.col("_parent").alias("_at"), F.lit(0).alias("depth"))
    for _ in levels:
        step = walk.join(links, F.col("_at") == F.col("_child"), "left")
        walk = step.select(
            "code", "name", "sort_sequence",
            F.when(F.col("_at").isNotNull(), F.concat(F.array(F.col("_at.code")), F.col("_path")))
            .otherwise(F.col("_path")).alias("_path"),
            F.when(F.col("_at").isNotNull(), F.col("_up")).alias("_at"),
            (F.col("depth") + F.when(F.col("_at").isNotNull(), 1).otherwise(0)).alias("depth"))
    return walk.select("code", "sort_sequence", "name", F.col("depth").cast("int").alias("depth"),
                       F.array_join("_path", "/").alias("path"),
                       F.element_at("_path", 1).alias("root_code"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Registry lines with a series id, trimmed.
REGISTERED_LINES_SQL = """
SELECT * FROM (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
         trim(class_code, ' ') AS class_code, trim(measure_code, ' ') AS measure_code,
         trim(duration_code, ' ') AS duration_code, trim(seasonal, ' ') AS seasonal,
         trim(base_year, ' ') AS base_year, trim(footnote_codes, ' ') AS footnote_codes,
         trim(begin_year, ' ') AS begin_year, trim(begin_period, ' ') AS begin_period,
         trim(end_year, ' ') AS end_year, trim(end_period, ' ') AS end_period, landed_at
  FROM series_registry) t
WHERE series_id <> ''
"""

_ENTRY_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ENTRY_COLUMNS)
_ENTRY_LIST = ", ".join(ENTRY_COLUMNS)

REGISTRY_CURRENT_UPSERT_SQL = f"""
SELECT series_id, {_ENTRY_LIST}, landed_at, CAST(registrations AS INTEGER) AS registrations
FROM (SELECT r.*, row_number() OVER (PARTITION BY series_id
                                     ORDER BY landed_at DESC, {_ENTRY_DESC}) AS rn,
             count(*) OVER (PARTITION BY series_id) AS registrations
      FROM ({REGISTERED_LINES_SQL}) r) t
WHERE rn = 1
"""

_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in ENTRY_COLUMNS)
_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ENTRY_COLUMNS)

REGISTRY_CHANGE_LOG_SQL = f"""
WITH per_time AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY series_id, landed_at
                                                ORDER BY {_ENTRY_DESC}) AS rn
                 FROM ({REGISTERED_LINES_SQL}) r) t WHERE rn = 1),
h AS (
  SELECT series_id, landed_at, is_first,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS diff
  FROM (SELECT *, {_LAGS}, row_number() OVER w = 1 AS is_first FROM per_time
        WINDOW w AS (PARTITION BY series_id ORDER BY landed_at)) x)
SELECT series_id, landed_at, CASE WHEN is_first THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN is_first THEN []::VARCHAR[] ELSE diff END AS changed_columns
FROM h
WHERE is_first OR len(diff) > 0
"""

UNKNOWN_CODES_REPORT_SQL = f"""
WITH r AS ({REGISTERED_LINES_SQL}),
used AS (
  SELECT series_id, 'sector' AS dim, sector_code AS code FROM r
  UNION ALL SELECT series_id, 'class', class_code FROM r
  UNION ALL SELECT series_id, 'measure', measure_code FROM r
  UNION ALL SELECT series_id, 'duration', duration_code FROM r
  UNION ALL SELECT series_id, 'seasonal', seasonal FROM r),
lk AS (SELECT DISTINCT dim, trim(code, ' ') AS code FROM code_lookups)
SELECT dim, code, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.dim = u.dim AND lk.code = u.code)
GROUP BY dim, code
"""

CODE_LOOKUP_CONFLICTS_SQL = """
SELECT dim, code, count(*) AS lines, count(DISTINCT name) AS distinct_names,
       bool_or(name IS NULL) AS has_null_name, count(DISTINCT name) > 1 AS conflicting
FROM (SELECT dim, trim(code, ' ') AS code, trim(name, ' ') AS name FROM code_lookups) t
GROUP BY dim, code
HAVING count(*) > 1
"""

UNREGISTERED_SERIES_SQL = f"""
SELECT series_id, count(*) AS observation_rows, min(year) AS first_year, max(year) AS last_year
FROM ({CLEAN_OBSERVATIONS_SQL}) o
WHERE series_id NOT IN (SELECT series_id FROM ({DESCRIBE_SERIES_SQL}) d)
GROUP BY series_id
"""

UNUSED_REGISTRY_SERIES_SQL = f"""
SELECT series_id, count(*) AS registry_rows
FROM ({DESCRIBE_SERIES_SQL}) d
WHERE series_id NOT IN (SELECT series_id FROM ({CLEAN_OBSERVATIONS_SQL}) o)
GROUP BY series_id
"""

SECTOR_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE n AS (
  SELECT DISTINCT trim(code, ' ') AS code, trim(name, ' ') AS name,
         coalesce(display_level, 0) AS lvl, selectable, sort_sequence, source_file
  FROM code_lookups WHERE dim = 'sector'),
p AS (
  SELECT a.code, a.name, a.sort_sequence,
         (SELECT arg_max({'c': b.code, 'n': b.name, 'q': b.sort_sequence},
                         {'q': b.sort_sequence, 'c': b.code, 'n': b.name})
          FROM n b
          WHERE b.lvl < a.lvl
            AND (b.sort_sequence < a.sort_sequence
                 OR (b.sort_sequence = a.sort_sequence
                     AND (b.code < a.code OR (b.code = a.code AND b.name < a.name))))) AS up
  FROM n a),
walk AS (
  SELECT code, name, sort_sequence, [code] AS path, up, 0 AS depth FROM p
  UNION ALL
  SELECT w.code, w.name, w.sort_sequence, list_prepend(w.up.c, w.path), q.up, w.depth + 1
  FROM walk w JOIN p q ON q.code = w.up.c AND q.sort_sequence = w.up.q
                      AND q.name IS NOT DISTINCT FROM w.up.n)
SELECT code, sort_sequence, name, CAST(depth AS INTEGER) AS depth,
       array_to_string(path, '/') AS path, path[1] AS root_code
FROM walk WHERE up IS NULL
"""

REGISTRY_LABEL_HISTORY_SQL = f"""
WITH per_time AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY series_id, landed_at
                                                ORDER BY {_ENTRY_DESC}) AS rn
                 FROM ({REGISTERED_LINES_SQL}) r) t WHERE rn = 1),
lk AS (SELECT dim, trim(code, ' ') AS code, min(trim(name, ' ')) AS name FROM code_lookups GROUP BY ALL),
named AS (
  SELECT p.series_id, p.landed_at, concat_ws(' — ', a.name, b.name, c.name, d.name, e.name) AS series_label
  FROM per_time p
  LEFT JOIN lk a ON a.dim = 'sector' AND a.code = p.sector_code
  LEFT JOIN lk b ON b.dim = 'class' AND b.code = p.class_code
  LEFT JOIN lk c ON c.dim = 'measure' AND c.code = p.measure_code
  LEFT JOIN lk d ON d.dim = 'duration' AND d.code = p.duration_code
  LEFT JOIN lk e ON e.dim = 'seasonal' AND e.code = p.seasonal)
SELECT series_id, landed_at AS effective_from, series_label
FROM (SELECT *, lag(series_label) OVER (PARTITION BY series_id ORDER BY landed_at) AS before FROM named) n
WHERE before IS DISTINCT FROM series_label
"""
