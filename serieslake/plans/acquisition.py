"""Acquisition as Spark jobs over tables of fetched pages and responses.

Listing pages and download responses are rows; file names, links, outcomes and
landed bytes are derived with native regular expressions and conditional
expressions, so one bad page or response never stops the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.html import (LISTING_ENTRY, PLAIN_ANCHOR, PLAIN_PR_NAME, PR_TOKEN,
                                       RELATIVE_HREF, extract_all)
from serieslake.functions.jsondoc import json_gate, record_field_types
from serieslake.functions.text import last_segment, trim_spaces
from serieslake.operators.joins import broadcast_if_bounded
from serieslake.operators.latest import greatest_row
from serieslake.operators.sequence import with_sequence

# Default host prefixed to extracted links.
DEFAULT_BASE = "https://stats.example.invalid"
# Observation file names whose bodies are parsed into lines.
DATA_FILES = ["pr.data.0.Current", "pr.data.1.AllData"]
OBSERVATION_FIELDS = ["series_id", "year", "period", "value", "footnote_codes"]


def discover_listing_files(pages: DataFrame) -> DataFrame:
    """File names to download per listing page, sorted and numbered by code point.

    Relative link targets are preferred; a page with none falls back to plain
    'pr.' names in the text.
    """
    links = extract_all("html", RELATIVE_HREF)
    plain = extract_all("html", PLAIN_PR_NAME, 0)
    names = F.array_sort(F.array_distinct(F.when(F.size(links) > 0, links).otherwise(plain)))
    return (pages.select("page_id", F.posexplode(names).alias("_pos", "file_name"))
            .select("page_id", (F.col("_pos") + 1).cast("int").alias("file_position"),
                    "file_name"))


def extract_anchor_links(pages: DataFrame, contains: str = "/pr/pr.") -> DataFrame:
    """Targets of plain anchors containing ``contains``, in text order, duplicates kept."""
    kept = F.filter(extract_all("html", PLAIN_ANCHOR), lambda link: link.contains(contains))
    return (pages.select("page_id", F.posexplode(kept).alias("_pos", "link"))
            .select("page_id", (F.col("_pos") + 1).cast("int").alias("link_position"), "link"))


def build_download_manifest(links: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Download URL (base + link, no slash handling) and target file name per link."""
    return links.select("page_id", "link_position", "link",
                        F.concat(F.lit(base), F.col("link")).alias("url"),
                        last_segment("link").alias("file_name"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Outcome per download attempt: skipped (transport error), failed (not 200), saved."""
    outcome = (F.when(F.col("error").isNotNull(), F.lit("skipped"))
               .when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("failed"))
               .otherwise(F.lit("saved")))
    saved = outcome == "saved"
    return responses.select(
        "response_id", "page_id", last_segment("url").alias("file_name"),
        outcome.alias("outcome"), "status",
        F.when(saved, F.coalesce(F.col("content"), F.lit(b"").cast("binary"))).alias("content"),
        F.when(saved, F.octet_length(F.coalesce(F.col("content"), F.lit(b"").cast("binary"))))
        .cast("long").alias("byte_count"),
        "fetched_at", "url")


def land_responses(responses: DataFrame) -> DataFrame:
    """Classified attempts with the saved bytes, as published."""
    return classify_responses(responses).drop("fetched_at", "url")


def landed_files(classified: DataFrame) -> DataFrame:
    """One landed file per name: the saved attempt with the latest fetch (then id)."""
    saved = classified.filter(F.col("outcome") == "saved")
    last = saved.groupBy("file_name").agg(greatest_row(["fetched_at", "response_id"], ["response_id"]).alias("_w"))
    # Only the bodies that are landed are shuffled; a response delivered twice counts once.
    own = saved.join(broadcast_if_bounded(last.select("file_name", "_w.response_id")), ["file_name", "response_id"])
    return own.select("file_name", "response_id", "fetched_at", "byte_count", "content").dropDuplicates(["file_name"])


def file_versions(classified: DataFrame) -> DataFrame:
    """Per file name, its last saved response, how often its content changed, and when it last did.

    Names that no file can have are left out.  Only digests are sorted, and neighbours are found
    by consecutive numbers, so a file with most of the responses is no burden.
    """
    saved = classified.filter((F.col("outcome") == "saved") & ~F.col("file_name").isin("", ".", "..")).select(
        "file_name", "fetched_at", "response_id", "byte_count", F.sha2("content", 256).alias("sha256"))
    numbered = with_sequence(saved, ["file_name", "fetched_at", "response_id"], "_seq")
    before = numbered.select((F.col("_seq") + 1).alias("_seq"), F.struct("file_name", "sha256").alias("_before"))
    changed = ~F.struct("file_name", "sha256").eqNullSafe(F.col("_before"))
    out = numbered.join(before, "_seq", "left").groupBy("file_name").agg(
        F.max(F.struct("_seq", "response_id", "fetched_at", "byte_count", "sha256")).alias("_w"),
        F.count_if(changed).alias("versions"),
        F.max(F.when(changed, F.struct("_seq", "fetched_at"))).alias("_c"))
    return out.select("file_name", *[f"_w.{c}" for c in ("response_id", "fetched_at", "byte_count", "sha256")],
                      "versions", F.col("_c.fetched_at").alias("changed_at"))


def write_landed_bytes(files: DataFrame, landing_dir: str) -> None:
    """Land each file's exact bytes under ``file_name=<name>/`` (one row per name).

    ``files`` is the output of ``landed_files``; the latest saved body wins.
    ``landing_dir`` must not exist yet; nothing already there is replaced.
    """
    (files.select("file_name", "response_id", "fetched_at", "byte_count", "content")
     .repartition("file_name")
     .write.partitionBy("file_name").parquet(landing_dir))


def parse_landed_lines(responses: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Observation rows from fetched tab-delimited data file bodies.

    Lines split at LF with a CR before the LF dropped; the header (line 1) and
    empty lines are skipped; fields bind by position, empty fields are NULL and
    the rest are trimmed of spaces.
    """
    files = files or DATA_FILES
    ends = None
    for f in files:
        c = F.col("url").endswith("/" + f)
        ends = c if ends is None else ends | c
    ok = responses.filter((F.col("status") == 200) & F.col("error").isNull() & ends
                          & F.col("content").isNotNull())
    return body_lines(ok).select("response_id", "line_no",
                                 *[field_at(F.lit(i)).alias(name) for i, name in enumerate(OBSERVATION_FIELDS, start=1)])


def body_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty lines after the first of each body, as (response_id, line_no, header, fields).

    Lines split at LF with a CR before the LF dropped, and fields at tabs; ``header`` holds the
    fields of the body's first line.
    """
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n", -1)
    bodies = files.select("response_id", *(keep or []), lines.alias("_lines"))
    exploded = bodies.select("response_id", *(keep or []), F.split(F.get("_lines", F.lit(0)), "\t", -1).alias("header"),
                             F.posexplode("_lines").alias("_pos", "_line"))
    return exploded.filter((F.col("_pos") > 0) & (F.col("_line") != "")).select(
        "response_id", *(keep or []), (F.col("_pos") + 1).cast("int").alias("line_no"), "header",
        F.split(F.col("_line"), "\t", -1).alias("fields"))


def field_at(place: Column) -> Column:
    """The field at a place counted from 1, trimmed of spaces; NULL where it is empty or missing."""
    raw = F.get("fields", place - 1)
    return F.when(raw != "", trim_spaces(raw))


def listed_names(pages: DataFrame) -> DataFrame:
    """(page_id, file_name) listed by each page, from anchors or plain 'pr.' tokens."""
    anchors = extract_all("html", PLAIN_ANCHOR)
    targets = F.filter(anchors, lambda t: ~t.endswith("/") & ~t.startswith("?"))
    names = F.when(F.size(anchors) > 0,
                   F.transform(targets, lambda t: F.substring_index(t, "/", -1)))
    names = F.coalesce(names, extract_all("html", PR_TOKEN, 1))
    return pages.select("page_id", F.explode(F.array_distinct(names)).alias("file_name"))


def acquire_and_land(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """For each listing fetch and listed file: attempts, best outcome and landed size."""
    names = listed_names(pages)
    attempts = classify_responses(responses).select(
        F.col("page_id").alias("_pid"), "response_id", "outcome", "byte_count", "fetched_at",
        F.col("url").alias("_url"))
    cond = ((F.col("page_id") == F.col("_pid"))
            & F.col("_url").endswith(F.concat(F.lit("/"), F.col("file_name"))))
    joined = names.join(attempts, cond, "left")
    rank = (F.when(F.col("outcome") == "saved", 3).when(F.col("outcome") == "failed", 2)
            .when(F.col("outcome") == "skipped", 1).otherwise(0))
    out = joined.groupBy("page_id", "file_name").agg(
        F.count("response_id").cast("int").alias("attempts"),
        F.max(rank).alias("_best"),
        F.max(F.when(F.col("outcome") == "saved",
                     F.struct("fetched_at", "response_id", "byte_count"))).alias("_saved"))
    outcome = (F.when(F.col("_best") == 3, "saved").when(F.col("_best") == 2, "failed")
               .when(F.col("_best") == 1, "skipped").otherwise("not_attempted"))
    return out.select("page_id", "file_name", "attempts", outcome.alias("outcome"),
                      F.col("_saved.byte_count").alias("bytes"))


def fetch_failure_summary(classified: DataFrame) -> DataFrame:
    """Per file name: attempts by outcome, distinct failure statuses and last save time."""
    fail_status = F.when(F.col("status").isNotNull() & (F.col("status") != 200), F.col("status"))
    per_status = classified.groupBy("file_name", "outcome", "status").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("outcome") == "saved", F.col("fetched_at"))).alias("_saved_at"))
    per_status = per_status.withColumn("_fail", fail_status)
    return per_status.groupBy("file_name").agg(
        F.sum("_n").cast("long").alias("attempts"),
        F.sum(F.when(F.col("outcome") == "saved", F.col("_n")).otherwise(0)).cast("long")
        .alias("saved"),
        F.sum(F.when(F.col("outcome") == "failed", F.col("_n")).otherwise(0)).cast("long")
        .alias("failed"),
        F.sum(F.when(F.col("outcome") == "skipped", F.col("_n")).otherwise(0)).cast("long")
        .alias("skipped"),
        F.array_sort(F.collect_set("_fail")).alias("failure_statuses"),
        F.max("_saved_at").alias("last_saved_at"))


def listing_entries(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, file_name, modified_at, size) for each entry of each listing."""
    matches = pages.select("page_id", "fetched_at",
                           F.explode(extract_all("html", LISTING_ENTRY, 0)).alias("_m"))

    def g(i: int):
        return F.regexp_extract("_m", LISTING_ENTRY, i)

    hour = F.pmod(g(4).cast("int"), F.lit(12)) + F.when(g(6) == "PM", 12).otherwise(0)
    name = F.when(F.regexp_extract("_m", r"(?U)^\S+ +\S+ [AP]M +[0-9]+ <[aA](\s[^>]*)?>", 0) != "",
                  g(8)).otherwise(g(9))
    modified = F.try_make_timestamp(g(3).cast("int"), g(1).cast("int"), g(2).cast("int"), hour,
                                g(5).cast("int"), F.lit(0), F.lit("UTC"))
    return matches.select("page_id", "fetched_at", name.alias("file_name"),
                          modified.alias("modified_at"), g(7).cast("long").alias("size"))


def listing_file_changes(pages: DataFrame) -> DataFrame:
    """Files new, modified or removed between consecutive listings (by fetch time, page id)."""
    entries = listing_entries(pages)
    entries = entries.groupBy("page_id", "fetched_at", "file_name").agg(
        F.min(F.struct("modified_at", "size")).alias("_e"))
    listed = with_sequence(entries.select("page_id", "fetched_at").distinct(),
                           ["fetched_at", "page_id"], "_seq")
    cur = entries.join(listed, ["page_id", "fetched_at"]).select(
        "_seq", "page_id", "file_name", "_e")
    prev = cur.select((F.col("_seq") + 1).alias("_seq"), "file_name",
                      F.col("_e").alias("_pe"))
    both = (cur.join(prev, ["_seq", "file_name"], "full_outer")
            .join(listed.select("_seq", F.col("page_id").alias("_page")), "_seq", "inner"))
    change = (F.when(F.col("_pe").isNull(), F.lit("new"))
              .when(F.col("_e").isNull(), F.lit("removed"))
              .when(~F.col("_e").eqNullSafe(F.col("_pe")), F.lit("modified")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(F.col("_page").alias("page_id"), "file_name", "change",
                    F.col("_e.modified_at").alias("modified_at"),
                    F.col("_e.size").alias("size")))


def plan_next_downloads(pages: DataFrame, classified: DataFrame) -> DataFrame:
    """Which files to download, keep or remove, so that the landing folder follows the newest listing.

    Listed times lack seconds, so a copy saved within the minute of the change may be an old one
    and is downloaded again.  Pages without entries are no listing; without any, nothing is planned.
    """
    file_name = lambda: ~F.col("file_name").isin("", ".", "..")
    entries = listing_entries(pages).withColumn("_page", F.struct("fetched_at", "page_id"))
    newest = entries.agg(F.max("_page")).scalar()
    listed = entries.filter((F.col("_page") == newest) & file_name()).groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"), F.lit(True).alias("_listed"))
    saved = classified.filter((F.col("outcome") == "saved") & file_name() & newest.isNotNull()).groupBy("file_name").agg(
        F.max("fetched_at").alias("last_saved_at"))
    stale = F.col("last_saved_at").isNull() | (F.col("last_saved_at") < F.col("modified_at") + F.expr("INTERVAL 1 MINUTE"))
    action = F.when(F.col("_listed").isNull(), "remove").when(stale, "download").otherwise("keep")
    return listed.join(saved, "file_name", "full_outer").select("file_name", action.alias("action"), "modified_at", "last_saved_at")


def validate_population_json(docs: DataFrame) -> DataFrame:
    """Per document: well-formed JSON or not, whether it has a data array, its size."""
    g = docs.select("doc_id", "fetched_at", json_gate("body").alias("_g"))
    return g.select("doc_id", "fetched_at", F.col("_g.is_valid").alias("is_valid"),
                    F.col("_g.has_data").alias("has_data"),
                    F.col("_g.record_count").alias("record_count"))


def population_json_schema_drift(docs: DataFrame) -> DataFrame:
    """(doc_id, field, json_type, records) over the records of valid documents."""
    per_doc = docs.select("doc_id", F.explode(record_field_types("body")).alias("_t"))
    return per_doc.select("doc_id", F.col("_t.field").alias("field"),
                          F.col("_t.json_type").alias("json_type"),
                          F.col("_t.records").alias("records"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

DISCOVER_LISTING_FILES_SQL = r"""
WITH c AS (
  SELECT page_id,
         list_sort(list_distinct(CASE
           WHEN len(regexp_extract_all(html, 'href="([^/?"][^"]*)"', 1)) > 0
           THEN regexp_extract_all(html, 'href="([^/?"][^"]*)"', 1)
           ELSE regexp_extract_all(html, '(?:^|[^\pL\pN_])(pr\.\S*)', 1) END)) AS names
  FROM listing_pages)
SELECT page_id, CAST(pos AS INTEGER) AS file_position, file_name
FROM (SELECT page_id, unnest(names) AS file_name, generate_subscripts(names, 1) AS pos FROM c) t
"""

EXTRACT_ANCHOR_LINKS_SQL = r"""
WITH c AS (
  SELECT page_id, list_filter(regexp_extract_all(html, '(?i)<a href="([^"]+)">', 1),
                              lambda l: contains(l, '/pr/pr.')) AS links
  FROM listing_pages)
SELECT page_id, CAST(pos AS INTEGER) AS link_position, link
FROM (SELECT page_id, unnest(links) AS link, generate_subscripts(links, 1) AS pos FROM c) t
"""

BUILD_DOWNLOAD_MANIFEST_SQL = f"""
SELECT page_id, link_position, link, 'https://stats.example.invalid' || link AS url,
       string_split(link, '/')[-1] AS file_name
FROM ({EXTRACT_ANCHOR_LINKS_SQL}) a
"""

_OUTCOME = """CASE WHEN error IS NOT NULL THEN 'skipped'
            WHEN status IS NULL OR status <> 200 THEN 'failed' ELSE 'saved' END"""

LAND_RESPONSES_SQL = f"""
SELECT response_id, page_id, string_split(url, '/')[-1] AS file_name, {_OUTCOME} AS outcome,
       status,
       CASE WHEN {_OUTCOME} = 'saved' THEN coalesce(content, ''::BLOB) END AS content,
       CASE WHEN {_OUTCOME} = 'saved' THEN CAST(octet_length(coalesce(content, ''::BLOB)) AS BIGINT)
       END AS byte_count
FROM fetch_responses
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'saved') AS saved,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL AND status <> 200)),
                []::INTEGER[]) AS failure_statuses,
       max(fetched_at) FILTER (WHERE outcome = 'saved') AS last_saved_at
FROM (SELECT string_split(url, '/')[-1] AS file_name, {_OUTCOME} AS outcome, status, fetched_at
      FROM fetch_responses) t
GROUP BY file_name
"""

PARSE_LANDED_LINES_SQL = r"""
WITH bodies AS (
  SELECT response_id, string_split_regex(decode(content), '\r?\n') AS lines
  FROM fetch_responses
  WHERE status = 200 AND error IS NULL AND content IS NOT NULL
    AND (suffix(url, '/pr.data.0.Current') OR suffix(url, '/pr.data.1.AllData'))),
l AS (SELECT response_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM bodies),
f AS (SELECT response_id, line_no, string_split(line, chr(9)) AS x FROM l
      WHERE line_no > 1 AND line <> '')
SELECT response_id, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN x[1] <> '' THEN trim(x[1], ' ') END AS series_id,
       CASE WHEN x[2] <> '' THEN trim(x[2], ' ') END AS year,
       CASE WHEN x[3] <> '' THEN trim(x[3], ' ') END AS period,
       CASE WHEN x[4] <> '' THEN trim(x[4], ' ') END AS value,
       CASE WHEN x[5] <> '' THEN trim(x[5], ' ') END AS footnote_codes
FROM f
"""

ACQUIRE_AND_LAND_SQL = rf"""
WITH pages AS (
  SELECT page_id, regexp_extract_all(html, '(?i)<a href="([^"]+)">', 1) AS anchors,
         regexp_extract_all(html, '(?:^|\s)(pr\.[^\s<]*)', 1) AS tokens
  FROM listing_pages),
names AS (
  SELECT DISTINCT page_id, name FROM (
    SELECT page_id, unnest(CASE WHEN len(anchors) > 0
      THEN list_transform(list_filter(anchors, lambda t: NOT suffix(t, '/') AND NOT prefix(t, '?')),
                          lambda t: string_split(t, '/')[-1])
      ELSE tokens END) AS name
    FROM pages) t),
tries AS (
  SELECT n.page_id, n.name, r.response_id, r.fetched_at, {_OUTCOME} AS outcome,
         octet_length(coalesce(r.content, ''::BLOB)) AS bytes
  FROM names n LEFT JOIN fetch_responses r
    ON r.page_id = n.page_id AND suffix(r.url, '/' || n.name))
SELECT page_id, name AS file_name, CAST(count(response_id) AS INTEGER) AS attempts,
       CASE WHEN bool_or(outcome = 'saved' AND response_id IS NOT NULL) THEN 'saved'
            WHEN bool_or(outcome = 'failed' AND response_id IS NOT NULL) THEN 'failed'
            WHEN bool_or(outcome = 'skipped' AND response_id IS NOT NULL) THEN 'skipped'
            ELSE 'not_attempted' END AS outcome,
       CAST(arg_max(bytes, (fetched_at, response_id))
              FILTER (WHERE outcome = 'saved' AND response_id IS NOT NULL) AS BIGINT) AS bytes
FROM tries GROUP BY page_id, name
"""

_ENTRY_RE2 = (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{2}) (AM|PM) +"
              r"([0-9]+) (?:<[aA](?:\s[^>]*)?>([^<]*)|([^<\s]*))")

# Each entry of each listing.
_ENTRIES = rf"""
WITH m AS (
  SELECT page_id, fetched_at, unnest(regexp_extract_all(html, '{_ENTRY_RE2}', 0)) AS e
  FROM listing_pages),
entries AS (
  SELECT page_id, fetched_at,
         CASE WHEN regexp_matches(e, '^\S+ +\S+ [AP]M +[0-9]+ <[aA](\s[^>]*)?>')
              THEN regexp_extract(e, '{_ENTRY_RE2}', 8) ELSE regexp_extract(e, '{_ENTRY_RE2}', 9)
         END AS file_name,
         make_timestamp(CAST(regexp_extract(e, '{_ENTRY_RE2}', 3) AS BIGINT),
                        CAST(regexp_extract(e, '{_ENTRY_RE2}', 1) AS BIGINT),
                        CAST(regexp_extract(e, '{_ENTRY_RE2}', 2) AS BIGINT),
                        CAST(regexp_extract(e, '{_ENTRY_RE2}', 4) AS BIGINT) % 12
                          + CASE WHEN regexp_extract(e, '{_ENTRY_RE2}', 6) = 'PM' THEN 12 ELSE 0 END,
                        CAST(regexp_extract(e, '{_ENTRY_RE2}', 5) AS BIGINT), 0) AS modified_at,
         CAST(regexp_extract(e, '{_ENTRY_RE2}', 7) AS BIGINT) AS size
  FROM m)
"""

LISTING_FILE_CHANGES_SQL = _ENTRIES + """,
per_name AS (
  SELECT page_id, fetched_at, file_name, min({'m': modified_at, 's': size}) AS v
  FROM entries GROUP BY ALL),
seq AS (
  SELECT page_id, row_number() OVER (ORDER BY fetched_at, page_id) AS n
  FROM (SELECT DISTINCT page_id, fetched_at FROM per_name) t),
cur AS (SELECT s.n, p.page_id, p.file_name, p.v FROM per_name p JOIN seq s USING (page_id)),
prev AS (SELECT n + 1 AS n, file_name, v FROM cur)
SELECT s.page_id, coalesce(c.file_name, p.file_name) AS file_name,
       CASE WHEN p.file_name IS NULL THEN 'new' WHEN c.file_name IS NULL THEN 'removed'
            ELSE 'modified' END AS change,
       c.v.m AS modified_at, c.v.s AS size
FROM cur c FULL OUTER JOIN prev p ON p.n = c.n AND p.file_name = c.file_name
JOIN seq s ON s.n = coalesce(c.n, p.n)
WHERE p.file_name IS NULL OR c.file_name IS NULL OR c.v IS DISTINCT FROM p.v
"""

FILE_VERSIONS_SQL = r"""
WITH s AS (
  SELECT regexp_extract(url, '[^/]*$') AS file_name, response_id, fetched_at, coalesce(content, ''::BLOB) AS body
  FROM fetch_responses WHERE error IS NULL AND status = 200),
c AS (
  SELECT *, (lag(body) OVER w IS NULL OR lag(body) OVER w <> body) AS changed
  FROM s WHERE file_name NOT IN ('', '.', '..')
  WINDOW w AS (PARTITION BY file_name ORDER BY fetched_at, response_id))
SELECT file_name, arg_max(response_id, (fetched_at, response_id)) AS response_id, max(fetched_at) AS fetched_at,
       octet_length(arg_max(body, (fetched_at, response_id))) AS byte_count,
       sha256(arg_max(body, (fetched_at, response_id))) AS sha256,
       count(*) FILTER (WHERE changed) AS versions, max(fetched_at) FILTER (WHERE changed) AS changed_at
FROM c GROUP BY file_name
"""

PLAN_NEXT_DOWNLOADS_SQL = _ENTRIES + r""",
now AS (SELECT file_name, max(modified_at) AS modified_at FROM entries
        WHERE (fetched_at, page_id) = (SELECT max((fetched_at, page_id)) FROM entries) GROUP BY file_name),
saved AS (SELECT regexp_extract(url, '[^/]*$') AS file_name, max(fetched_at) AS last_saved_at
          FROM fetch_responses WHERE error IS NULL AND status = 200 AND EXISTS (SELECT 1 FROM entries) GROUP BY ALL)
SELECT coalesce(n.file_name, s.file_name) AS file_name,
       CASE WHEN n.file_name IS NULL THEN 'remove'
            WHEN s.file_name IS NULL OR s.last_saved_at < n.modified_at + INTERVAL 1 MINUTE THEN 'download'
            ELSE 'keep' END AS action,
       n.modified_at, s.last_saved_at
FROM now n FULL OUTER JOIN saved s ON s.file_name = n.file_name
WHERE coalesce(n.file_name, s.file_name) NOT IN ('', '.', '..')
"""
