"""Layers built from the downloaded files alone, as on a freshly filled landing folder.

Each function reads landed bodies (file_name, response_id, content), of which there is one for
each file name.  A file that was never saved, or is empty, gives no rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.plans.acquisition import OBSERVATION_FIELDS, body_lines, field_at
from serieslake.plans.bronze import LOOKUP_DIMS, REGISTRY_TEXT, ingest_time
from serieslake.plans.files import with_lineage
from serieslake.plans.gold import SERIES_BEST_YEAR_SQL

DATA_FILE = "pr.data.1.AllData"
REGISTRY_FILE = "pr.series"
LOOKUP_FILES = [f"pr.{dim}" for dim in LOOKUP_DIMS]
ALL_FILES = [DATA_FILE, REGISTRY_FILE, *LOOKUP_FILES]


def observation_lines(landed: DataFrame, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Lines of the full data file, bound by position, with lineage."""
    rows = body_lines(landed.filter(F.col("file_name") == DATA_FILE))
    fields = [field_at(F.lit(i)).alias(name) for i, name in enumerate(OBSERVATION_FIELDS, start=1)]
    return with_lineage(rows.select("response_id", "line_no", *fields), DATA_FILE, ingest_ts)


def registry_lines(landed: DataFrame, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Lines of the registry file, bound by header name, with lineage.

    White space around header names doesn't count, and of two equal names the first does.
    Columns that the header lacks are NULL.
    """
    names = F.transform("header", lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    rows = body_lines(landed.filter(F.col("file_name") == REGISTRY_FILE)).withColumn("header", names)
    fields = [field_at(F.array_position("header", name).cast("int")).alias(name) for name in REGISTRY_TEXT]
    return with_lineage(rows.select("response_id", "line_no", *fields), REGISTRY_FILE, ingest_ts)


def lookup_lines(landed: DataFrame, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Lines of the five lookup files as (dim, code, name), bound by position, with lineage."""
    rows = body_lines(landed.filter(F.col("file_name").isin(LOOKUP_FILES)), keep=["file_name"])
    return rows.select(F.substring_index("file_name", ".", -1).alias("dim"), field_at(F.lit(1)).alias("code"),
                       field_at(F.lit(2)).alias("name"), F.col("file_name").alias("_source_file"),
                       ingest_time(ingest_ts).alias("_ingest_ts"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Lines after the header of the last saved body of each file name, with the header's names.
_LANDED_LINES = r"""
bodies AS (
  SELECT response_id, string_split(url, '/')[-1] AS file_name,
         string_split_regex(decode(coalesce(content, ''::BLOB)), '\r?\n') AS lines
  FROM fetch_responses
  WHERE status = 200 AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY string_split(url, '/')[-1] ORDER BY fetched_at DESC, response_id DESC) = 1),
landed AS (
  SELECT response_id, file_name, line_no, string_split(line, chr(9)) AS x,
         list_transform(string_split(header, chr(9)), lambda h: regexp_replace(h, '^\s+|\s+$', '', 'g')) AS names
  FROM (SELECT response_id, file_name, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM bodies) l
  WHERE line_no > 1 AND line <> '')"""


def _fields(places: dict[str, str]) -> str:
    return ", ".join(f"CASE WHEN x[{at}] <> '' THEN trim(x[{at}], ' ') END AS {name}" for name, at in places.items())


_REGISTRY_LINES = f"""
SELECT response_id, CAST(line_no AS INTEGER) AS line_no,
       {_fields({name: f"list_position(names, '{name}')" for name in REGISTRY_TEXT})}
FROM landed WHERE file_name = '{REGISTRY_FILE}'"""

FETCHED_REGISTRY_SQL = f"WITH {_LANDED_LINES} {_REGISTRY_LINES}"

# The statement of the best year, with the files' lines in place of the tables.
BEST_YEAR_FROM_DOWNLOADS_SQL = f"""
WITH {_LANDED_LINES},
series_values AS (
  SELECT 0 AS line_id, response_id AS release_id, line_no,
         {_fields({name: str(i) for i, name in enumerate(OBSERVATION_FIELDS, start=1)})}
  FROM landed WHERE file_name = '{DATA_FILE}'),
series_registry AS ({_REGISTRY_LINES}),
code_lookups AS (
  SELECT string_split(file_name, '.')[-1] AS dim, {_fields({"code": "1", "name": "2"})}
  FROM landed WHERE file_name IN ({", ".join(f"'{f}'" for f in LOOKUP_FILES)}))
{SERIES_BEST_YEAR_SQL}"""
