"""Bronze layer: raw lines landed as trimmed text with lineage.

Nothing is cast, filtered, deduplicated or case-folded here, so bronze can be
replayed from the landed inputs without business logic.  ``_ingest_ts`` is the
run time (one value per run, constant-folded by the optimizer) unless a fixed
value is passed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from serieslake.functions.jsondoc import json_gate
from serieslake.functions.text import trim_spaces
from serieslake.operators.joins import broadcast_if_bounded

OBSERVATION_TEXT = ["series_id", "year", "period", "value", "footnote_codes"]
REGISTRY_TEXT = ["series_id", "sector_code", "class_code", "measure_code", "duration_code",
                 "seasonal", "base_year", "footnote_codes", "begin_year", "begin_period",
                 "end_year", "end_period"]
LOOKUP_DIMS = ["sector", "class", "measure", "duration", "seasonal"]


def ingest_time(ingest_ts: _dt.datetime | None = None) -> Column:
    """The run's ingest timestamp: fixed when given, else the query time."""
    return F.lit(ingest_ts).cast("timestamp") if ingest_ts is not None else F.current_timestamp()


def land_observations(series_values: DataFrame, releases: DataFrame,
                      ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Every landed data line, text trimmed of spaces, with its release's file name."""
    files = broadcast_if_bounded(releases.select("release_id", F.col("file_name").alias("_source_file")))
    return (series_values.join(files, "release_id", "left")
            .select("line_id", "release_id", "line_no",
                    *[trim_spaces(c).alias(c) for c in OBSERVATION_TEXT],
                    "_source_file", ingest_time(ingest_ts).alias("_ingest_ts")))


def trim_observations(series_values: DataFrame) -> DataFrame:
    """Landed lines with trimmed text but no lineage, for jobs that go straight to silver.

    Skips the release lookup that only supplies ``_source_file``.
    """
    return series_values.select("line_id", "release_id", "line_no",
                                *[trim_spaces(c).alias(c) for c in OBSERVATION_TEXT])


def land_registry(series_registry: DataFrame, ingest_ts: _dt.datetime | None = None,
                  source_file: str = "pr.series") -> DataFrame:
    """Every registry line, the twelve text columns trimmed, with lineage."""
    return series_registry.select(*[trim_spaces(c).alias(c) for c in REGISTRY_TEXT],
                                  "landed_at", F.lit(source_file).alias("_source_file"),
                                  ingest_time(ingest_ts).alias("_ingest_ts"))


def land_code_lookups(code_lookups: DataFrame, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """The five lookups stacked as (dim, code, name) pairs bound by position, with lineage."""
    return code_lookups.select("dim", trim_spaces("code").alias("code"),
                               trim_spaces("name").alias("name"),
                               F.col("source_file").alias("_source_file"),
                               ingest_time(ingest_ts).alias("_ingest_ts"))


# Record schema of the population documents.  Year is read as text so that both
# numeric and quoted years survive; Population is numeric.
POPULATION_RECORD = StructType([
    StructField("Nation", StringType()),
    StructField("Nation ID", StringType()),
    StructField("Nation Slug", StringType()),
    StructField("Population", DoubleType()),
    StructField("Year", StringType()),
])
# A document's record array with each element kept as raw JSON text, so one
# element that is not an object cannot void the others.
POPULATION_DOCUMENT = StructType([StructField("data", ArrayType(StringType()))])


def parse_records(elements: DataFrame, element_col: str = "_e") -> DataFrame:
    """Each raw JSON element parsed on its own with the record schema.

    An element that is not an object gives a row of NULL fields; a field of
    the wrong type is NULL while the record's other fields are kept.
    """
    keep = [c for c in elements.columns if c != element_col]
    records = elements.select(*keep, F.from_json(F.col(element_col), POPULATION_RECORD).alias("_r"))
    fields = underscore_names(records.select(*keep, "_r.*"))
    return fields.select(*keep, "Nation", "Nation_ID", "Population", "Year", "Nation_Slug")


def underscore_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become underscores (``Nation ID`` → ``Nation_ID``)."""
    return df.withColumnsRenamed({c: c.replace(" ", "_") for c in df.columns if " " in c})


def land_population(population_docs: DataFrame,
                    ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per record of every valid population document.

    A document counts when it is exactly one JSON value whose top level is an
    object; its ``data`` array is exploded with an explicit record schema, and
    field names with spaces become underscored columns.
    """
    gated = population_docs.select("doc_id", "body", json_gate("body").alias("_g"))
    valid = gated.filter(F.col("_g.is_valid") & F.col("_g.is_object"))
    parsed = valid.select("doc_id", F.from_json("body", POPULATION_DOCUMENT).alias("_doc"))
    elements = parsed.select("doc_id", F.explode("_doc.data").alias("_e"))
    return parse_records(elements).withColumn("_ingest_ts", ingest_time(ingest_ts))
