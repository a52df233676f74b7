"""Bronze tables from landed files: headed tab-delimited text and JSON documents.

The download step lands each saved body as a file.  These jobs write the
latest saved body per file name into a landing folder (one folder per file
name) and read it back with Spark's own readers, as an ingest over a real
landing area would: the delimited reader binds columns by header (data and
registry files) or by position (the five lookups), and the JSON reader
explodes each document's record array with an explicit schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.jsondoc import json_gate
from serieslake.plans.bronze import LOOKUP_DIMS, POPULATION_DOCUMENT, ingest_time, parse_records
from serieslake.sources.files import read_delimited, read_json_document, trim_strings
from serieslake.sources.sinks import folder_exists

# Data files holding observation lines.
DATA_FILES = ["pr.data.0.Current", "pr.data.1.AllData"]


def write_landed_files(files: DataFrame, landing_dir: str) -> None:
    """Write each (file_name, content) body as text under ``file_name=<name>/``.

    ``landing_dir`` must not exist yet; nothing already there is replaced.
    """
    (files.select("file_name", F.make_valid_utf8(F.col("content").cast("string")).alias("value"))
     .repartition("file_name")
     .write.partitionBy("file_name").text(landing_dir))


def _file_path(landing_dir: str, file_name: str) -> str:
    return f"{landing_dir}/file_name={file_name}"


def with_lineage(df: DataFrame, source_file: str,
                 ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Append the source file label and the run's ingest time."""
    return df.withColumns({"_source_file": F.lit(source_file),
                           "_ingest_ts": ingest_time(ingest_ts)})


def ingest_delimited(spark: SparkSession, landing_dir: str, file_name: str,
                     ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """A landed headed tab-delimited file as trimmed text with lineage."""
    return with_lineage(read_delimited(spark, _file_path(landing_dir, file_name)), file_name,
                        ingest_ts)


def ingest_observation_files(spark: SparkSession, landing_dir: str,
                             file_names: list[str] | None = None,
                             ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Observation lines of the landed data files, bound by header."""
    cols = ["series_id", "year", "period", "value", "footnote_codes", "_source_file",
            "_ingest_ts"]
    out = with_lineage(spark.createDataFrame([], "series_id string, year string, period string, "
                       "value string, footnote_codes string"), "", ingest_ts)
    for name in file_names or DATA_FILES:
        if folder_exists(spark, _file_path(landing_dir, name)):  # some were never saved
            out = out.unionByName(ingest_delimited(spark, landing_dir, name, ingest_ts).select(*cols))
    return out


def ingest_lookup_files(spark: SparkSession, landing_dir: str,
                        ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """The five landed lookup files as (dim, code, name) bound by position, with lineage."""
    fields = "code string, name string"  # the reader binds them by position
    out = with_lineage(spark.createDataFrame([], f"dim string, {fields}"), "", ingest_ts)
    for dim in LOOKUP_DIMS:
        path = _file_path(landing_dir, f"pr.{dim}")
        if folder_exists(spark, path):  # some were never saved
            rows = trim_strings(spark.read.schema(fields).csv(path, sep="\t", header=True))
            out = out.unionByName(with_lineage(rows.withColumn("dim", F.lit(dim)), f"pr.{dim}", ingest_ts))
    return out


def write_valid_documents(docs: DataFrame, landing_dir: str) -> None:
    """Write only well-formed documents, one folder per document id (into a new folder)."""
    gated = docs.select("doc_id", "body", json_gate("body").alias("_g"))
    (gated.filter(F.col("_g.is_valid") & F.col("_g.is_object"))
     .select("doc_id", F.col("body").alias("value"))
     .repartition("doc_id")
     .write.partitionBy("doc_id").text(landing_dir))


def ingest_population_files(spark: SparkSession, landing_dir: str,
                            ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Records of the landed population documents, read as multi-line JSON."""
    docs = read_json_document(spark, landing_dir, POPULATION_DOCUMENT)
    elements = docs.select("doc_id", F.explode("data").alias("_e"))
    return parse_records(elements).select(
        "doc_id", "Nation", "Nation_ID", "Population", "Year", "Nation_Slug",
        F.lit("population.json").alias("_source_file"), ingest_time(ingest_ts).alias("_ingest_ts"))
