"""Raw landed tables, stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the workload and the columns each job may need.
RAW_TABLES = {
    "series_values": ["line_id", "release_id", "line_no", "series_id", "year", "period",
                      "value", "footnote_codes", "landed_at"],
    "releases": ["release_id", "file_name", "release_kind", "published_at", "landed_at", "note"],
    "series_registry": ["series_id", "sector_code", "class_code", "measure_code",
                        "duration_code", "seasonal", "base_year", "footnote_codes",
                        "begin_year", "begin_period", "end_year", "end_period", "landed_at"],
    "code_lookups": ["dim", "code", "name", "display_level", "selectable", "sort_sequence",
                     "source_file"],
    "population_docs": ["doc_id", "url", "fetched_at", "body"],
    "listing_pages": ["page_id", "url", "fetched_at", "html"],
    "fetch_responses": ["response_id", "page_id", "url", "fetched_at", "status", "error",
                        "content"],
}


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir``.

    Only the known columns are selected, so later projections prune the scan.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    cols = RAW_TABLES.get(name)
    return df.select(*cols) if cols else df
