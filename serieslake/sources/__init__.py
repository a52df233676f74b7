"""Readers for the raw inputs and writers for published datasets."""

from serieslake.sources.raw import RAW_TABLES, read_raw
from serieslake.sources.files import read_delimited, read_json_document
from serieslake.sources.sinks import publish, read_published

__all__ = ["RAW_TABLES", "read_raw", "read_delimited", "read_json_document",
           "publish", "read_published"]
