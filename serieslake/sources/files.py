"""File readers: headed delimited text and pretty-printed JSON documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", **options) -> DataFrame:
    """Read headed delimited files with every column as text.

    Header names are stripped of surrounding whitespace, and every value is
    trimmed of spaces (U+0020): an empty field stays NULL while a field of only
    spaces becomes ''.  Leading zeros in codes survive because nothing is inferred.
    Short rows are NULL-padded and extra fields dropped (the CSV reader defaults).
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("inferSchema", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return trim_strings(strip_headers(reader.csv(path)))


def strip_headers(df: DataFrame) -> DataFrame:
    """Column names stripped of surrounding whitespace (any whitespace, as headers vary)."""
    return df.toDF(*[c.strip() for c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Every value trimmed of spaces (U+0020); NULL stays NULL, blanks become ''."""
    return df.select(*[F.trim(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_json_document(spark: SparkSession, path: str,
                       schema: StructType | str | None = None) -> DataFrame:
    """Read multi-line JSON documents, one row per file.

    An explicit schema is recommended: it fixes column types and lets an empty
    record array produce zero rows after exploding.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file" or not rest:
        return fs.LocalFileSystem(), "/" + (rest or folder).lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_bytes(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` unchanged as the file ``file_name`` in a shared folder.

    A file is replaced whole, so readers never see half of one, and a task that runs again
    writes the same bytes.  Returns (file_name, error), with error NULL where all went well; one
    failed file stops no other.  Files are written when the result is computed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        system.create_dir(path)
        for batch in batches:
            errors = []
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                try:
                    if not name or "/" in name or name in (".", ".."):
                        raise ValueError(f"not a file name: {name!r}")
                    part = f"{path}/.{uuid.uuid4().hex}.part"
                    with system.open_output_stream(part, compression=None) as out:
                        out.write(content.as_buffer() or b"")
                    try:
                        system.move(part, f"{path}/{name}")
                    except OSError:
                        system.delete_file(part)  # written just above
                        raise
                    errors.append(None)
                except (OSError, ValueError) as error:
                    errors.append(str(error))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(errors, pa.string())], ["file_name", "error"])

    return files.select("file_name", "content").mapInArrow(run, "file_name string, error string")
