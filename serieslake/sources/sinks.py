"""Dataset sinks.

``publish`` makes a new version of a dataset current without touching the old
one: each run writes a new version folder, then adds a small pointer file whose
name sorts after every earlier pointer.  Readers follow the greatest pointer,
so a rerun replaces the contents readers see, a stopped run leaves the previous
version readable, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it names."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of many part files."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _add_pointer(spark: SparkSession, path: str, version: str) -> None:
    """Add a pointer to ``version``; its name sorts after all earlier pointers."""
    name = f"{_POINTER}-{time.time_ns():020d}-{uuid.uuid4().hex}"
    fs, _, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{path}/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    fs.rename(tmp, Path(f"{path}/{name}"))


def _current_version(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    pointers = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                      if st.getPath().getName().startswith(_POINTER + "-"))
    if not pointers:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}/{pointers[-1]}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the dataset at ``path`` and point readers at it.

    Returns the version folder written.
    """
    spark = df.sparkSession
    version = f"{path}/v-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    _add_pointer(spark, path, version.rsplit("/", 1)[1])
    return version


def read_published(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a dataset written by ``publish``.

    With ``schema``, columns come in its order; an empty partitioned dataset can only be read so.
    """
    current = _current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no published version under {path}")
    if schema is None:
        return spark.read.parquet(f"{path}/{current}")
    return spark.read.schema(schema).parquet(f"{path}/{current}").select(*schema.names)


def register_table(spark: SparkSession, name: str, path: str, comment: str) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path``, with a comment.

    The table is external: re-registering replaces only catalog metadata, never
    data.  An existing managed table of that name is refused rather than dropped.
    Partition folders are discovered from the data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", description=comment)
    if _is_partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def publish_table(df: DataFrame, path: str, name: str, comment: str,
                  partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as a new version at ``path`` and make catalog table ``name`` read it."""
    version = publish(df, path, partition_by)
    register_table(df.sparkSession, name, version, comment)
    return version


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))
