"""Intermediate tables kept on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from serieslake.session import run_dir


class Workspace:
    """A new folder on shared storage for the intermediate tables of one run.

    A table written here is read back from storage, so a later loss of executors
    costs no recomputation and the result cannot differ between two reads.
    """

    def __init__(self, spark, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def keep(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
