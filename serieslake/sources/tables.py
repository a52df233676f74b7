"""Tables kept on shared storage under fixed names.

``TableStore`` holds whole tables that are replaced at once.  ``PartedTable`` is a table in
folders by the value of one column, of which any number can be replaced together: a small
manifest lists the current folder of every part, and a reader follows the newest manifest,
so it sees all of a change or nothing of it.  A run that is cut short leaves folders that no
manifest names.  A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from serieslake.session import shared_dir
from serieslake.sources.sinks import _add_pointer, _current_version, _fs, publish, read_published


class TableStore:
    """The tables derived from one folder of raw tables; always in the same place for it.

    ``part`` names a set of tables of its own within that place.
    """

    def __init__(self, spark: SparkSession, base_dir: str, part: str = ""):
        digest = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:24]
        self.spark, self.folder = spark, f"{shared_dir(spark)}/serieslake/tables/{digest}{part and "/" + part}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Whether the table was ever written."""
        return _current_version(self.spark, self.path(name)) is not None

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new contents of a table and return them as read back."""
        publish(df, self.path(name), partition_by)
        return read_published(self.spark, self.path(name), df.schema)

    def replace_together(self, name: str, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables that belong together; readers see all of them change at once.

        Each is read as ``<name>/<its own name>``.
        """
        version = uuid.uuid4().hex
        for table, df in tables.items():
            df.write.parquet(f"{self.path(name)}/v-{version}/{table}")
        _add_pointer(self.spark, self.path(name), f"v-{version}")
        return {table: self.read(f"{name}/{table}") for table in tables}

    def read(self, name: str) -> DataFrame:
        """The current contents of a table, by its name."""
        group, _, table = name.partition("/")
        version = _current_version(self.spark, self.path(group))
        if version is None:
            raise FileNotFoundError(f"no table {name} under {self.folder}")
        return self.spark.read.parquet("/".join(filter(None, [self.path(group), version, table])))


class PartedTable:
    """A table in folders by an integer column, with small side tables that change along with it."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path, column
        manifest = _current_version(spark, path)
        self.state = json.loads(manifest) if manifest else {"schema": None, "parts": {}, "sides": {}}

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None before the first write."""
        if self.state["schema"] is None:
            return None
        schema = StructType.fromJson(self.state["schema"])
        wanted = self.state["parts"] if parts is None else {str(p) for p in parts}
        folders = [f"{self.path}/{f}" for p, f in self.state["parts"].items() if p in wanted]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*schema.names)

    def side(self, name: str) -> DataFrame | None:
        """A side table as of the last change, or None."""
        folder = self.state["sides"].get(name)
        return None if folder is None else self.spark.read.parquet(f"{self.path}/{folder}")

    def replace(self, rows: DataFrame, parts: Iterable[int] | None, **sides: DataFrame) -> None:
        """Let ``rows`` take the place of the given parts, or of all.

        A given part without rows is gone afterwards; folders of other parts stay as they are.
        """
        run = uuid.uuid4().hex
        staging = f"{self.path}/_staging/{run}"
        # Splits parts that are large and puts small ones together.
        rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(staging)
        new_sides = {name: f"_sides/{name}-{run}" for name in sides}
        for name, df in sides.items():
            df.write.parquet(f"{self.path}/{new_sides[name]}")
        fs, _, jvm = _fs(self.spark, self.path)
        Path = jvm.org.apache.hadoop.fs.Path
        kept = {} if parts is None else dict(self.state["parts"])
        for part in parts or ():
            kept.pop(str(part), None)
        for found in fs.listStatus(Path(staging)):
            folder = found.getPath().getName()
            if found.isDirectory():
                fs.mkdirs(Path(f"{self.path}/{folder}"))
                if not fs.rename(found.getPath(), Path(f"{self.path}/{folder}/{run}")):
                    raise OSError(f"cannot move {found.getPath()} into {self.path}")
                kept[folder.split("=", 1)[1]] = f"{folder}/{run}"
        fs.delete(Path(staging), True)  # made above, and empty of data now
        self.state = {"schema": rows.schema.jsonValue(), "parts": kept, "sides": self.state["sides"] | new_sides}
        _add_pointer(self.spark, self.path, json.dumps(self.state))
