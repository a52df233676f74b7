"""Run Python over the texts of a DataFrame in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Texts are handed to Python in slices of about this many bytes.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together take about ``limit`` bytes.

    A single longer text forms a slice of its own.
    """
    rows = batch.num_rows
    step = max(1, min(rows, rows * limit // max(1, batch.column(column).nbytes)))
    for start in range(0, rows, step):
        part = batch.slice(start, step)
        if part.num_rows == 1 or part.column(column).nbytes <= 4 * limit:
            yield part
        else:  # long texts lie together here
            for row in range(part.num_rows):
                yield part.slice(row, 1)


def with_text_columns(df: DataFrame, text: str, keep: Sequence[str], added: str,
                      start: Callable[[], Callable[[list], Sequence]]) -> DataFrame:
    """The ``keep`` columns of ``df`` and new ones computed from its texts.

    ``added`` is a DDL list of the new columns.  ``start`` is called once in each
    task and returns a function from a list of texts (None for NULL) to one
    sequence of values for each new column.
    """
    new = _parse_datatype_string(added)
    kept = df.select(*[df[f"`{name}`"] for name in keep])
    schema = StructType(list(kept.schema.fields) + list(new.fields))
    types = [f.type for f in to_arrow_schema(new)]
    width = len(keep)
    source = df.select(*[df[f"`{name}`"] for name in keep], df[f"`{text}`"].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        names = schema.fieldNames()
        for batch in batches:
            for part in slices(batch, width) if batch.num_rows else ():
                values = compute(part.column(width).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[:width] + arrays, names=names)

    return source.mapInArrow(run, schema)
