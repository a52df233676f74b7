"""Token ids of a corpus in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK``.  From each block its minimum is subtracted; the
rest is packed at a width that fits ``FIT`` of the values, and the high bits of the few
larger ones go to an exception list.  A segment holds the blocks of consecutive
documents behind an index of block starts, so that any block can be read alone.

The file is a Parquet dataset with one row for each segment, in ascending doc_id order:

- ``part``, ``segment``: place in the corpus;
- ``doc_ids``, ``lengths``: documents of the segment and their numbers of ids;
- ``blocks``: number of ids (u64), number of blocks (u32), their starts (u32 each,
  from the end of this index), then the blocks.

A block is its minimum (u32), width (u8), number of exceptions (u8), one plane of
``BLOCK / 8`` bytes for each bit of the width, the places of the exceptions (u8 each)
and their high bits (u32 each).  All integers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.arrow import slices
from serieslake.llm.word_bpe import word_encoder

BLOCK = 128
FIT = 0.95
HEAD = 6
SEGMENT_IDS = 1 << 20
END_ID = 1
SEGMENT = ("part int, segment int, doc_ids array<bigint>, lengths array<bigint>, blocks binary")


def pack(ids: np.ndarray, fit: float = FIT) -> bytes:
    """Pack unsigned 32-bit ids; any number of them."""
    n = -(-len(ids) // BLOCK)
    values = np.zeros(n * BLOCK, np.uint32)
    values[:len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(n, BLOCK)
    low = values.min(axis=1, initial=2**32 - 1)
    rest = values - low[:, None]
    # Bits that the value at the chosen percentile needs.
    at = min(BLOCK - 1, int(np.ceil(fit * BLOCK)) - 1)
    width = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(np.float64))[1] if n else np.empty(0, int)
    over = np.where(width < 32, rest.T >> np.minimum(width, 31).astype(np.uint32), 0).T
    extra = np.count_nonzero(over, axis=1)
    plane = BLOCK // 8
    sizes = HEAD + plane * width + 5 * extra
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        block = np.empty((len(rows), HEAD + plane * w), np.uint8)
        block[:, :4] = low[rows].astype("<u4").view(np.uint8).reshape(-1, 4)
        block[:, 4], block[:, 5] = w, extra[rows]
        for bit in range(w):
            block[:, HEAD + plane * bit:HEAD + plane * (bit + 1)] = np.packbits(
                ((rest[rows] >> np.uint32(bit)) & np.uint32(1)).astype(np.uint8), axis=1)
        out[starts[rows][:, None] + np.arange(block.shape[1])] = block
    row, place = np.nonzero(over)
    if len(row):
        nth = np.arange(len(row)) - (np.cumsum(extra) - extra)[row]
        lists = (starts + HEAD + plane * width)[row]
        out[lists + nth] = place
        high = over[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
        out[(lists + extra[row] + 4 * nth)[:, None] + np.arange(4)] = high
    return struct.pack("<QI", len(ids), n) + starts.astype("<u4").tobytes() + out.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The ids of a packed segment."""
    total, n = struct.unpack_from("<QI", data)
    starts = np.frombuffer(data, "<u4", n, 12).astype(np.int64)
    body = np.frombuffer(data, np.uint8, offset=12 + 4 * n)
    plane = BLOCK // 8
    width, extra = body[starts + 4].astype(np.int64), body[starts + 5].astype(np.int64)
    low = np.ascontiguousarray(body[starts[:, None] + np.arange(4)]).view("<u4")
    out = np.zeros((n, BLOCK), np.uint32)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        got = np.zeros((len(rows), BLOCK), np.uint32)
        for bit in range(w):
            bits = np.unpackbits(body[(starts[rows] + HEAD + plane * bit)[:, None] + np.arange(plane)], axis=1)
            got |= bits.astype(np.uint32) << np.uint32(bit)
        out[rows] = got
    row = np.repeat(np.arange(n), extra)
    if len(row):
        nth = np.arange(len(row)) - (np.cumsum(extra) - extra)[row]
        lists = (starts + HEAD + plane * width)[row]
        high = np.ascontiguousarray(body[(lists + extra[row] + 4 * nth)[:, None] + np.arange(4)]).view("<u4").ravel()
        out[row, body[lists + nth]] |= (high.astype(np.uint64) << width[row].astype(np.uint64)).astype(np.uint32)
    return (out + low).reshape(-1)[:total]


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(tokenizer_dir).encode
    end = END_ID.to_bytes(4, "little")
    part, segment = TaskContext.get().partitionId(), 0
    ids: list[bytes] = []
    docs: list[int | None] = []
    held = 0

    def row() -> pa.RecordBatch:
        packed = pack(np.frombuffer(b"".join(ids), "<u4"))
        values = [[part], [segment], [docs], [[len(i) // 4 for i in ids]], [packed]]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                          names=["part", "segment", "doc_ids", "lengths", "blocks"])

    for batch in batches:
        for piece in slices(batch, 1) if batch.num_rows else ():
            for doc, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                docs.append(doc)
                ids.append(encode(text or "") + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield row()
                    ids, docs, held, segment = [], [], 0, segment + 1
    if docs:
        yield row()


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Encode each text, add the end id, and write all ids in ascending doc_id order.

    A NULL text is empty and has the end id alone; a NULL doc_id comes first; rows that
    share a doc_id lie side by side.
    """
    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"]).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _segments(batches, tokenizer_dir), SEGMENT).write.option("compression", "none").parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["blocks"]).astype("<u4", copy=False)
            stops = np.cumsum(np.array(row["lengths"], np.int64))
            starts = stops - row["lengths"]
            view = memoryview(ids).cast("B")
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(stops), pa.int32()), pa.array([row["segment"]] * len(stops), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                pa.array(row["lengths"], pa.int64()),
                pa.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
                         pa.int64())], names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_digests(spark, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the packed ids.

    The offset of a segment is the ids of the parts before it and of the segments before
    it in its part; only one small row for each part meets in one place.
    """
    found = spark.read.schema(SEGMENT).parquet(path).mapInArrow(
        _digests, "part int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    lengths = spark.read.schema(SEGMENT).parquet(path).select(
        "part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lengths.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", before(Window.orderBy("part")).alias("part_start"))
    starts = lengths.withColumn("segment_start", before(Window.partitionBy("part").orderBy("segment")))
    starts = starts.join(parts, "part").select("part", "segment", (
        F.col("part_start") + F.col("segment_start")).alias("base"))
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
