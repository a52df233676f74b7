"""SimHash near-duplicates by multi-index hashing.

A fingerprint has 64 bits; two texts are linked when at most ``MAX_BITS`` of them
differ.  Fingerprints are cut into two segments of 32 bits.  One of the segments of
a linked pair differs in at most two bits, so both fingerprints lie within one bit
of a common segment value.  Every distinct fingerprint is therefore filed under the
33 values in the ball of radius one around each of its segments; fingerprints that
meet under a value are verified on all 64 bits.

Copies share a fingerprint and are combined before anything is filed.  Where many
fingerprints meet, links are found by growing one component at a time: a member is
compared only with those not reached yet, so a dense group costs little more than its
size and never lists all its pairs, while no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns
from serieslake.llm.components import connected_components
from serieslake.llm.storage import Workspace

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z lower-cased, words split at ASCII white space.

    A bit is set when it is set in over half the hashes of the word shingles, repeats
    included.  A text with fewer words is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - size + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[min(size, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)])
    counts = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(rows[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def add_fingerprints(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``fp``, the fingerprint as a signed long."""
    return with_text_columns(docs, text, keep, "fp bigint", lambda: lambda texts: [
        [_signed(fingerprint(t)) for t in texts]])


def _component_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints."""
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                queue.extend(found)
                yield from ((at, other) for other in found)


def _links_of_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key."""
    held_key = np.empty(0, np.int64)
    held_fp = np.empty(0, np.uint64)

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.diff(keys)) + 1
        starts = np.concatenate(([0], edge))
        sizes = np.diff(np.concatenate((starts, [len(keys)])))
        two = starts[sizes == 2]
        close = np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits
        a, b = [fps[two][close]], [fps[two + 1][close]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            found = list(_component_links(fps[start:start + size], max_bits))
            if found:
                pairs = np.array(found, np.uint64)
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
        pairs = np.unique(np.stack((np.concatenate(a), np.concatenate(b)), axis=1), axis=0)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(pairs[:, k]).view(np.int64)) for k in (0, 1)], names=["a", "b"])

    parts = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        rows += batch.num_rows
        if rows < 200_000 or parts[0][0][0] == parts[-1][0][-1]:
            continue
        held_key = np.concatenate([p[0] for p in parts])
        held_fp = np.concatenate([p[1] for p in parts])
        last = int(np.searchsorted(held_key, held_key[-1]))  # the last key may go on
        yield links(held_key[:last], held_fp[:last])
        parts, rows = [(held_key[last:], held_fp[last:])], len(held_key) - last
    if parts:
        yield links(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all of ``fp`` within ``max_bits`` (at most 5) differing bits.

    ``distinct`` holds each fingerprint once.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("balls of radius one in two segments find up to 5 differing bits")
    ball = F.transform(F.sequence(F.lit(0), F.lit(32)), lambda i: F.when(
        i == 32, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    keys = F.concat(F.transform(ball, lambda bit: low.bitwiseXOR(bit)),
                    F.transform(ball, lambda bit: high.bitwiseXOR(bit) + F.lit(1 << 32)))
    filed = distinct.select(F.explode(keys).alias("key"), "fp")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links_of_sorted(batches, max_bits), "a bigint, b bigint").distinct()


def _first_of_components(fingerprints: DataFrame, first: Column, work: Workspace, max_bits: int) -> DataFrame:
    """(root, fp, first) for each distinct fp: its component, and the smallest ``first`` among its rows."""
    by_fp = work.keep(fingerprints.groupBy("fp").agg(F.min(first).alias("first")), "fingerprints")
    roots = work.keep(connected_components(fingerprint_links(by_fp.select("fp"), max_bits), work), "roots")
    return by_fp.join(roots, by_fp["fp"] == roots["node"], "left").select(
        F.coalesce("root", "fp").alias("root"), "fp", "first")


def near_duplicates(fingerprints: DataFrame, work: Workspace, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for each row of (doc_id, fp).

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  Documents without words share fingerprint 0 and so a component.  A NULL
    doc_id is never the smallest unless its component has no other.
    """
    placed = _first_of_components(fingerprints, F.col("doc_id"), work, max_bits)
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    component = placed.join(least, "root").select("fp", "component_id")
    return fingerprints.join(component, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, work: Workspace) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so different texts stay when they share a
    doc_id or have none.  A row without a doc_id stands for its component only when no
    other row there has one.
    """
    keyed = work.keep(docs.withColumn("__key", F.monotonically_increasing_id()), "keyed")
    fps = work.keep(add_fingerprints(
        keyed.withColumn("__hash", F.xxhash64("text")), ["doc_id", "__hash", "__key"]), "documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__hash", "__key")
    chosen = _first_of_components(fps, order, work, MAX_BITS).groupBy("root").agg(F.min("first").alias("first"))
    return keyed.join(chosen.select("first.__key"), "__key", "left_semi").drop("__key")
