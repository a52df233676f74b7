"""Removal of long passages that occur more than once, by merging sorted suffixes.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts anywhere
else.  A suffix array of the whole corpus would show this by common prefixes of
neighbours.  Here suffixes are sampled at anchors: the gram with the smallest hash in each
window of ``LENGTH`` bytes.  Equal windows have the same anchor at the same place, so only
suffixes at equal grams have to be interleaved.  Each comes with the bytes before it, as in
a Burrows-Wheeler transform.  All start in one interval for their gram; reading one more
byte of every suffix at a time, the interleave of all shards is refined, which gives the
intervals with a common prefix of each length without sorting suffixes again.  The bytes
before them then split the intervals further to the left, and what is left together for
``LENGTH`` bytes in all is a repeat.

Most repeats are settled before that: the stretch of text whose windows share an anchor is
described by a digest, and a digest that occurs twice is a repeat as a whole.  Only one
stretch for each digest is compared with others at the same gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns
from serieslake.llm.storage import Workspace

LENGTH = 400
GRAM = 32
#: Places in a text are packed beside the hashes of grams; longer texts are taken in parts.
PART = 1 << 22
#: Stretches that are interleaved at once; all of one gram stay together.
ROWS = 4000
STRETCH = "gram bigint, digest bigint, start int, stop int, anchor int"


def _smallest_grams(data: np.ndarray) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the place of its smallest gram, the first of equals."""
    n = len(data) - 7
    words = np.empty(n, np.uint64)
    for r in range(8):
        count = (len(data) - r) // 8
        words[r::8] = data[r:r + 8 * count].view("<u8")
    m = len(data) - GRAM + 1
    mixed = np.zeros(m, np.uint64)
    for k in range(GRAM // 8):
        mixed = (mixed ^ words[8 * k:8 * k + m]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    keys = (mixed & ~np.uint64(PART * 2 - 1)) | np.arange(m, dtype=np.uint64)
    span = LENGTH - GRAM + 1
    filled = np.full(-(-m // span) * span, np.iinfo(np.uint64).max)
    filled[:m] = keys
    blocks = filled.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    windows = len(data) - LENGTH + 1
    least = np.minimum(ahead[:windows], behind[span - 1:span - 1 + windows])
    return (least & np.uint64(PART * 2 - 1)).astype(np.int64)


def stretches(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """Runs of window starts [start, stop) that share an anchor, with gram and digest."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = []
    for begin in range(0, max(0, len(data) - LENGTH + 1), PART):
        part = data[begin:begin + PART + LENGTH - 1]
        anchors = _smallest_grams(np.frombuffer(part, np.uint8))
        edges = np.flatnonzero(np.diff(anchors, prepend=-1))
        for start, stop, at in zip(edges.tolist(), [*edges[1:].tolist(), len(anchors)],
                                   anchors[edges].tolist(), strict=True):
            gram = xxhash.xxh3_64_intdigest(part[at:at + GRAM])
            digest = xxhash.xxh3_64_intdigest(part[start:stop + LENGTH - 1], at - start)
            found.append((gram - (1 << 63), digest - (1 << 63), begin + start, begin + stop, begin + at))
    return found


def _refined(intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Split intervals of equal strings by one more byte."""
    return np.unique(intervals * 256 + symbols, return_inverse=True)[1]


def repeated_offsets(grams: np.ndarray, texts: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """For each stretch and distance o, whether the window that begins o bytes before its anchor repeats.

    ``texts`` differ for equal grams; ``anchors`` are the places of the grams in them.
    """
    rows = len(texts)
    reach = LENGTH - GRAM
    after, before = np.zeros((LENGTH, rows), np.uint8), np.zeros((reach, rows), np.uint8)
    for i, (text, at) in enumerate(zip(texts, anchors.tolist(), strict=True)):
        data = np.frombuffer(text, np.uint8)
        after[:min(LENGTH, len(data) - at), i] = data[at:at + LENGTH]
        before[:at, i] = data[:at][::-1]
    own = np.unique(grams, return_inverse=True)[1].astype(np.int64)
    common = np.empty((LENGTH + 1, rows), np.int32)
    state = own
    for depth in range(GRAM, LENGTH):
        common[depth] = state
        state = _refined(state, after[depth])
    common[LENGTH] = state
    sizes = np.array([len(t) for t in texts]) - LENGTH + 1
    nearest = anchors - sizes + 1
    out = np.zeros((rows, reach + 1), bool)
    state = own
    for o in range(reach + 1):
        if o:
            state = _refined(state, before[o - 1])
        here = np.flatnonzero((nearest <= o) & (o <= anchors))
        _, place, count = np.unique(state[here] * rows + common[LENGTH - o][here],
                                    return_inverse=True, return_counts=True)
        out[here, o] = count[place] > 1
    return out


def _interleave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches (gram, digest, anchor, bytes) that come sorted by gram and digest."""
    held: list[tuple[int, int, int, bytes]] = []

    def settle(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        anchors = np.array([r[2] for r in rows])
        flags = repeated_offsets(np.array([r[0] for r in rows]), [r[3] for r in rows], anchors)
        out: list[tuple[int, int, list[dict]]] = []
        for i in np.flatnonzero(flags.any(axis=1)).tolist():
            starts = np.sort(anchors[i] - np.flatnonzero(flags[i]))
            cut = np.flatnonzero(np.diff(starts) > 1) + 1
            out.append((rows[i][0], rows[i][1], [{"a": int(p[0]), "b": int(p[-1]) + 1} for p in np.split(starts, cut)]))
        types = (pa.int64(), pa.int64(), pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)],
                                          names=["gram", "digest", "parts"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and row[:2] == held[-1][:2]:
                continue
            if len(held) >= ROWS and row[0] != held[-1][0]:
                yield settle(held)
                held = []
            held.append(row)
    if held:
        yield settle(held)


def _without(text: str | None, parts: list | None) -> tuple[bytes, int, int]:
    """The bytes outside all repeated windows, and the number of bytes and runs removed."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for part in sorted((p["a"], p["b"] + LENGTH - 1) for p in parts or ()):
        if part[0] > end:
            runs += 1
            kept.append(data[at:part[0]])
            end = part[0]
        removed += max(0, part[1] - end)
        end = at = max(end, part[1])
    return b"".join([*kept, data[at:]]), removed, runs


def remove_repeats(docs: DataFrame, work: Workspace) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``; kept is binary.

    A NULL text is empty.  Rows repeated as a whole repeat each other's passages.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    found = with_text_columns(docs, "text", ["doc_id", "mark"], f"runs array<struct<{STRETCH}>>".replace(
        " bigint", ":bigint").replace(" int", ":int"), lambda: lambda texts: [[
            [dict(zip(("gram", "digest", "start", "stop", "anchor"), s, strict=True)) for s in stretches(t)]
            for t in texts]])
    runs = work.keep(found.select("doc_id", "mark", F.explode("runs").alias("r")).select("doc_id", "mark", "r.*"), "runs")
    place = F.struct("doc_id", "mark", "start", "stop", "anchor")
    digests = work.keep(runs.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first")), "digests")
    shared = digests.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # One stretch of each digest, cut out of its text, for grams with more than one.
    wanted = digests.join(shared, "gram").select("gram", "digest", "first.*").groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("gram", "digest", "start", "stop", "anchor")).alias("cuts"))
    same = lambda other: docs["doc_id"].eqNullSafe(other["doc_id"]) & (docs["mark"] == other["mark"])
    cuts = docs.join(wanted, same(wanted)).select(docs["text"], F.explode("cuts").alias("c")).select(
        "c.gram", "c.digest", (F.col("c.anchor") - F.col("c.start")).alias("anchor"),
        F.substring(F.col("text").cast("binary"), F.col("c.start") + 1,
                    F.col("c.stop") - F.col("c.start") + LENGTH - 1).alias("bytes"))
    parts = cuts.repartition("gram").sortWithinPartitions("gram", "digest").mapInArrow(
        _interleave, "gram bigint, digest bigint, parts array<struct<a:int,b:int>>")
    whole = digests.where("n > 1").select("gram", "digest", F.lit(None).cast("array<struct<a:int,b:int>>").alias("parts"))
    once = digests.where("n = 1").select("gram", "digest")
    repeated = work.keep(whole.union(parts.join(once, ["gram", "digest"])), "repeated")
    spans = runs.join(repeated, ["gram", "digest"]).select("doc_id", "mark", F.when(
        F.col("parts").isNull(), F.array(F.struct(F.col("start").alias("a"), F.col("stop").alias("b")))).otherwise(
        F.transform("parts", lambda p: F.struct((p["a"] + F.col("start")).alias("a"), (p["b"] + F.col("start")).alias("b"))))
        .alias("spans")).groupBy("doc_id", "mark").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    joined = docs.join(spans, same(spans), "left").select(docs["doc_id"], docs["text"], spans["spans"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                kept = [_without(t, s) for t, s in zip(texts, part.column(2).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(k[0]) + k[1] for k in kept], pa.int64()),
                    pa.array([k[1] for k in kept], pa.int64()), pa.array([k[2] for k in kept], pa.int64()),
                    pa.array([k[0] for k in kept], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
