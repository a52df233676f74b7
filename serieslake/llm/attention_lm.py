"""Language-model scores: word frequencies and a small causal attention model.

The base score of a text comes from the counts of its words in all training documents.
The counts of the most frequent words go to every task; the rest of a text's words meet
their counts in a join, so the table of counts can be of any size.

The model reads subword ids.  Self-attention over the ids before a place gives the
chances of the next id's class, and the id's share of its class comes from the counts of
all training documents.  Classes hold ids that have similar neighbours, and similar classes
form groups: the chance of a class is that of its group times its chance in the group, so
that an id costs one softmax over the groups and one over a group.  Long texts are cut into
windows that overlap: each id is scored once, with at least ``CONTEXT`` ids before it.

Classes and weights are learned from all text of all training documents.  In each round,
every task takes steps through its own share of the windows, starting from common weights;
the changes are averaged in a grouped aggregation, and the driver sees only their means.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import slices, with_text_columns
from serieslake.llm.simhash import LOWER
from serieslake.llm.storage import Workspace
from serieslake.llm.word_bpe import word_encoder

CONTEXT = 16
SCORED = 32
WIDTH = 16
HIDDEN = 32
GROUPS = 16
CLASSES = 256
IN_GROUP = CLASSES // GROUPS
#: Words whose counts are sent to every task.
FREQUENT = 100_000
#: Ids whose places around an id describe it, cells of that description, and its projected width.
COMMON = 512
STEPS = (-2, -1, 1, 2)
CELLS = COMMON * len(STEPS)
PROJECTED = 256
#: Ids whose cells a task counts in memory; those of rarer ones go to the aggregation at once.
COUNTED = 8192
#: Rounds in which all training windows are read once, whatever the size of the corpus.
ROUNDS = 8
WEIGHTS = ("embed", "query", "key", "value", "near", "inner", "outer", "bias")
#: Windows in a training step, and windows scored together.
BATCH = 32
TOGETHER = 128


def _streams(batches: Iterator[pa.RecordBatch], gap: bytes = b"") -> Iterator[np.ndarray]:
    """The ids of a few texts at a time, with ``gap`` after each."""
    for batch in batches:
        for part in slices(batch, 0) if batch.num_rows else ():
            yield np.frombuffer(b"".join(ids + gap for ids in part.column(0).to_pylist()), "<u4")


def id_counts(ids: DataFrame, size: int) -> np.ndarray:
    """How often each id below ``size`` occurs in the texts of ``ids`` (ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for stream in _streams(batches):
            total += np.bincount(stream, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])
    found = ids.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["id"].to_numpy()] = found["n"].to_numpy()
    return out


def neighbour_vectors(ids: DataFrame, rank: np.ndarray) -> np.ndarray:
    """A vector for each rank: which common ids stand within two places, and where.

    ``rank`` orders the ids by frequency; ids with -1 get no vector.  The square roots of
    the counts are projected to ``PROJECTED`` random directions, which keeps their angles.
    """
    size = len(rank)
    shared = ids.sparkSession.sparkContext.broadcast(np.append(rank, -1))

    def batch_of(cells: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n.astype(np.int64))], names=["cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros((COUNTED, len(STEPS), COMMON), np.int32)
        for stream in _streams(batches, np.full(2, size, "<u4").tobytes()):
            ranks = shared.value[stream]
            for k, step in enumerate(STEPS):
                a, b = (ranks[-step:], ranks[:step]) if step < 0 else (ranks[:-step], ranks[step:])
                seen = (a >= 0) & (b >= 0) & (b < COMMON)
                a, b = a[seen], b[seen]
                inside = a < COUNTED
                rows = int(a[inside].max(initial=-1)) + 1
                counts = np.bincount(a[inside] * COMMON + b[inside], minlength=rows * COMMON)
                often[:rows, k] += counts.reshape(rows, COMMON)
                cells = a[~inside] * CELLS + k * COMMON + b[~inside]
                yield batch_of(*np.unique(cells, return_counts=True))
        often = often.ravel()
        used = np.flatnonzero(often)
        for at in range(0, len(used), 1 << 18):
            yield batch_of(used[at:at + (1 << 18)], often[used[at:at + (1 << 18)]])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(4).normal(0, 1, (CELLS, PROJECTED)).astype(np.float32)
        for batch in batches:
            rows, at = np.unique(batch.column(0).to_numpy() // CELLS, return_inverse=True)
            near = np.zeros((len(rows), CELLS), np.float32)
            near[at, batch.column(0).to_numpy() % CELLS] = np.sqrt(batch.column(1).to_numpy())
            vectors = [v.tobytes() for v in near @ directions]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(vectors, pa.binary())], names=["rank", "vector"])

    cells = ids.select("ids").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = cells.repartitionByRange("cell").sortWithinPartitions("cell").mapInArrow(
        project, "rank bigint, vector binary").orderBy("rank", "vector").toArrow()
    out = np.zeros((int(rank.max(initial=-1)) + 1, PROJECTED), np.float32)
    if found.num_rows:  # a rank whose cells lie in two batches has two parts
        parts = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32).reshape(-1, PROJECTED)
        np.add.at(out, found["rank"].to_numpy(), parts)
    return out


def neighbour_classes(ids: DataFrame, counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each id: k-means over the ids that stand within two places.

    Ids seen fewer than three times in all training documents share the last class.  Each
    run of ``IN_GROUP`` classes is a group of similar ones.
    """
    found = np.full(len(counts), classes - 1)
    often = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts >= 3)]
    if len(often) >= classes:
        rank = np.full(len(counts), -1)
        rank[often] = np.arange(len(often))
        near = neighbour_vectors(ids, rank)
        near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-6)
        centres = near[:classes - 1].copy()
        for _ in range(8):
            label = (near @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, label, near)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
        places = np.full(classes, classes - 1)
        places[similar_order(centres, IN_GROUP)] = np.arange(classes - 1)
        found[often] = places[label]
    return found


def similar_order(centres: np.ndarray, size: int) -> np.ndarray:
    """Order centres so that each run of ``size`` holds similar ones.

    Halves them, at a multiple of ``size``, along the direction in which they differ most.
    """
    if len(centres) <= size:
        return np.arange(len(centres))
    spread = centres - centres.mean(axis=0)
    along = np.linalg.eigh(spread @ spread.T)[1][:, -1]
    order = np.argsort(along, kind="stable")
    middle = -(-len(centres) // (2 * size)) * size
    return np.concatenate([part[similar_order(centres[part], size)] for part in (order[:middle], order[middle:])])


def _softmax(z: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax down each column, in place, and its natural log at one row of it."""
    if not z.shape[1]:
        return z, np.zeros(0)
    z -= z.max(axis=0)
    at = z[row, np.arange(z.shape[1])].astype(np.float64)
    np.exp(z, out=z)
    total = z.sum(axis=0)
    z /= total
    return z, at - np.log(total)


class AttentionModel:
    """One causal attention head and one hidden layer over subword ids."""

    def __init__(self, size: int, classes: np.ndarray):
        rng = np.random.default_rng(3)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.size = size  # ids from here on: the start and the end of a text
        self.classes = np.concatenate((classes, [CLASSES, CLASSES + 1]))
        shared = rng.normal(0, 0.5, (CLASSES + 2, WIDTH))
        self.embed = (shared[self.classes] + rng.normal(0, 0.1, (size + 2, WIDTH))).astype(np.float32)
        self.query, self.key, self.value = draw(WIDTH, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH)
        self.near = np.zeros((SCORED, CONTEXT + SCORED), np.float32)
        # Outputs: the classes by group, then the groups, then the end of a text.
        self.inner, self.outer = draw(2 * WIDTH, HIDDEN), draw(HIDDEN, CLASSES + GROUPS + 1)
        self.bias = np.zeros(CLASSES + GROUPS + 1, np.float32)
        self.log_share = np.zeros(size + 2)
        #: Running sizes of the gradients, which scale the steps.
        self.sizes = {name: np.full_like(getattr(self, name), 1e-4) for name in WEIGHTS}
        last = CONTEXT + np.arange(SCORED)[:, None]
        self.mask = np.where(np.arange(CONTEXT + SCORED) <= last, 0, -1e9).astype(np.float32)

    def set_counts(self, counts: np.ndarray) -> None:
        """The share of each id in its class, from the counts of all training documents."""
        smooth = np.concatenate((counts, [0, 0])) + 0.5
        total = np.bincount(self.classes, weights=smooth)
        self.log_share = np.log(smooth / total[self.classes])

    def windows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and targets of a text; targets after its end are -1."""
        n = len(ids) + 1
        rows = -(-n // SCORED)
        inputs = np.full(CONTEXT + rows * SCORED, self.size, np.int64)
        inputs[CONTEXT + 1:CONTEXT + n] = ids
        targets = np.full(rows * SCORED, -1, np.int64)
        targets[:n - 1], targets[n - 1] = ids, self.size + 1
        at = np.arange(rows)[:, None] * SCORED + np.arange(CONTEXT + SCORED)
        return inputs[at], targets.reshape(rows, SCORED)

    def _forward(self, inputs: np.ndarray):
        x = self.embed[inputs]
        here = x[:, CONTEXT:]
        q, k, v = here @ self.query, x @ self.key, x @ self.value
        a = q @ k.transpose(0, 2, 1)
        a += self.near + self.mask
        a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        joined = np.concatenate((here, a @ v), axis=2)
        return x, q, k, v, a, joined, np.maximum(joined @ self.inner, 0)

    def _outputs(self, hidden: np.ndarray, group: np.ndarray, place: np.ndarray):
        """Chances of the groups, and of the classes in each target's own group, with their logs at the targets.

        ``hidden`` has a column for each target; targets are in the order of their groups.
        """
        weights, bias = self.outer.T, self.bias[:, None]
        groups, found = _softmax(weights[CLASSES:] @ hidden + bias[CLASSES:], group)
        parts = self._parts(group)
        own = np.empty((IN_GROUP, parts[-1][2] if parts else 0), hidden.dtype)
        for rows, start, stop in parts:
            np.matmul(weights[rows], hidden[:, start:stop], out=own[:, start:stop])
            own[:, start:stop] += bias[rows]
        own, inside = _softmax(own, place[:own.shape[1]])
        found[:len(inside)] += inside
        return groups, own, parts, found

    @staticmethod
    def _parts(group: np.ndarray) -> list[tuple[slice, int, int]]:
        """The outputs of each group's classes, and where its targets start and stop."""
        bounds = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
        return [(slice(g * IN_GROUP, (g + 1) * IN_GROUP), bounds[g], bounds[g + 1])
                for g in range(GROUPS) if bounds[g] < bounds[g + 1]]

    def log_chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural-log probability of each target; 0 where there is none."""
        order, group, place = self._places(targets)
        chances = np.zeros(targets.size)
        hidden = self._forward(inputs)[-1].reshape(-1, HIDDEN)[order].T
        chances[order] = self._outputs(hidden, group, place)[-1] + self.log_share[targets.ravel()[order]]
        return chances.reshape(targets.shape)

    def _places(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where targets stand, by group, with their groups and their classes' places in these.

        The end of a text is the last group.
        """
        there = np.flatnonzero(targets.ravel() >= 0)
        classes = self.classes[targets.ravel()[there]]
        group = np.minimum(classes // IN_GROUP, GROUPS).astype(np.int8)
        order = np.argsort(group, kind="stable")
        return there[order], group[order], classes[order] % IN_GROUP

    def score(self, texts: list[np.ndarray]) -> list[float]:
        """log10 probability of each text, its end included."""
        parts = [self.windows(ids) for ids in texts]
        inputs, targets = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        each = [self.log_chances(inputs[at:at + TOGETHER], targets[at:at + TOGETHER]).sum(axis=1)
                for at in range(0, len(inputs), TOGETHER)]
        starts = np.cumsum([0] + [len(p[0]) for p in parts[:-1]])
        return (np.add.reduceat(np.concatenate(each), starts) / math.log(10)).tolist()

    def state(self) -> np.ndarray:
        """Weights and sizes of gradients side by side, in rows of ``WIDTH`` each; row i is id i at first."""
        both = []
        for parts in ([getattr(self, name) for name in WEIGHTS], self.sizes.values()):
            flat = np.concatenate([p.ravel() for p in parts])
            both.append(np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH))
        return np.concatenate(both, axis=1)

    def set_state(self, state: np.ndarray) -> None:
        for half, parts in ((state[:, :WIDTH], [getattr(self, name) for name in WEIGHTS]),
                            (state[:, WIDTH:], self.sizes.values())):
            flat, at = half.ravel(), 0
            for p in parts:
                p[...] = flat[at:at + p.size].reshape(p.shape)
                at += p.size

    def train(self, texts: list[np.ndarray], rate: float = 0.1) -> tuple[np.ndarray, int]:
        """One pass over all windows of the texts; how often each id was read, and the number of windows."""
        parts = [self.windows(ids) for ids in texts]
        inputs, targets = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        order = np.random.default_rng(5).permutation(len(inputs))
        for rows in np.array_split(order, max(1, len(inputs) // BATCH)):
            used, steps = self._gradients(inputs[rows], targets[rows])
            for name, g in steps.items():
                at = used if name == "embed" else ...
                self.sizes[name][at] += g * g
                getattr(self, name)[at] -= rate * g / np.sqrt(self.sizes[name][at])
        return np.bincount(inputs.ravel(), minlength=self.size + 2), len(inputs)

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The ids that were read, and the gradients; that of ``embed`` has a row for each of these ids."""
        x, q, k, v, a, joined, hidden = self._forward(inputs)
        order, group, place = self._places(targets)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        seen = flat(hidden)[order].T
        groups, own, parts, _ = self._outputs(seen, group, place)
        # Errors of the outputs: chances less one at the target.
        for chances, row in ((groups, group), (own, place[:own.shape[1]])):
            chances[row, np.arange(chances.shape[1])] -= 1
            chances /= max(1, len(order))
        outer, bias = np.zeros_like(self.outer), np.zeros_like(self.bias)
        outer[:, CLASSES:], bias[CLASSES:] = seen @ groups.T, groups.sum(axis=1)
        back = self.outer[:, CLASSES:] @ groups
        for rows, start, stop in parts:
            outer[:, rows], bias[rows] = seen[:, start:stop] @ own[:, start:stop].T, own[:, start:stop].sum(axis=1)
            back[:, start:stop] += self.outer[:, rows] @ own[:, start:stop]
        d_hidden = np.zeros_like(hidden)
        flat(d_hidden)[order] = back.T
        d_hidden *= hidden > 0
        d_joined = d_hidden @ self.inner.T
        d_here, d_out = d_joined[..., :WIDTH], d_joined[..., WIDTH:]
        d_a = d_out @ v.transpose(0, 2, 1)
        d_a = a * (d_a - (d_a * a).sum(axis=2, keepdims=True))
        d_v, d_q, d_k = a.transpose(0, 2, 1) @ d_out, d_a @ k, d_a.transpose(0, 2, 1) @ q
        d_x = d_v @ self.value.T + d_k @ self.key.T
        d_x[:, CONTEXT:] += d_here + d_q @ self.query.T
        order = np.argsort(inputs, axis=None, kind="stable")
        used, starts = np.unique(inputs.ravel()[order], return_index=True)
        embed = np.add.reduceat(flat(d_x)[order], starts)
        return used, {"embed": embed, "query": flat(x[:, CONTEXT:]).T @ flat(d_q), "key": flat(x).T @ flat(d_k),
                      "value": flat(x).T @ flat(d_v), "near": d_a.sum(axis=0), "inner": flat(joined).T @ flat(d_hidden),
                      "outer": outer, "bias": bias}


def lowered_words(text: str = "text") -> Column:
    """Words between ASCII white space, A-Z lower-cased; NULL has none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    body = F.translate(F.coalesce(F.col(text), F.lit("")), upper, lower)
    return F.array_remove(F.split(body, r"[ \x09-\x0D]+"), "")


def _as_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def _mean_changes(ids: DataFrame, model: AttentionModel) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the model's state, and their mean change after each task has learned from its texts.

    A task counts as often as it used the row, so what few tasks have seen isn't diluted.
    """
    shared = ids.sparkSession.sparkContext.broadcast(model)
    names = [f"c{k}" for k in range(2 * WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        before = own.state()
        uses = np.zeros(len(before), np.int64)
        for batch in batches:
            for part in slices(batch, 0) if batch.num_rows else ():
                read, windows = own.train([_as_ids(t) for t in part.column(0).to_pylist()])
                uses[:len(read)] += read
                uses[len(read):] += windows
        rows = np.flatnonzero(uses)
        change = (own.state()[rows] - before[rows]).astype(np.float64) * uses[rows, None]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(uses[rows]), *map(pa.array, change.T.copy())],
                                         names=["row", "n", *names])

    found = ids.select("ids").mapInArrow(run, f"row bigint, n bigint, {', '.join(f'{c} double' for c in names)}")
    found = found.groupBy("row").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in names]).toArrow()
    shared.unpersist()
    return found["row"].to_numpy(), np.stack([found[c].to_numpy() for c in names], axis=1)


def train_model(ids: DataFrame, size: int) -> AttentionModel:
    """A model of all training texts: ``ids`` (row, ids) holds each with a number of its own."""
    counts = id_counts(ids, size)
    model = AttentionModel(size, neighbour_classes(ids, counts))
    for turn in range(ROUNDS):
        rows, change = _mean_changes(ids.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn), model)
        state = model.state()
        state[rows] += change
        model.set_state(state)
    model.set_counts(counts)
    return model


def score_documents(docs: DataFrame, held_out: Column, work: Workspace,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents from those that aren't held out.

    One row for each row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.  A NULL text is empty: its end is its only token.  With nothing
    to learn from, all words are unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    words = training.select(F.explode(lowered_words()).alias("word"))
    counts = work.keep(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    below = math.log10(total + 0.5 * (distinct + 1))
    log = lambda n: math.log10(n + 0.5) - below
    frequent = {r["word"].encode("utf-8", "surrogatepass"): log(r["n"])
                for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toLocalIterator()}
    shared = spark.sparkContext.broadcast(frequent)

    def start():
        known, encoder = shared.value, word_encoder(tokenizer_dir)
        row = TaskContext.get().partitionId() << 40

        def compute(texts: list[str | None]):
            nonlocal row
            out = [[], [], [], [], [], []]
            for text in texts:
                all_words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
                logs = list(map(known.get, all_words))
                rare = [w.decode("utf-8", "surrogatepass") for w, v in zip(all_words, logs, strict=True) if v is None]
                base = math.fsum(v for v in logs if v is not None) + log(ends)
                for column, value in zip(out, (row, len(all_words) + 1, len(all_words) - len(rare) + (ends > 0),
                                               base, rare), strict=False):
                    column.append(value)
                row += 1
            out[5] = [encoder.encode(t or "") for t in texts]
            return out
        return compute

    read = work.keep(with_text_columns(
        docs, "text", ["doc_id", "held_out"],
        "row bigint, n_tokens bigint, n_known bigint, base double, rare array<string>, ids binary", start),
        "read", compression="zstd")
    model = spark.sparkContext.broadcast(train_model(
        read.where(~F.col("held_out")), word_encoder(tokenizer_dir).tokenizer.get_vocab_size()))
    scored = with_text_columns(
        read, "ids", ["doc_id", "held_out", "row", "n_tokens", "n_known", "base"], "score double",
        lambda: lambda texts: [model.value.score([_as_ids(t) for t in texts])])
    rare = read.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - below).alias("more_base"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")
