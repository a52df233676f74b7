"""Language identification with a byte convolutional network.

Text is cut into windows of ``WINDOW`` bytes.  Filters of several widths slide over each
window, the largest response of each filter goes to a softmax over the languages, and a
document's score is the mean of its windows.  A filter acts on one-hot bytes, so its
response is a sum of table rows, one for each byte under it; the network needs no
matrix of inputs and runs over whole texts.

The network is trained in numpy on a bounded sample: at most ``per_language`` labelled
documents for each language, with one random passage from each.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
#: Windows in one batch: their responses fit a core's cache.
BATCH = 32


class ByteNetwork:
    """Filters for each width, and a softmax layer over their largest responses."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray, places: bool = False):
        """Largest responses of all filters for each window, and where they are."""
        best, where = [], []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            out = table[0].take(windows[:, :n], axis=0)
            for k in range(1, len(table)):
                out += table[k].take(windows[:, k:k + n], axis=0)
            if places:
                where.append(out.argmax(axis=1))
            best.append(out.max(axis=1))
        hidden = np.concatenate(best, axis=1)
        return (np.maximum(hidden, 0), where) if places else np.maximum(hidden, 0)

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        z = hidden @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.05) -> None:
        """Gradient steps scaled by the running size of each gradient."""
        rng = np.random.default_rng(1)
        parts = [*self.filters, self.weights, self.bias]
        sizes = [np.full_like(p, 1e-6) for p in parts]
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                x = windows[rows]
                hidden, where = self.responses(x, places=True)
                error = self.probabilities(hidden)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (hidden > 0)
                steps = []
                for i, table in enumerate(self.filters):
                    step = np.zeros_like(table)
                    part = back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(len(table)):  # only the byte under the largest response learns
                        seen = x[np.arange(len(rows))[:, None], where[i] + k]
                        np.add.at(step[k], (seen, np.arange(FILTERS)), part)
                    steps.append(step)
                for p, size, g in zip(parts, sizes, [*steps, hidden.T @ error, error.sum(axis=0)], strict=True):
                    size += g * g
                    p -= rate * g / np.sqrt(size)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each whole text; ``und`` and 0 for one without letters."""
        rows, owners = [], []
        for i, text in enumerate(texts):
            if text and self.languages and LETTER.search(text):
                rows.append(as_windows(text))
                owners.append(np.full(len(rows[-1]), i))
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if rows:
            windows, owner = np.concatenate(rows), np.concatenate(owners)
            hidden = [self.responses(windows[at:at + BATCH]) for at in range(0, len(windows), BATCH)]
            chance = self.probabilities(np.concatenate(hidden)).astype(np.float64)
            edges = np.flatnonzero(np.diff(owner, prepend=-1))
            means = np.add.reduceat(chance, edges) / np.diff(edges, append=len(owner))[:, None]
            for i, mean in zip(owner[edges].tolist(), means, strict=True):
                names[i], scores[i] = self.languages[int(mean.argmax())], min(1.0, float(mean.max()))
        return names, scores


def as_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last one is filled with zeros."""
    data = text.encode("utf-8", "surrogatepass")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


def is_held_out(doc_id: str = "doc_id", parts: int = 3) -> Column:
    """One part of the documents, by the checksum of their id; never those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 1, F.lit(False))


def train_network(labelled: DataFrame, per_language: int = 400) -> ByteNetwork:
    """A network for the languages of ``labelled`` (doc_id, text, lang).

    The sample depends only on the documents, whatever their order.  Rows without a
    language or text teach nothing; without any labelled row the network knows no language.
    """
    known = labelled.where("lang is not null and length(text) > 0")
    ident = F.col("doc_id").cast("string")
    # A passage of one window from a place that the id decides.
    place = F.pmod(F.xxhash64(F.lit("place"), ident), F.greatest(
        F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    passages = known.select("lang", F.xxhash64(ident, "text").alias("h"),
                            F.substring(F.col("text"), place, F.lit(WINDOW)).alias("passage"))
    order = Window.partitionBy("lang").orderBy("h", "passage")
    chosen = passages.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    rows = chosen.select("lang", "passage").orderBy("lang", "passage").collect()
    network = ByteNetwork(sorted({r["lang"] for r in rows}))
    if rows:
        index = {name: i for i, name in enumerate(network.languages)}
        windows = np.concatenate([as_windows(r["passage"])[:1] for r in rows])
        network.train(windows, np.array([index[r["lang"]] for r in rows]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return with_text_columns(docs, "text", keep, "lang_pred string, score double", lambda: shared.value.predict)
