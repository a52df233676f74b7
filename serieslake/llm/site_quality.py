"""Document quality by hierarchical empirical Bayes.

A classifier of single documents gives each one a chance of being good.  Documents from
the same host, and from the same path of a host, tend to be alike, so these chances are
summed for every host and path, and each sum is shrunk toward the level above it: a path
toward its host, a host toward all documents.  How strongly is read from the data, by
how much the means of groups differ beyond chance.  A site with few documents keeps
nearly the global mean; a large one speaks for itself.  What a path adds to the global
odds is then added to the document's own.

The classifier is a logistic regression over the presence of words and over bands of
style, trained in numpy on at most ``SAMPLE`` labelled documents.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns
from serieslake.llm.storage import Workspace

SAMPLE = 20_000
BUCKETS = 1 << 16
#: A feature must separate the classes by so many standard errors to be used.
CLEAR = 4.0
WORD = re.compile(r"[^\W\d_]+")
#: Share of characters, or of words, that each style counts.
BANDS = np.array([0.001, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.75])


def features(text: str | None) -> list[int]:
    """Buckets of the words in a text and of its style, each once."""
    text = text or ""
    words = WORD.findall(text)
    found = {zlib.crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in {w.lower() for w in words}}
    n = max(1, len(text))
    styles = (
        sum(c.isupper() for c in text) / n,
        sum(not c.isalnum() and not c.isspace() for c in text) / n,
        1 - len(set(words)) / max(1, len(words)),
        sum(map(text.count, "*#$%&|<>")) / n,
    )
    found |= {BUCKETS + 16 * i + int(np.searchsorted(BANDS, v)) for i, v in enumerate(styles)}
    return sorted(found)


class Classifier:
    """Weights of the features that clearly separate good from bad documents."""

    def __init__(self, rows: list[list[int]], good: np.ndarray):
        size = BUCKETS + 64
        self.weights, self.bias = np.zeros(size), 0.0
        good = np.asarray(good, float)
        share = good.mean() if len(good) else 0.0
        if not 0 < share < 1:  # one class only, or none: nothing to tell apart
            self.bias = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
            return
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = np.concatenate([np.array(r, np.int64) for r in rows])
        seen = np.bincount(column, minlength=size)
        of_good = np.bincount(column, weights=good[owner], minlength=size)
        z = (of_good - share * seen) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
        used = (np.abs(z) > CLEAR) & (seen >= 5)
        held = used[column]
        owner, column = owner[held], column[held]
        self.bias = float(np.log(share / (1 - share)))
        speed = np.full(size, 1e-3)
        for _ in range(400):
            score = self.bias + np.bincount(owner, weights=self.weights[column], minlength=len(rows))
            error = 1 / (1 + np.exp(-score)) - good
            step = np.bincount(column, weights=error[owner], minlength=size) / len(rows) + 1e-4 * self.weights
            speed += step * step
            self.weights -= 0.3 * step / np.sqrt(speed)
            self.bias -= 0.3 * error.mean()

    def chance(self, text: str | None) -> float:
        score = self.bias + self.weights[features(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A document is good when its quality is 1 and it isn't toxic.

    Labels without a quality teach nothing; the sample depends only on the ids.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(F.when(
        (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = with_text_columns(docs.join(F.broadcast(chosen), "doc_id"), "text", ["doc_id", "good"], "features array<int>",
                             lambda: lambda texts: [[features(t) for t in texts]])
    rows = rows.orderBy("doc_id", F.size("features")).limit(SAMPLE).collect()
    return Classifier([r["features"] for r in rows], np.array([r["good"] for r in rows]))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, total: str, above: Column) -> DataFrame:
    """One number: how many documents the level above counts for in each group.

    By moments: the variance of group means beyond that of chance, in groups of two or more.
    """
    mean = F.col(total) / F.col("n")
    spread, chance = (mean - above) ** 2, above * (1 - above)
    between = F.avg(spread - chance / F.col("n"))
    return groups.where("n > 1").agg(F.coalesce(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.avg(
        chance) / F.greatest(between, F.lit(1e-6)) - 1)), F.lit(1000.0)).alias("strength"))


def site_quality(docs: DataFrame, labels: DataFrame, work: Workspace, host: str, path: str,
                 least: float = 0.5) -> DataFrame:
    """One row for each document: its own chance, the means of its host and path, and the verdict.

    A NULL host or path is a group like any other.  An empty text is judged by its style.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_classifier(docs, labels))
    rows = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    scored = work.keep(with_text_columns(
        rows, "text", ["doc_id", "host", "path"], "p_document double",
        lambda: lambda texts: [[shared.value.chance(t) for t in texts]]), "scored")
    paths = work.keep(scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p_document").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean = paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    k_host = _strength(hosts, "good", F.lit(mean)).first()[0]
    hosts = hosts.select(F.col("host").alias("__host"), (
        (F.col("good") + k_host * mean) / (F.col("n") + k_host)).alias("p_host"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("__host")))
    k_path = _strength(paths, "good", F.col("p_host")).first()[0]
    paths = paths.select("__host", F.col("path").alias("__path"), "p_host", (
        (F.col("good") + k_path * F.col("p_host")) / (F.col("n") + k_path)).alias("p_path"))
    joined = scored.join(paths, F.col("host").eqNullSafe(F.col("__host")) & F.col("path").eqNullSafe(F.col("__path")))
    odds = _logit(F.col("p_document")) + _logit(F.col("p_path")) - _logit(F.lit(mean))
    return joined.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "p_document", "p_host", "p_path", "quality", (F.col("quality") >= least).alias("kept"))
