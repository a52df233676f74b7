"""Quality rules: fixed limits and robust multivariate outliers of text statistics.

Every document is described by counts over its whole text.  Two fixed limits
reject very short and very repetitive texts.  The rest are compared with their
own kind: for each language and source, location and covariance of the
transformed counts come from the minimum-covariance-determinant estimate, and a
document is rejected when its squared Mahalanobis distance is beyond ``cutoff``.

Only DataFrame functions are used.  The concentration steps of the estimate need
one grouped aggregation each: squared distances are counted in narrow bins, and
the bins that hold the nearest part of a group give the next mean and covariance,
so a group of any size is combined before it is shuffled.  Transformed counts are
rounded to multiples of ``1 / GRID``, which keeps their sums exact in any order.

Defined cases: a NULL or empty text has zero words and fails the limits; a NULL
language or source forms a group like any other value; groups of fewer than
``min_group`` usable documents are judged by the estimate of their language, and
when that is as small, by the estimate of all documents; below that everything
that passes the limits is kept; repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.storage import Workspace
from serieslake.operators.joins import broadcast_if_bounded

GRID = 1024.0
SPACE = r"[ \x09-\x0D]"
FEATURES = ("f_length", "f_symbols", "f_lines", "f_repeats")
#: Smallest standard deviation that a group is credited with, by feature.  Counts
#: that are zero in nearly all documents would otherwise have no spread at all.
FLOORS = (0.08, 0.08, 0.12, 0.12)
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts in ``STATS`` (long) over the whole text."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    df = docs.withColumn("__words", F.array_remove(F.split(body, SPACE + "+"), ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    df = df.withColumn("__lines", lines)
    df = df.withColumn("__windows", F.slice(
        F.transform("__words", lambda word, i: F.xxhash64(
            word, F.get("__words", i + 1), F.get("__words", i + 2))),
        1, F.greatest(F.size("__words") - 2, F.lit(0))))
    # Only texts in which a window comes back need their windows sorted.
    df = df.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    df = df.withColumn("__places", F.array_sort(F.array_compact(F.transform(
        "__sorted", lambda w, k: F.when(
            same(w, F.get("__sorted", k - 1)) | same(w, F.get("__sorted", k + 1)), w["i"])))))
    covered = F.aggregate(
        "__places", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")),
        lambda a: a["n"])
    return df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("__words", "__lines", "__windows", "__sorted", "__places")


def add_features(stats: DataFrame) -> DataFrame:
    """``stats`` with ``base_failed`` and the transformed counts in ``FEATURES``.

    Ratios are taken with a small prior count, so that chance in short texts
    doesn't look like an extreme, and on a square-root or log scale.
    """
    n = F.col("n_words")
    on_grid = lambda c: F.round(c * GRID) / GRID
    return stats.withColumns({
        "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
        "f_length": on_grid(F.log((F.col("word_chars") + 250.0) / (n + 50.0))),
        "f_symbols": on_grid(F.sqrt(F.col("n_symbols") / (n + 50.0))),
        "f_lines": on_grid(F.sqrt(F.col("n_dup_lines") / (n / 20.0 + 10.0))),
        "f_repeats": on_grid(F.sqrt(F.col("n_repeat_words") / (n + 50.0))),
    })


def _levels(language: str, source: str) -> list[Column]:
    """Group keys from the finest to all documents; NULL has a key of its own."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("?"))
    one = F.concat_ws("\x1f", part(language), part(source))
    return [one, part(language), F.lit("*")]


def _moments() -> list[Column]:
    sums = [F.sum(f).alias(f"s_{i}") for i, f in enumerate(FEATURES)]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"q_{i}_{j}")
             for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j <= i]
    return [F.count(F.lit(1)).alias("n"), *sums]


def _estimate(moments: DataFrame) -> DataFrame:
    """Mean, inverse Cholesky factor and log determinant from the sums of each group."""
    d = len(FEATURES)
    df = moments.withColumns({f"m_{i}": F.col(f"s_{i}") / F.col("n") for i in range(d)})
    # Covariance with the variance floor on its diagonal.
    cov = lambda i, j: (F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")
                        + F.lit(FLOORS[i] ** 2 if i == j else 0.0))
    for i in range(d):
        for j in range(i + 1):
            rest = cov(i, j)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j
                               else rest / F.col(f"l_{j}_{j}"))
    log_det = sum((2 * F.log(f"l_{i}_{i}") for i in range(d)), F.lit(0.0))
    return df.withColumn("log_det", log_det).select(
        "grp", "log_det", *[f"m_{i}" for i in range(d)],
        *[f"l_{i}_{j}" for i in range(d) for j in range(i + 1)])


def with_distance(df: DataFrame) -> DataFrame:
    """Adds ``distance2``, the squared Mahalanobis distance to the row's estimate."""
    z: list[str] = []
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m_{i}")
        for k, done in enumerate(z):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(done)
        df = df.withColumn(f"__z{i}", rest / F.col(f"l_{i}_{i}"))
        z.append(f"__z{i}")
    return df.withColumn("distance2", sum((F.col(c) * F.col(c) for c in z), F.lit(0.0))).drop(*z)


def fit_estimates(stats: DataFrame, work: Workspace, language: str = "lang",
                  source: str = "source", share: float = 0.75, steps: int = 3,
                  min_group: int = 100) -> DataFrame:
    """Minimum-covariance-determinant estimates, one row for each group key ``grp``.

    ``stats`` has the columns of ``add_features``.  Two starts are refined by
    ``steps`` concentration steps on the nearest ``share`` of each group: the
    moments of all its documents, and those of documents without symbols, repeated
    lines or many repeated words.  The start that ends with the smaller determinant
    is taken.
    """
    usable = stats.where(~F.col("base_failed")).select(
        F.explode(F.array(*_levels(language, source))).alias("grp"), *FEATURES)
    sums = usable.groupBy("grp").agg(*_moments()).where(F.col("n") >= min_group)
    plain = usable.where((F.col("f_symbols") < 0.1) & (F.col("f_lines") < 0.1)
                         & (F.col("f_repeats") < 0.5)).groupBy("grp").agg(*_moments())
    plain = plain.join(sums.select("grp", F.col("n").alias("all_n")), "grp").where(
        F.col("n") >= F.col("all_n") / 2).drop("all_n")
    ends = []
    for name, first in (("all", sums), ("plain", plain)):
        now = work.keep(_estimate(first), name)
        for _ in range(steps):
            # Bins are 1/16 of a doubling wide; their number doesn't grow with the data.
            near = with_distance(usable.join(broadcast_if_bounded(now), "grp")).withColumn(
                "bin", F.floor(16 * F.log2(F.col("distance2") + 1e-3)))
            bins = near.groupBy("grp", "bin").agg(*_moments())
            up_to = "sum(n) over (partition by grp order by bin) - n"
            total = "sum(n) over (partition by grp)"
            bins = bins.withColumns({"before": F.expr(up_to), "total": F.expr(total)}).where(
                F.col("before") < share * F.col("total"))
            held = [c for c in bins.columns if c == "n" or c[:2] in ("s_", "q_")]
            now = work.keep(_estimate(bins.groupBy("grp").agg(*[F.sum(c).alias(c) for c in held])), name)
        ends.append(now)
    both = ends[0].unionByName(ends[1])
    row = F.struct("log_det", *[c for c in both.columns if c not in ("grp", "log_det")])
    return both.groupBy("grp").agg(F.min(row).alias("best")).select("grp", "best.*")


def judge(stats: DataFrame, estimates: DataFrame, language: str = "lang",
          source: str = "source", cutoff: float = 27.0) -> DataFrame:
    """``stats`` with ``distance2`` (NULL without an estimate) and ``kept``."""
    names = ["__fine", "__language", "__all"]
    df = stats.withColumns(dict(zip(names, _levels(language, source), strict=True)))
    values = F.struct(*[c for c in estimates.columns if c != "grp"])
    estimates = broadcast_if_bounded(estimates)  # one row for each language and source at most
    for name in names:
        df = df.join(estimates.select(F.col("grp").alias(name), values.alias(f"{name}_fit")),
                     name, "left")
    df = df.withColumn("__fit", F.coalesce(*[f"{n}_fit" for n in names])).select(
        *stats.columns, "__fit.*")
    df = with_distance(df)
    return df.withColumn("kept", ~F.col("base_failed") & (
        F.coalesce(F.col("distance2"), F.lit(0.0)) <= cutoff)).select(
        *stats.columns, "distance2", "kept")


def document_quality(docs: DataFrame, work: Workspace, cutoff: float = 27.0) -> DataFrame:
    """One row for each document: doc_id, the counts, ``base_failed`` and ``kept``."""
    stats = work.keep(add_text_stats(docs.select("doc_id", "text", "lang", "source")).drop("text"), "stats")
    judged = judge(add_features(stats), fit_estimates(add_features(stats), work), cutoff=cutoff)
    return judged.select("doc_id", *STATS, "base_failed", "kept", "distance2")


def keep_good_documents(docs: DataFrame, work: Workspace, cutoff: float = 27.0) -> DataFrame:
    """The documents that pass, with all their columns.

    Columns of ``docs`` may have any names; the ones computed here are kept apart.
    """
    held = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    rows = docs.select(held.alias("__row"), docs["lang"], docs["source"], docs["text"])
    rows = work.keep(add_text_stats(rows).drop("text"), "documents")
    stats = add_features(rows)
    fits = fit_estimates(stats.drop("__row"), work)
    return judge(stats, fits, cutoff=cutoff).where("kept").select("__row.*")
