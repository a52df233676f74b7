"""Secret scans over every version of every text, kept in a ledger of scanned contents.

A content is addressed by the SHA-256 of its bytes.  The ledger has one row for each
content and rule version that was scanned, with the spans found, so a run scans only
pairs that it has not seen and joins the findings back to all paths that hold the
content.  Rows are only ever appended and each says all there is to say about its
content; a run that is cut short or repeated adds nothing wrong.

A NULL text is scanned as an empty one and has no findings.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns

#: For each kind: pattern, the group whose length counts, and its least length.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
ANY_CASE = {"assign"}
RULES_VERSION = hashlib.sha256(repr((RULES, sorted(ANY_CASE))).encode()).hexdigest()[:16]
LEDGER = "blob string, rules string, spans string"


def find_spans(text: str | None) -> str:
    """``kind:start:end`` of each secret by start, then kind; code points, end exclusive."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        flags = re.ASCII | (re.IGNORECASE if kind in ANY_CASE else 0)
        for m in re.finditer(pattern, text or "", flags):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def address(text: str = "text") -> Column:
    """The address of a content."""
    return F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)


def open_ledger(spark, path: str) -> DataFrame:
    """The rows for the present rules; an absent ledger is begun."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    return ledger.where(F.col("rules") == RULES_VERSION)


def scan_unseen(versions: DataFrame, ledger_path: str, text: str = "text") -> None:
    """Scan each content of ``versions`` that the ledger lacks, once, and append it."""
    spark = versions.sparkSession
    contents = versions.select(address(text).alias("blob"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    seen = open_ledger(spark, ledger_path)
    if seen.head(1):
        # Only the short addresses are compared; known texts are left out before any shuffle
        # when the new ones are few enough to broadcast.
        unseen = contents.select("blob").distinct().join(seen, "blob", "left_anti")
        contents = contents.join(unseen, "blob", "left_semi")
    # Copies are combined in each task before they are shuffled.
    once = contents.groupBy("blob").agg(F.first("text").alias("text"))
    found = with_text_columns(once, "text", ["blob"], "spans string",
                              lambda: lambda texts: [[find_spans(t) for t in texts]])
    found.select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger_path)


def with_findings(versions: DataFrame, ledger_path: str, text: str = "text") -> DataFrame:
    """``versions`` with ``spans``, the secrets of the content at each path and version.

    Contents without findings are left out of the join's smaller side.
    """
    found = open_ledger(versions.sparkSession, ledger_path).where("spans <> ''")
    found = found.groupBy(F.col("blob").alias("__found")).agg(F.first("spans").alias("__spans"))
    rows = versions.withColumn("__blob", address(text))
    rows = rows.join(found, rows["__blob"] == found["__found"], "left")
    return rows.withColumn("spans", F.coalesce("__spans", F.lit(""))).drop("__blob", "__found", "__spans")


def count_of(kind: str, spans: str = "spans") -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(F.split(spans, ","), lambda s: s.startswith(kind + ":"))).cast("long")


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    body = F.col(text)
    edges = F.transform(F.split(spans, ","), lambda s: F.struct(
        F.split(s, ":")[1].cast("int").alias("start"), F.split(s, ":")[2].cast("int").alias("end")))
    cut = F.aggregate(
        edges, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, e: F.struct(
            F.greatest(a["at"], e["end"]).alias("at"),
            F.when((e["start"] < a["at"]) & (a["at"] > 0), a["out"]).otherwise(F.concat(
                a["out"], F.substring(body, a["at"] + 1, e["start"] - a["at"]), F.lit(mark))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(body, a["at"] + 1, F.length(body))))
    return F.when(F.col(spans) == "", body).otherwise(cut)


def redact_documents(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with the secrets in its texts replaced; ``n_chars`` follows where there is one.

    Other columns may have any names and come back as they are.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), docs["text"])
    clean = with_findings(rows, ledger_path).withColumn("text", redacted("text", "spans"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("spans") == "", F.col("__row.n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*[changed.get(c, F.col("__row").getField(c)).alias(c) for c in docs.columns])
