"""From raw documents to token ids: five stages over one table of documents.

Each stage takes (spark, docs, base_dir) and returns the documents that it lets through,
with their columns; the last one returns token ids.  ``run`` writes what each stage
returns to shared storage and reads it again for the next, so a stage never repeats the
work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.llm import byte_bpe, decontaminate, quality_outliers, secret_ledger, simhash
from serieslake.llm.storage import Workspace
from serieslake.sources import read_raw


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_outliers.keep_good_documents(docs, Workspace(spark, "quality"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, Workspace(spark, "simhash"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop contaminated documents, and cut long benchmark passages from the others."""
    return decontaminate.drop_contaminated(
        docs, read_raw(spark, base_dir, "benchmark"), Workspace(spark, "decontaminate"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts; other texts stay as they are."""
    ledger = Workspace(spark, "secrets").path("ledger")
    secret_ledger.scan_unseen(docs, ledger)
    return secret_ledger.redact_documents(docs, ledger)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encoded_corpus(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the documents in a folder, after all stages."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_raw(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, base_dir), f"stage-{number}")
    return docs
