"""The operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm import (
    attention_lm,
    byte_bpe,
    centroids,
    decontaminate,
    language_id,
    personal_data,
    quality_outliers,
    repeated_passages,
    secret_ledger,
    simhash,
    site_quality,
    token_blocks,
    whitening,
)
from serieslake.llm.storage import Workspace
from serieslake.session import shared_dir
from serieslake.sources import read_raw


def packed_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, write the ids in packed blocks, and describe what is read back."""
    path = Workspace(spark, "token-blocks").path("tokens")
    token_blocks.write_tokens(read_raw(spark, base_dir, "documents"), path)
    return token_blocks.read_digests(spark, path)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, scanned through the ledger that belongs to the folder."""
    docs = read_raw(spark, base_dir, "documents").select("doc_id", "text")
    ledger = f"{shared_dir(spark)}/serieslake/secret-ledger/{hashlib.sha256(base_dir.encode()).hexdigest()}"
    secret_ledger.scan_unseen(docs, ledger)
    found = secret_ledger.with_findings(docs, ledger)
    return found.select(
        "doc_id", *[secret_ledger.count_of(kind).alias(f"n_{kind}") for kind in secret_ledger.RULES],
        F.sha2("spans", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_outliers.document_quality(
        read_raw(spark, base_dir, "documents"), Workspace(spark, "quality"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    work = Workspace(spark, "simhash")
    fps = work.keep(simhash.add_fingerprints(read_raw(spark, base_dir, "documents"), ["doc_id"]), "documents")
    return simhash.near_duplicates(fps, work).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and the verdict."""
    found = decontaminate.contamination(
        read_raw(spark, base_dir, "documents"), read_raw(spark, base_dir, "benchmark"),
        Workspace(spark, "decontaminate"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_raw(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is never learned from."""
    docs = read_raw(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.is_held_out()
    network = language_id.train_network(docs.where(~held_out))
    found = language_id.predict_languages(docs, network, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-frequency and attention-model scores of every document; a fifth is held out."""
    docs = read_raw(spark, base_dir, "documents")
    return attention_lm.score_documents(
        docs, language_id.is_held_out(parts=5), Workspace(spark, "language-model"))


def document_site_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the path."""
    return site_quality.site_quality(
        read_raw(spark, base_dir, "documents"), read_raw(spark, base_dir, "labels"),
        Workspace(spark, "site-quality"), host="source", path="lang")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    found = repeated_passages.remove_repeats(
        read_raw(spark, base_dir, "documents"), Workspace(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds, with the squared distances to their centroids."""
    work = Workspace(spark, "centroids")
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found = centroids.Clustering(read_raw(spark, base_dir, "embeddings"), work, order)
    for _ in range(10):
        found.move()
    rows = work.keep(found.assigned(), "assigned")
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    each = spark.createDataFrame(
        [(j, int(total), int(sum(sums.values())), digests[j]) for j, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(each), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, scaled to unit variance."""
    rows = whitening.whitened(
        read_raw(spark, base_dir, "embeddings"), Workspace(spark, "whitening"), offset=100_000)
    each = F.posexplode(F.arrays_zip("values", "explained"))
    return rows.select("id", "n", "deviation", "identity_error", each.alias("at", "c")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("c.values").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, by fixed rules and by votes of labelers."""
    found = personal_data.find(read_raw(spark, base_dir, "documents"), Workspace(spark, "personal-data"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
