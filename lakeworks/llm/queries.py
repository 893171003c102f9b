"""Jobs over a folder of Parquet tables: each applies one operator to its whole table.

Each takes a SparkSession and the folder, and returns one row per document (or per query, rank
and match). Digest columns are derived from the operators' real outputs.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import bpe, importance, leaks, manifest, near_copies, ngrams, pii, quality, repeats, secret_scan, sketched_copies, topk, toxicity
from lakeworks.session import configure, fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark, short_rows=False).read.parquet(f"{folder}/{name}.parquet")


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets of every document, through a new ledger."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, fresh_dir(spark, "secret-ledger"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in ``spark.lakeworks.pseudonymKey``; without it a new one, which links values within one run only."""
    held = spark.conf.get("spark.lakeworks.pseudonymKey", None)
    return held.encode() if held else secrets.token_bytes(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pii.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels, fold("doc_id", 5) != 0)
    scored = toxicity.score_documents(docs, model)
    return _judged(scored, "toxicity", fold("doc_id", 5) == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two of three folds."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = quality.train(docs, labels, fold("doc_id", 3) != 1)
    return _judged(quality.score_documents(docs, model), "quality_score", fold("doc_id", 3) == 1)


def _judged(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted")
    )


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, bpe.read_tokenizer(path)).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = topk.whole_vectors(_table(spark, folder, "embeddings"), "embedding", 1024)
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six of seven folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = ngrams.score(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *scored.columns[1:])


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.link(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every document and benchmark item that it contains."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, tried on rows of which every seventh or so has its length altered by one."""
    docs = _table(spark, folder, "documents")
    digest = lambda n_chars: manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    altered = F.when(fold("doc_id", 7) == 0, digest(F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), altered.alias("altered"))
    found = manifest.build(leaves).withColumn("folded_root", manifest.fold(F.coalesce("altered", "leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return importance.resample(docs, _table(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")


def sketched_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies by four-word shingles that every document belongs to, and whether it is the one kept."""
    found = sketched_copies.link(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
