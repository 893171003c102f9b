"""Turns a table of raw documents into a training corpus, stage by stage.

Each stage takes a SparkSession, the documents its predecessor kept and the folder of the other
tables. Its result is stored as Parquet and read again as the documents of the next stage, so a
lost executor or a failed stage never sets the run back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import bpe, leaks, near_copies, pii, quality
from lakeworks.llm.queries import pseudonym_key
from lakeworks.session import configure, fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the line classifier, fitted on the labelled ones, finds bad."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return quality.score_documents(docs, model).where("quality_score >= 0.5").drop("quality_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    groups = near_copies.link(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).drop("leaks")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    return pii.pseudonymise(docs, pseudonym_key(spark)).drop("n_pseudonyms")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed as little-endian 32-bit numbers, and their count."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.encode_documents(docs, tokenizer)
    broken = F.coalesce("text", F.lit("")) != F.col("decoded")
    checked = F.when(broken, F.raise_error(F.lit("a text does not survive encoding and decoding"))).otherwise(F.col("token_ids"))
    return coded.select("doc_id", "lang", "source", checked.alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_copy", keep_one_copy),
    ("drop_leaks", drop_leaks),
    ("hide_personal_data", hide_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each result is stored in the shared folder."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    target = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
