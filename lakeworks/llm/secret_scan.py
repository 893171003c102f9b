"""Incremental secret scans over a ledger of content-addressed texts.

Every version of a document is addressed by the SHA-256 of its text. The ledger is a Parquet
table of (rules, blob, spans): which texts were scanned under which version of the rules, and
what was found. A scan reads only texts that the ledger lacks, once however many documents hold
them, appends them, and joins the findings back to every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.files import Files

#: Version of the rules below; change it with them, and every text is scanned anew.
RULES = "1"
# Kind, pattern, the group that holds the secret, and its least length.
KINDS = [
    (
        "assign",
        re.compile(
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("pem", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), 0, 0),
]
# Plain words, one of which every match of the assignment pattern holds in some case.
HINTS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
LEDGER = f"blob string, spans {SPANS}, rules string"


def find_secrets(text: str) -> list[dict]:
    """Spans of possible secrets in code points, end exclusive, by start and then by kind as listed."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        if kind == "assign" and not HINTS.search(text) or kind == "access" and "AKIA" not in text or kind == "pem" and "-----BEGIN" not in text:
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def scan(
    docs: DataFrame,
    ledger: str,
    text: str = "text",
    rules: str = RULES,
    find: Callable[[str], Iterable[dict]] = find_secrets,
) -> DataFrame:
    """``docs`` with ``blob``, the address of each text, and ``spans``, the secrets found in it.

    A missing text counts as empty. Columns of these two names are replaced. ``ledger`` names a
    folder on shared storage; texts not yet in it under ``rules`` are scanned and appended
    before this returns.
    """
    spark = docs.sparkSession
    held = docs.drop("blob", "spans").withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    blobs = held.select("blob", F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["blob"])
    if Files(spark).children(ledger):
        # The schema is stated, as a first scan that was cut short leaves a folder without any file to take it from.
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")

    def run(batches):
        for batch in batches:
            found = [list(find(t)) for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], names=["blob", "spans"])

    scanned = blobs.mapInArrow(run, f"blob string, spans {SPANS}").withColumn("rules", F.lit(rules))
    scanned.write.mode("append").parquet(ledger)
    # A text can be in the ledger twice if two scans ran at once; only texts with findings are joined.
    findings = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == rules) & (F.size("spans") > 0))
    return (
        held.drop(text).join(findings.dropDuplicates(["blob"]).select("blob", "spans"), "blob", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
    )
