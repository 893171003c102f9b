"""The manifest against one built level by level in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeworks.llm import manifest, queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and for each leaf its siblings' digests from the bottom up."""
    nodes, at, proofs = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(nodes) > 1:
        for i, own in enumerate(at):
            first = own // fanout * fanout
            proofs[i] += "".join(nodes[k] for k in range(first, min(first + fanout, len(nodes))) if k != own)
        nodes = [digest("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        at = [own // fanout for own in at]
    return nodes[0], proofs


def expected(rows, fanout):
    """``rows`` are (lang, doc_id, leaf); NULL comes first in both columns."""
    first = lambda v: (v is not None, v or 0)
    langs = sorted({r[0] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    subroots, proofs = [], {}
    for lang in langs:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (first(r[1]), r[2]))
        root, ways = tree([r[2] for r in own], fanout)
        subroots.append(root)
        for r, way in zip(own, ways, strict=True):
            proofs.setdefault(r, []).append(way)
    root, tops = tree(subroots, fanout)
    return root, sorted(
        (str(r), subroots[langs.index(r[0])], digest(way + tops[langs.index(r[0])])) for r, ways in proofs.items() for way in ways
    )


@pytest.mark.parametrize("fanout,height", [(2, 1), (2, 3), (3, 2), (2, 12)])
def test_manifest_of_uneven_groups(spark, fanout, height):
    rng = random.Random(fanout * 10 + height)
    rows = [(lang, i, digest(f"{lang}{i}")) for lang, n in (("en", 77), ("de", 1), (None, 9), ("é", 4), ("", 2)) for i in range(n)]
    rows += [("en", 5, digest("en5")), ("en", 5, digest("other")), ("en", None, digest("none"))]  # repeated keys
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, doc_id long, leaf string, position int, root int")
    got = manifest.build(df, fanout=fanout, height=height)
    root, want = expected(rows, fanout)
    found = got.select(
        "lang", "doc_id", "leaf", "subroot", "root", "position", F.sha2(manifest.siblings(F.col("proof")), 256).alias("way"),
        manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
    ).collect()
    assert {(r.root, r.folded, r.position) for r in found} == {(root, root, 1)}
    assert sorted((str((r.lang, r.doc_id, r.leaf)), r.subroot, r.way) for r in found) == want


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("en", 1, "ab")], "lang string, doc_id long, leaf string")
    got = manifest.build(one).first()
    assert (got.subroot, got.root, got.proof) == ("ab", "ab", [])
    assert manifest.build(one.limit(0)).count() == 0


def test_leaf_digest_keeps_values_apart(spark):
    row = spark.createDataFrame([(12, None, "", "é:1")], "a long, b string, c string, d string")
    got = row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0]
    assert got == digest("2:12-0:4:é:1")


def test_altered_documents_fail_their_proof(spark, odd):
    got = queries.dataset_manifest(spark, odd).toPandas()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    leaf = lambda d, n: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d.doc_id, d.source, d.lang, n, d.text)))
    rows = [(d.lang, d.doc_id, leaf(d, d.n_chars)) for d in docs.collect()]
    root, want = expected(rows, 2)
    assert set(got.root) == {root}
    langs = {r[1:]: r[0] for r in rows}
    found = zip(got.doc_id, got.leaf, got.subroot, got.proof_sha256, strict=True)
    assert sorted((str((langs[d, x], d, x)), s, p) for d, x, s, p in found) == want
    altered = {d.doc_id for d in docs.where((F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()).collect()}
    assert altered and set(got.doc_id[~got.verified]) == altered
