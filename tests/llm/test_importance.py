"""Resampling against the same draw worked out document by document."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lakeworks.llm import importance, queries

SCHEMA = "doc_id long, text string, weight string, position int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets(text, runs):
    w = words(text)
    return [crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in range(runs[0], runs[1] + 1) for i in range(len(w) - n + 1)]


def draw(docs, target, percent, least, seed, runs):
    """{doc_id: (n_features, weight, score, rank)} of (doc_id, text) pairs with different ids."""
    source, wanted = (Counter(b for _, t in rows for b in buckets(t, runs)) for rows in (docs, target))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    out = {}
    for key, text in docs:
        own = buckets(text, runs)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
    may = sorted((k for k, t in docs if len(words(t)) >= least), key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(may[: percent * len(may) // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("runs", [(1, 1), (1, 3), (2, 2)])
def test_draw_of_odd_texts(spark, runs, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 50)  # many pieces
    texts = [None, "", " \n", "!!", "One two, THREE one-two 3", "é\x00b ÉA", "x" * 300, "a b " * 200, "one", "two one two", "the end."]
    docs = list(enumerate(texts * 3))
    target = [(1, "one two three"), (2, None), (3, "two one two É")]
    frame = lambda rows: spark.createDataFrame([(i, t, "w", 7) for i, t in rows], SCHEMA)
    got = importance.resample(frame(docs), frame(target), percent=40, least_words=1, seed=5, runs=runs).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == draw(docs, target, 40, 1, 5, runs)
    assert importance.resample(frame([]), frame(target)).count() == 0


def test_features_are_whole_numbers_of_each_text():
    found = list(importance.features(pa.array(["a b a", None, "b"]), (1, 2)))
    assert len(found) == 1
    hashed, owner, count = found[0]
    named = {crc32(w.encode()) % 10_000: w for w in ("a", "b", "a b", "b a")}
    assert sorted((o, named[h]) for o, h in zip(owner.tolist(), hashed.tolist(), strict=True)) == [(0, "a"), (0, "a"), (0, "a b"), (0, "b"), (0, "b a"), (2, "b")]
    assert np.array_equal(count, [3, 0, 1])


def test_sample_of_a_whole_table(spark, sf001):
    rows = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]
    want = draw(rows("documents", "doc_id"), rows("benchmark", "item_id"), 10, 20, 2024, (1, 1))
    got = queries.importance_sample(spark, sf001).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == want
