"""Groups of near copies against the links between all pairs, and sketches against whole sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakeworks.llm import queries, sketched_copies


def shingles(text, size=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def grouped(texts):
    """{id: (size, smallest linked id)}, comparing each text with all that share a shingle with it."""
    sets = {k: shingles(t) for k, t in texts.items()}
    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, s in sets.items():
        for b in {b for x in s for b in holders[x] if b < a}:
            if top(a) != top(b) and 100 * len(s & sets[b]) >= 80 * len(s | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {k: (len(s), top(k)) for k, s in sets.items()}


def changed(words, times, rng):
    out = list(words)
    for _ in range(times):
        out[rng.randrange(len(out))] = f"w{rng.random()}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    prose = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]
    family, passage, short = prose(200), prose(60), prose(9)
    found = [None, "", " \n", "one two", "One  TWO", "one", "x" * 5000, " ".join(prose(20_000))]
    found += [changed(family, rng.randrange(10), rng) for _ in range(150)]
    found += [" ".join([*passage, *prose(rng.randrange(5, 40))]) for _ in range(150)]  # alike, but mostly not enough
    found += [changed(short, rng.randrange(2), rng) for _ in range(30)] + [" ".join(family)] * 40
    rng.shuffle(found)
    return dict(enumerate(found))


def test_groups_against_all_pairs(spark, texts):
    want = grouped(texts)
    rows = spark.createDataFrame([(k, t, 1, "n") for k, t in texts.items()], "doc_id long, text string, size int, node string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in sketched_copies.link(rows).collect()} == want
    assert sketched_copies.link(rows.limit(0)).count() == 0


def test_repeated_and_missing_keys(spark):
    a, b = "a b c d e f g h", "k l m n o p q"
    rows = [(1, a), (1, a), (1, b), (2, b), (None, "u v w x"), (None, None), (3, "u v w x")]
    got = sketched_copies.link(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={k}, n_shingles={n}, component_id={c})" for k, n, c in
        [(1, 5, 1), (1, 5, 1), (1, 4, 1), (2, 4, 1), (None, 1, 3), (None, 0, None), (3, 1, 3)]
    )


def test_estimates_are_near_the_similarity():
    rng = random.Random(5)
    for n, times in ((40, 2), (300, 12), (300, 40), (5000, 300)):
        base = [f"v{rng.random()}" for _ in range(n)]
        pair = [" ".join(base), changed(base, times, rng)]
        names, owner, sizes = next(sketched_copies._sets(pa.array(pair), 4))
        drawn = sketched_copies.registers(names, owner, 2)
        a, b = map(shingles, pair)
        assert abs(sketched_copies.estimate(drawn[:1], drawn[1:], sizes[:1], sizes[1:])[0] - len(a & b) / len(a | b)) < 0.2


def test_unrelated_registers_are_equal_as_often_as_expected():
    rng = np.random.default_rng(2)
    for n, m in ((3000, 3000), (40_000, 500)):
        equal, trials = 0, 300
        for _ in range(trials):
            drawn = [sketched_copies.registers(np.sort(rng.integers(0, 2**64, k, np.uint64)), np.zeros(k, int), 1) for k in (n, m)]
            equal += (drawn[0] == drawn[1]).sum()
        expected = sketched_copies.by_chance(np.array([n]), np.array([m]))[0] * trials * sketched_copies.REGISTERS
        assert abs(equal - expected) < 6 * expected**0.5 + 1, (n, m, equal, expected)


def test_groups_of_a_whole_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = queries.sketched_copy_groups(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
