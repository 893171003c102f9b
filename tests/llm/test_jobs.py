"""The corpus pipeline and the jobs' digest columns, over a folder of tables made up for the test.

The credentials, the mail address and the junk texts are invented.
"""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest

import corpus_pipeline
from lakeworks.llm import queries

PLAIN = [a + b for a in ("mar", "sol", "ten", "vil", "dor", "kan") for b in ("a", "en", "ist", "o", "ul", "ime")]
RARE = [a + b for a in ("quorv", "zylph", "xandr", "wyvex") for b in ("ab", "ek", "im", "ot", "ug", "yl", "arn", "est")]
ITEM = " ".join(random.Random(3).sample(RARE, 30))
MAIL = "jo.invented@mail.example.com"
COPY, LEAK, PRIVATE, TWICE, EMPTY, MISSING = range(200, 206)


def good(seed):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(PLAIN) for _ in range(12)).capitalize() + "." for _ in range(8))


def bad(seed):
    draw = random.Random(seed)
    return "\n".join(draw.choice(["CLICK", "!!!", "$$$ 99", ">>>"]) + " " + str(draw.randrange(10**6)) for _ in range(12))


TEXTS = {i: good(i) if i % 2 else bad(i) for i in range(80)} | {
    COPY: good(1), LEAK: good(300) + "\n" + ITEM + "\n" + good(301), PRIVATE: good(302) + f"\nWrite to {MAIL} today.",
    TWICE: good(303), EMPTY: "", MISSING: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in TEXTS.items()] + [(TWICE, TEXTS[TWICE], "en", "made up", len(TEXTS[TWICE]))]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_keeps_clean_documents_only_once(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) - {EMPTY, MISSING} == {i for i in range(80) if i % 2} | {PRIVATE, TWICE}
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = {i: tokenizer.decode(list(struct.unpack(f"<{r.n_tokens}I", r.token_ids)), skip_special_tokens=False) for i, r in found.items()}
    assert all(decoded[i] == TEXTS[i] for i in found if i not in (PRIVATE, MISSING))
    assert MAIL not in decoded[PRIVATE] and decoded[PRIVATE].startswith(good(302))


def test_secret_digests_equal_a_plain_scan(spark, tmp_path):
    draw = random.Random(8)
    pieces = ["password", "API_KEY", "apikey", '"', "'", " ", "=", ":", " = ", "abc", "S3cr/t+x", "token", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "\n", "ſ"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.choice([3, 40, 400]))) for _ in range(120)] + [None, "", "ﬀ😀 secret=12345678"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.secret_findings(spark, str(tmp_path)).collect()}
    any_case = lambda word: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
    names = "|".join(map(any_case, ("password", "passwd", "secret", "token"))) + f"|{any_case('api')}_?{any_case('key')}"
    kinds = [("assign", f"(?:{names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    counts = [0, 0, 0]
    for i, t in enumerate(texts):
        spans = []
        for order, (_, pattern, group, least) in enumerate(kinds):
            spans += [(m.start(), order, m.end()) for m in re.finditer(pattern, t or "") if len(m[group]) >= least]
        n = [sum(s[1] == k for s in spans) for k in range(3)]
        digest = hashlib.sha256(",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(spans)).encode()).hexdigest()
        assert ([got[i].n_assign, got[i].n_access, got[i].n_hex], got[i].base_sha256) == (n, digest)
        counts = [a + b for a, b in zip(counts, n, strict=True)]
    assert min(counts) > 0


def test_folds_and_token_digests(spark, folder):
    scored = queries.document_quality(spark, folder).distinct().collect()
    assert len(scored) == len(TEXTS)
    for r in scored:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.predicted == (r.score >= 0.5) and (r.doc_id >= 80 or r.predicted == r.doc_id % 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for r in queries.token_digests(spark, folder, path).collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
