"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pieces (special tokens, then words with their leading space). The bytes of a
piece form a doubly linked list of symbols. Every mergeable neighbour pair waits in a priority
queue by merge rank, then position; an entry whose pair has changed since is stale and skipped.
Decoding concatenates the byte strings of the vocabulary. The vocabulary file has a fixed size
and is broadcast; every task keeps a bounded memory of encoded words, so nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 600_000  # words a Python worker keeps before it starts afresh


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """A tokenizer; as a mapping, from each word (a space goes before it) to its packed 32-bit ids."""

    def __init__(self, spec: dict):
        super().__init__()
        letters = byte_letters()
        back = {c: b for b, c in letters.items()}
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.single = [vocab[letters[b]] for b in range(256)]
        self.width = max(vocab.values()) + 1
        self.ranks = {vocab[a] * self.width + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = {i: bytes(back[c] for c in s) for s, i in vocab.items()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.pieces = regex.compile(PIECES)
        self.spaces = re.compile(r"\s ").search
        self.marks: dict[str, bytes] = {}
        longest = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    def __reduce__(self):
        return _restored, ({k: v for k, v in self.__dict__.items()},)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isalpha() or len(pieces := self.pieces.findall(" " + word)) == 1:
            ids = array("I", self.merge(b" " + word.encode())).tobytes()
        else:
            ids = b"".join([self[p[1:]] if p[0] == " " and len(p) > 1 else self.bare(p) for p in pieces])
        self[word] = ids
        return ids

    def bare(self, piece: str) -> bytes:
        """Packed ids of a piece without a leading space."""
        ids = self.marks.get(piece)
        if ids is None:
            ids = array("I", self.merge(piece.encode())).tobytes()
            if len(self.marks) < REMEMBERED // 10:
                self.marks[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Ids of one piece: the best-ranked pair merges first, the leftmost among equals."""
        single, rank_of, width, merged = self.single, self.ranks.get, self.width, self.merged
        ids = [single[b] for b in data]
        n = len(ids)
        # A queue entry is one number: the rank above the position of the pair's left symbol.
        queue = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(ids[i] * width + ids[i + 1])) is not None]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or rank_of(ids[i] * width + ids[j]) != entry >> 32:
                continue  # the pair has changed since
            ids[i] = made = merged[entry >> 32]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := rank_of(made * width + ids[k])) is not None:
                    heappush(queue, new << 32 | i)
            if i and (new := rank_of(ids[h := before[i]] * width + made)) is not None:
                heappush(queue, new << 32 | h)
        return [x for x in ids if x >= 0]

    def plain(self, text: str) -> bytes:
        """Packed ids of a text without special tokens.

        A single space after a visible character always begins a piece, so such texts are cut
        there and whole words are remembered. Other texts are cut by the pattern alone.
        """
        if text[:1] == " " or self.spaces(text):
            return b"".join([self[p[1:]] if p[0] == " " and len(p) > 1 and p[1] != " " else self.bare(p) for p in self.pieces.findall(text)])
        begin, *rest = text.split(" ")
        return b"".join([*map(self.bare, self.pieces.findall(begin)), *map(self.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """Packed little-endian 32-bit ids of a text; strings of special tokens become those tokens."""
        if self.cut is None or not any(s in text for s in self.special):
            return self.plain(text)
        return b"".join(
            array("I", [self.special[p]]).tobytes() if p in self.special else self.plain(p) for p in self.cut.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not valid UTF-8 show as replacement characters."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _restored(state: dict) -> ByteBpe:
    out = ByteBpe.__new__(ByteBpe)
    out.__dict__.update(state)
    return out


def read_tokenizer(path: str) -> ByteBpe:
    """A tokenizer from the JSON file of a byte-level BPE vocabulary."""
    with open(path, encoding="utf-8") as f:
        return ByteBpe(json.load(f))


def encode_documents(docs: DataFrame, tokenizer: ByteBpe, text: str = "text", decode: bool = True) -> DataFrame:
    """All columns of ``docs`` plus ``token_ids`` (packed little-endian 32-bit) and ``decoded`` text.

    A missing text encodes as an empty one. Columns of these two names are replaced. With
    ``decode=False`` the ``decoded`` column is left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    added = ["token_ids", "decoded"][: 1 + decode]
    kept = [f for f in docs.schema.fields if f.name not in added]
    schema = T.StructType([*kept, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())][: len(kept) + len(added)])

    def run(batches):
        bpe = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(t or "") for t in part.column(text).to_pylist()]
                columns = [*(part.column(f.name) for f in kept), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return docs.mapInArrow(run, schema)
