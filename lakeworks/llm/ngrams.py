"""Language-model scores of whole documents from a sharded n-gram trie.

Word and word-pair counts of the whole training corpus are gathered by shuffles. Each shard packs
its part into a trie: the contexts, the pointers to their successors and the successors are three
monotone sequences, stored by Elias and Fano's scheme in flat arrays that are searched in place,
with smoothed probabilities as 16-bit codes. A successor is looked up relative to its context.
No shard grows with the corpus, as the number of shards does, and a word in every document
costs one entry per block of text.

The probability of a word mixes its discounted share after the word before it with its share in
the corpus: ``p(w|v) = max(c(vw) - D, 0) / c(v) + D * successors(v) / c(v) * (c(w) + 1) / (N + V + 1)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm import blocks as bl
from lakeworks.llm import text as tx

END = np.uint64(0x656E64)  # the token after the last word
START = np.uint64(0x737461727400)  # the context of the first
_STEPS = 1024  # codes in a halving of the probability
_NEVER = 65535
#: For each byte, the position of its k-th clear bit.
_CLEAR = np.array([([i for i in range(8) if not b >> i & 1] + [8] * 8)[:8] for b in range(256)], np.int64)
_ONES = np.array([b.bit_count() for b in range(256)], np.int64)


class Monotone:
    """A sorted sequence of whole numbers in about ``2 + log2(range / length)`` bits each."""

    def __init__(self, values: np.ndarray):
        self.size = n = len(values)
        most = int(values[-1]) if n else 0
        self.low_bits = max(0, min(56, (most // max(n, 1)).bit_length() - 1))
        shift = np.uint64(self.low_bits)
        low = values & np.uint64((1 << self.low_bits) - 1)
        bits = np.unpackbits(low.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, : self.low_bits]
        self.low = np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8))
        high = (values >> shift).astype(np.int64)
        marks = np.zeros((int(high[-1]) if n else 0) + n + 2, np.uint8)
        marks[high + np.arange(n)] = 1
        self.high = np.packbits(marks, bitorder="little")
        self.top = int(high[-1]) if n else -1
        self.clear = np.append(0, np.cumsum(8 - _ONES[self.high]))  # clear bits before each byte

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many values have at most this high part."""
        byte = np.searchsorted(self.clear, high, "right") - 1
        return 8 * byte + _CLEAR[self.high[byte], high - self.clear[byte]] - high

    def _low_at(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        words = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))[bit >> 3]
        return (words >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each wanted number, or -1."""
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        found, live = np.full(len(wanted), -1), np.flatnonzero(high <= self.top)
        high, low = high[live], wanted[live] & np.uint64((1 << self.low_bits) - 1)
        begin = np.where(high > 0, self._up_to(np.maximum(high - 1, 0)), 0)
        end = stop = self._up_to(high)
        while (open_ := begin < end).any():  # halves the bucket of this high part
            middle = (begin + end) // 2
            below = open_ & (self._low_at(np.minimum(middle, self.size - 1)) < low)
            begin, end = np.where(below, middle + 1, begin), np.where(open_ & ~below, middle, end)
        hit = (begin < stop) & (self._low_at(np.minimum(begin, self.size - 1)) == low)
        found[live[hit]] = begin[hit]
        return found

    def values(self) -> np.ndarray:
        """The whole sequence."""
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size]
        at = np.arange(self.size)
        return (marks - at).astype(np.uint64) << np.uint64(self.low_bits) | self._low_at(at)


def encoded(share: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities, in even steps of their logarithm."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log2(share) * _STEPS), _NEVER).astype(np.uint16)


def decoded(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == _NEVER, 0.0, np.exp2(-codes.astype(np.float64) / _STEPS))


class Trie:
    """Contexts (upper half of each pair) and their successors (lower half), from sorted pairs and counts."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        contexts, begin = np.unique(pairs >> np.uint64(32), return_index=True)
        successors = np.diff(np.append(begin, len(pairs)))
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.98, max(0.5, once / max(once + 2 * twice, 1)))
        totals = np.add.reduceat(counts, begin) if len(begin) else np.zeros(0)
        self.contexts = Monotone(contexts)
        self.pointers = Monotone(begin.astype(np.uint64))
        owner = np.repeat(np.arange(len(contexts), dtype=np.uint64), successors)
        self.successors = Monotone(owner << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF))
        self.shares = encoded((counts - discount) / np.repeat(totals, successors))
        self.rest = encoded(discount * successors / totals)

    def ask(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted pairs: the code of each pair's share, and of what each distinct context leaves to the corpus."""
        contexts, number = np.unique(pairs >> np.uint64(32), return_inverse=True)
        at = self.contexts.find(contexts)
        rest, share = np.zeros(len(contexts), np.uint16), np.full(len(pairs), _NEVER, np.uint16)
        rest[at >= 0] = self.rest[at[at >= 0]]
        live = np.flatnonzero(at[number] >= 0)
        wanted = at[number[live]].astype(np.uint64) << np.uint64(32) | pairs[live] & np.uint64(0xFFFFFFFF)
        hit = self.successors.find(wanted)
        share[live[hit >= 0]] = self.shares[hit[hit >= 0]]
        return share, rest


class Tokens:
    """The tokens of one block: distinct words and pairs, and how often the training texts hold them."""

    def __init__(self, rows: pa.Table, text: str, shards: int):
        words, counts = [], []
        for _, _, data, offsets in tx.slices(rows.column(text)):
            hashes, first = tx.word_hashes(data, offsets)
            words.append(np.insert(hashes, first[1:], END))  # the end follows each text's last word
            counts.append(np.diff(first) + 1)
        none = np.zeros(0, np.uint64)
        words, self.counts = np.concatenate(words or [none]), np.concatenate(counts or [none.astype(np.int64)])
        learn = np.repeat(rows.column("learn").to_numpy(zero_copy_only=False), self.counts)
        before = np.append(START, words[:-1]) if len(words) else words
        before[np.cumsum(self.counts)[:-1]] = START
        # Contexts choose the shard by bits that the pair leaves out.
        mixed = tx.mix(before, np.uint64(1))
        pairs = (mixed >> np.uint64(32)) << np.uint64(32) | words >> np.uint64(32)
        self.words, self.word, self.word_counts = self._distinct(words, learn, words, shards)
        self.pairs, self.pair, self.pair_counts = self._distinct(pairs, learn, mixed << np.uint64(32), shards)

    def _distinct(self, values, learn, dealt_by, shards):
        """By shard, the sorted distinct values; for each token, its place among them; training counts."""
        shard = ((dealt_by >> np.uint64(36)) & np.uint64(0xFFFFFFF)) % np.uint64(shards)
        order = np.lexsort((values, shard))
        sorted_, shard = values[order], shard[order]
        new = np.ones(len(values), bool)
        new[1:] = (sorted_[1:] != sorted_[:-1]) | (shard[1:] != shard[:-1])
        number = np.cumsum(new) - 1
        place = np.empty(len(values), np.int64)
        place[order] = number
        edges = np.searchsorted(shard[new], np.arange(shards + 1))
        return (sorted_[new], edges), place, np.bincount(number, learn[order], minlength=int(new.sum())).astype(np.uint32)


def _send(kind: str, text: str, shards: int):
    def run(rows: pa.Table) -> pa.Table:
        tokens = Tokens(rows, text, shards)
        (values, edges), counts = getattr(tokens, f"{kind}s"), getattr(tokens, f"{kind}_counts")
        asked = np.flatnonzero(np.diff(edges)).tolist()
        cut = lambda x: pa.array([x[edges[s] : edges[s + 1]].tobytes() for s in asked], pa.binary())
        block = [rows.column("block")[0].as_py()] * len(asked)
        return pa.table({"shard": pa.array(asked, pa.int32()), "block": pa.array(block, pa.int32()), "keys": cut(values), "counts": cut(counts)})

    return run


def _gathered(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of every block, and the sorted keys that occur in training with their counts."""
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()]).astype(np.int64)
    every = np.concatenate(keys)
    every, counts = every[counts > 0], counts[counts > 0]
    order = np.argsort(every)
    every, counts = every[order], counts[order]
    begin = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
    return keys, every[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _reply_words(table: pa.Table) -> pa.Table:
    """The training count of every word asked for."""
    keys, known, counts = _gathered(table)
    told = []
    for x in keys:
        at = np.minimum(np.searchsorted(known, x), max(len(known) - 1, 0))
        told.append(np.where(known[at] == x, counts[at], 0).astype(np.uint64).tobytes() if len(known) else bytes(8 * len(x)))
    return _reply(table, "word", told, [b""] * len(told))


def _reply_pairs(table: pa.Table) -> pa.Table:
    keys, known, counts = _gathered(table)
    trie = Trie(known, counts)
    told = [trie.ask(x) for x in keys]
    return _reply(table, "pair", [a.tobytes() for a, _ in told], [b.tobytes() for _, b in told])


def _reply(table: pa.Table, kind: str, told: list[bytes], rest: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "block": table.column("block"),
            "shard": table.column("shard"),
            "kind": pa.array([kind] * len(told)),
            "told": pa.array(told, pa.binary()),
            "rest": pa.array(rest, pa.binary()),
        }
    )


def _count_words(table: pa.Table) -> pa.Table:
    _, known, counts = _gathered(table)
    return pa.table({"tokens": pa.array([int(counts.sum())], pa.int64()), "kinds": pa.array([len(known)], pa.int64())})


ASKED = pa.schema({"shard": pa.int32(), "block": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})
TOLD = pa.schema({"block": pa.int32(), "shard": pa.int32(), "kind": pa.string(), "told": pa.binary(), "rest": pa.binary()})


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    ``learn`` is a condition on the key: the documents it admits are the training corpus. Scores
    are base-10 logarithms; ``base_score`` uses single words only. Missing texts count as empty,
    which leaves their end token.
    """
    blocks, shards = bl.deal(docs, key, text)
    blocks = blocks.withColumn("learn", F.coalesce(learn, F.lit(False)))
    out, back = bl.Post(shards, "shard", ASKED), bl.Post(shards, "block", TOLD)
    words, pairs = (
        out.carry(blocks.groupBy("block").applyInArrow(bl.sending(out, _send(kind, text, shards)), bl.BUNDLES)).groupBy("node")
        for kind in ("word", "pair")
    )
    totals = words.applyInArrow(lambda bundles: _count_words(out.open(bundles)), "tokens long, kinds long").agg(
        F.struct(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds"))
    )
    told = words.applyInArrow(bl.replying(out, back, _reply_words), bl.BUNDLES).unionByName(
        pairs.applyInArrow(bl.replying(out, back, _reply_pairs), bl.BUNDLES)
    )
    told = back.carry(told)
    told = told.withColumn("all", totals.scalar()).select("*", "all.tokens", "all.kinds").drop("all")
    kind = docs.schema[key].dataType.simpleString()

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(rows, text, shards)
        held = back.open(answers)
        said = {(k, s): (a, b) for k, s, a, b in zip(*(held.column(c).to_pylist() for c in ("kind", "shard", "told", "rest")), strict=True)}
        total, kinds = answers.column("tokens")[0].as_py(), answers.column("kinds")[0].as_py()
        asked = lambda edges: np.flatnonzero(np.diff(edges)).tolist()
        values, edges = tokens.words
        counts = np.concatenate([np.frombuffer(said["word", s][0], np.uint64) for s in asked(edges)]).astype(np.float64)[tokens.word]
        base = (counts + 1) / (total + kinds + 1)
        values, edges = tokens.pairs
        share, rest = [], []
        for s in asked(edges):
            a, b = said["pair", s]
            number = np.unique(values[edges[s] : edges[s + 1]] >> np.uint64(32), return_inverse=True)[1]
            share.append(np.frombuffer(a, np.uint16))
            rest.append(np.frombuffer(b, np.uint16)[number])
        share, rest = (decoded(np.concatenate(x))[tokens.pair] for x in (share, rest))
        begin = np.cumsum(tokens.counts) - tokens.counts
        per_text = lambda x: pa.array(np.add.reduceat(x, begin))
        return pa.table(
            {
                key: rows.column(key),
                "n_tokens": pa.array(tokens.counts),
                "n_known": per_text((counts > 0).astype(np.int64)),
                "train_tokens": pa.array([total] * len(begin), pa.int64()),
                "base_score": per_text(np.log10(base)),
                "score": per_text(np.log10(share + rest * base)),
            }
        )

    schema = f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(told.groupBy("node")).applyInArrow(run, schema)
