"""Near copies found by HyperMinHash sketches and confirmed on whole shingle sets.

A text's shingles are dealt by their hash into 128 buckets, and each bucket keeps its least hash,
shortened to the number of its leading zeros and ten bits after them: 256 bytes for a text of any
length. Two registers are equal about as often as the texts' Jaccard similarity says. Empty
buckets of short texts copy a full one, chosen alike for all texts.

Registers are compared in bands of four. A pair with a similarity of 0.8 shares none of the 32
bands once in 20 million times; all others become candidates. Their sketches give an estimate of
the similarity, corrected for registers that are equal by chance, and only pairs that it leaves
possible are compared on their sets.

Texts that share a band are first compared with one hub each: the text among them that shares
most bands with others, as the original of many edited copies does. Only texts that this leaves in
different groups are then compared with each other, and only if they share one of their rarest
shingles so early in the order of rareness that enough others can follow. Equal sets are one node throughout.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm import text as tx
from lakeworks.operators.components import components
from lakeworks.operators.joins import spread_join
from lakeworks.session import fresh_dir

SIZE = 4  # words in a shingle
BITS, MANTISSA, BAND = 7, 10, 4
REGISTERS = 1 << BITS
#: How far an estimate may lie below the threshold: eight standard deviations.
MARGIN = 0.3


def _sets(texts: pa.Array, size: int):
    """For every piece of the texts: the sorted distinct shingles of each text, the owner of each, and their counts."""
    for _, _, data, offsets in tx.slices(texts):
        names, begin = tx.shingles(*tx.word_hashes(data, offsets), size)
        owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        order = np.lexsort((names, owner))
        names, owner = names[order], owner[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
        yield names[new], owner[new], np.bincount(owner[new], minlength=len(begin) - 1)


def _digests(names: np.ndarray, count: np.ndarray) -> list[bytes | None]:
    ends = np.cumsum(count)
    return [blake2b(names[e - n : e], digest_size=16).digest() if n else None for e, n in zip(ends.tolist(), count.tolist(), strict=True)]


def _orders() -> np.ndarray:
    """For each register, the order in which it looks for a full bucket to copy."""
    own, other = np.meshgrid(np.arange(REGISTERS, dtype=np.uint64), np.arange(REGISTERS, dtype=np.uint64), indexing="ij")
    return np.argsort(tx.mix(own, other), axis=1)


ORDERS = _orders()


def registers(names: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One row of 16-bit registers for each text, from its sorted distinct shingles; a text without any has zeros."""
    bucket = (names >> np.uint64(64 - BITS)).astype(np.int64)
    least = np.ones(len(names), bool)  # hashes are sorted, so the first of a bucket is its least
    least[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    rest = names[least] << np.uint64(BITS)
    filled = rest.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        filled |= filled >> np.uint64(shift)
    zeros = np.minimum(64 - np.bitwise_count(filled).astype(np.uint64), np.uint64(62))
    tail = rest << (zeros + np.uint64(1)) >> np.uint64(64 - MANTISSA)
    out, full = np.zeros((texts, REGISTERS), np.uint16), np.zeros((texts, REGISTERS), bool)
    out[owner[least], bucket[least]] = zeros << np.uint64(MANTISSA) | tail
    full[owner[least], bucket[least]] = True
    row, own = np.nonzero(~full & full.any(1)[:, None])
    for turn in range(REGISTERS):
        source = ORDERS[own, turn]
        hit = full[row, source]
        out[row[hit], own[hit]] = out[row[hit], source[hit]]
        row, own = row[~hit], own[~hit]
        if not len(row):
            break
    return out


def by_chance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated texts with ``a`` and ``b`` shingles are equal.

    A bucket's least hash is about exponentially distributed; two of them must fall into one of
    the cells that a register tells apart, which halve in width with every leading zero.
    """
    x, y = np.maximum(a, REGISTERS) / REGISTERS, np.maximum(b, REGISTERS) / REGISTERS
    top = 2.0 ** -np.arange(40)[:, None]
    mass = np.exp(-(x + y) * top / 2) - np.exp(-(x + y) * top)
    return (mass * top / 2 ** (MANTISSA + 1)).sum(0) * x * y / (x + y)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of each pair of sketches (rows of registers), without what chance adds."""
    chance = by_chance(size_a, size_b)
    return ((a == b).mean(1) - chance) / (1 - chance)


def _sketch(key: str, size: int):
    def run(batches):
        for batch in batches:
            counts, nodes, sketches = [], [], []
            for names, owner, count in _sets(batch.column("text"), size):
                found = registers(names, owner, len(count))
                counts.append(count)
                nodes += _digests(names, count)
                sketches += [row.tobytes() for row in found]
            made = [pa.array(np.concatenate(counts or [np.zeros(0, int)]), pa.int64()), pa.array(nodes, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(key), *made], names=["id", "size", "node", "sketch"])

    return run


def _bands(batches):
    """One row for each band of each sketch: the band's registers mixed with its number."""
    width = REGISTERS // BAND
    for batch in batches:
        held = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, width)
        band = tx.mix(held, np.arange(width, dtype=np.uint64)[None, :]).view(np.int64)
        repeated = [np.repeat(batch.column(c).to_numpy(), width) for c in ("n", "size")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*repeated, band.ravel())], names=["n", "size", "band"])


def _possible(threshold: float):
    """Drops the pairs whose sketches lie too far apart."""

    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
            near = estimate(x, y, *(batch.column(c).to_numpy() for c in ("size_a", "size_b"))) >= threshold - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


class _Search:
    """The stored tables of one search, and the comparisons over them."""

    def __init__(self, docs: DataFrame, key: str, text: str, size: int, percent: int):
        self.spark, self.percent, self.size = docs.sparkSession, percent, size
        self.folder = fresh_dir(self.spark, "sketched-copies")
        source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        kind = source.schema["id"].dataType.simpleString()
        sketched = source.mapInArrow(_sketch("id", size), f"id {kind}, size long, node binary, sketch binary")
        self.held = self.store("sketches", sketched)
        one = self.held.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
        self.nodes = self.store("nodes", one.withColumn("n", F.monotonically_increasing_id()))
        bands = self.store("bands", self.nodes.select("n", "size", "sketch").mapInArrow(_bands, "n long, size long, band long"))
        many = self.store("many", bands.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1"))
        # Few bands are shared and the rows are narrow: adaptive execution splits what a common band makes too large.
        self.shared = self.store("shared", bands.join(many.withColumnRenamed("_n", "members"), "band"))
        # Whole sets are worked out only for texts that share a band.
        wanted = self.nodes.join(self.shared.select("n").distinct(), "n").select("n", F.col("id").alias("first"), "node")
        texts = source.join(wanted, source["id"].eqNullSafe(wanted["first"])).select("n", "node", "text")
        self.sets = self.store("sets", texts.mapInArrow(self._whole(), "n long, shingles array<long>"))

    def store(self, name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _whole(self):
        size = self.size

        def run(batches):
            for batch in batches:
                at = 0
                for names, _, count in _sets(batch.column("text"), size):
                    rows = batch.slice(at, len(count))
                    at += len(count)
                    same = [x == y for x, y in zip(_digests(names, count), rows.column("node").to_pylist(), strict=True)]
                    ends = pa.array(np.append(0, np.cumsum(count)), pa.int32())
                    sets = pa.ListArray.from_arrays(ends, pa.array(names.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([rows.column("n"), sets], names=["n", "shingles"]).filter(pa.array(same))

        return run

    def sized(self, x: Column, y: Column) -> Column:
        """Whether sets of these sizes can be similar enough."""
        return 100 * F.least(x, y) >= self.percent * F.greatest(x, y)

    def links(self, name: str, pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` of nodes that are similar enough."""
        pairs = self.store(f"{name}-pairs", pairs.distinct())
        side = lambda table, c, own: table.select(F.col("n").alias(c), F.col(own).alias(f"{own}_{c}"), *([F.col("size").alias(f"size_{c}")] if own == "sketch" else []))
        drawn = spread_join(pairs, side(self.nodes, "a", "sketch"), "a").join(side(self.nodes, "b", "sketch"), "b")
        near = self.store(f"{name}-near", drawn.mapInArrow(_possible(self.percent / 100), "a long, b long"))
        both = spread_join(near, side(self.sets, "a", "shingles"), "a").join(side(self.sets, "b", "shingles"), "b")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return self.store(f"{name}-links", both.where(100 * common >= self.percent * union).select("a", "b"))

    def across(self, found: DataFrame) -> DataFrame:
        """The pairs of nodes that share a band, are in different groups, and whose rarest shingles allow a link.

        Of two similar sets in one order of shingles, each holds one of the other's first few: as many as may
        lie outside the intersection, and one more. From the first common one on, enough must be left of both.
        """
        rows = self.store("grouped", self.shared.select("band", "n", "size").join(found, "n"))
        apart = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
        nodes = self.store("apart", rows.join(apart, "band").select("n", "size", "component").distinct())
        held = self.store("apart-shingles", nodes.join(self.sets, "n").select("n", "size", "component", F.explode("shingles").alias("shingle")))
        common = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
        # Shingles that no other node holds come first in the order; only their number matters.
        ordered = held.join(common, "shingle").groupBy("n", "size", "component").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("order"))
        alone = F.col("size") - F.size("order")
        first = (F.col("size") - F.ceil(F.col("size") * self.percent / 100) + 1 - alone).cast("int")
        prefix = ordered.where(first > 0).select("n", "size", "component", alone.alias("alone"), F.posexplode(F.slice("order", F.lit(1), first)).alias("at", "entry"))
        prefix = self.store("prefixes", prefix.select("n", "size", "component", (F.col("at") + F.col("alone")).alias("at"), "entry.shingle"))
        x, y = prefix.alias("x"), prefix.alias("y")
        left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
        enough = left * (100 + self.percent) >= self.percent * (F.col("x.size") + F.col("y.size"))
        met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & enough
        return x.join(y, met).select(F.col("x.n").alias("a"), F.col("y.n").alias("b"))

    def groups(self) -> DataFrame:
        """``(n, component)`` of all nodes that share a band."""
        members = self.store("members", self.shared.groupBy("n").agg(F.sum("members").alias("met")))
        rows = self.store("central", self.shared.select("band", "n", "size").join(members, "n"))
        most = F.struct("met", "n")
        hubs = rows.groupBy("band").agg(F.max_by("n", most).alias("hub"), F.max_by("size", most).alias("hub_size"), F.count("*").alias("_n"))
        near = spread_join(rows, hubs.drop("_n"), "band", counts=hubs.select("band", "_n")).where((F.col("n") != F.col("hub")) & self.sized(F.col("size"), F.col("hub_size")))
        links = self.links("hub", near.select(F.col("hub").alias("a"), F.col("n").alias("b")))
        joined = lambda links: components(members.select(F.col("n").alias("node")), links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("node", "n")
        found = joined(links)
        more = self.links("across", self.across(found))
        return found if more.isEmpty() else joined(links.unionByName(more))


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)``: set size, and the smallest key reachable by links.

    Two texts link if their sets of ``size``-word shingles have at least ``percent`` hundredths of their
    union in common. A text with fewer words has one shingle, all of it. Missing texts and texts
    without words have none and link with nothing; their ``component_id`` is their own key. Rows that
    repeat a key each get a row, and different texts under one key are looked at each by itself.
    """
    search = _Search(docs, key, text, size, percent)
    grouped = search.store("groups", search.nodes.select("n", "node", "id").join(search.groups(), "n"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = spread_join(grouped, least, "component").select("node", "component_id")
    alone = search.nodes.join(grouped.select("n"), "n", "left_anti").select("node", F.col("id").alias("component_id"))
    held = search.held.select("id", "size", "node")
    found = spread_join(held.where("node is not null"), named.unionByName(alone), "node").select("id", "size", "component_id")
    return found.unionByName(held.where("node is null").select("id", "size", F.col("id").alias("component_id"))).select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id"
    )
