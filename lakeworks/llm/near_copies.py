"""Exact similarity join of documents on word shingles, and the groups that its links form.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.8, so when at most a ninth of their summed sizes lies outside the intersection. All steps are
bounds that no link breaks:

1. Shards count every shingle. A document with too many shingles that no other one has cannot
   link, and needs no further work. This leaves the copies and near copies.
2. Shingles are ordered by how rare they are. Linked documents share one of their first few
   (pigeonhole), so only these are joined, within the band of sizes that can link.
3. A parity sketch turns one of 1,024 bits for every shingle. Bits that differ are at most as many
   as shingles outside the intersection, so a pair with too many is dropped unseen.
4. The sets of the pairs that remain are intersected.

Each rare shingle first pairs its documents with one hub, not with each other. Only groups that
the verified links leave apart are then compared across. Equal sets count as one node throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm import blocks as bl
from lakeworks.llm import text as tx
from lakeworks.operators.components import components
from lakeworks.session import fresh_dir

SIZE = 5
SKETCH = 1024
#: Documents that hold a shingle, from which it falls into the next class of rarity.
CLASSES = (2, 3, 7, 31)


ASKED = pa.schema({"shard": pa.int32(), "block": pa.int32(), "told": pa.binary()})
TOLD = pa.schema({"block": pa.int32(), "shard": pa.int32(), "level": pa.int32(), "told": pa.binary()})


def _sets(rows: pa.Table, text: str):
    """For every slice of texts: the sorted distinct shingles of each text, the owner of each, and their counts."""
    for _, _, data, offsets in tx.slices(rows.column(text)):
        names, begin = tx.shingles(*tx.word_hashes(data, offsets), SIZE)
        owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        order = np.lexsort((names, owner))
        names, owner = names[order], owner[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
        yield names[new], owner[new], np.bincount(owner[new], minlength=len(begin) - 1)


def _place(names: np.ndarray, shards: int) -> np.ndarray:
    """Shard above, 32 further bits below: what the shards know a shingle by."""
    return (names >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | names & np.uint64(0xFFFFFFFF)


def _ask(text: str, shards: int):
    def run(rows: pa.Table) -> pa.Table:
        places = np.sort(np.concatenate([_place(n, shards) for n, _, _ in _sets(rows, text)] or [np.zeros(0, np.uint64)]))
        third = np.zeros(len(places), bool)
        third[2:] = places[2:] == places[:-2]
        places = places[~third]  # twice is enough to be shared
        edges = np.searchsorted(places >> np.uint64(32), np.arange(shards + 1))
        asked = np.flatnonzero(np.diff(edges)).tolist()
        low = places.astype(np.uint32)
        block = [rows.column("block")[0].as_py()] * len(asked)
        told = pa.array([low[edges[s] : edges[s + 1]].tobytes() for s in asked], pa.binary())
        return pa.table({"shard": pa.array(asked, pa.int32()), "block": pa.array(block, pa.int32()), "told": told})

    return run


def _reply(table: pa.Table) -> pa.Table:
    """For each block, its shared shingles by class of rarity."""
    said = [np.frombuffer(x, np.uint32) for x in table.column("told").to_pylist()]
    names, counts = np.unique(np.concatenate(said), return_counts=True)
    names, counts = names[counts > 1], counts[counts > 1]
    level = np.searchsorted(CLASSES, counts, "right")
    columns = {"block": [], "shard": [], "level": [], "told": []}
    for block, shard, own in zip(table.column("block").to_pylist(), table.column("shard").to_pylist(), said, strict=True):
        own = np.unique(own)
        at = np.minimum(np.searchsorted(names, own), max(len(names) - 1, 0))
        hit = names[at] == own if len(names) else np.zeros(len(own), bool)
        for k in np.unique(level[at[hit]]).tolist():
            for name, x in zip(columns, (block, shard, k, own[hit][level[at[hit]] == k].tobytes()), strict=True):
                columns[name].append(x)
    return pa.table(columns, schema=TOLD)


def _keep(key: str, text: str, shards: int, post: bl.Post):
    """Counts every document's shingles, and gives those that may link their ordered set and sketch."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        places, levels = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        answers = post.open(answers)
        for shard, level, told in zip(*(answers.column(c).to_pylist() for c in ("shard", "level", "told")), strict=True):
            low = np.frombuffer(told, np.uint32).astype(np.uint64)
            places.append(low | np.uint64(shard << 32))
            levels.append(np.full(len(low), level, np.uint64))
        places, levels = np.concatenate(places), np.concatenate(levels)
        order = np.argsort(places)
        places, levels = places[order], levels[order]
        sizes, alone, node, sets, sketches = [], [], [], [], []
        for names, owner, count in _sets(rows, text):
            place = _place(names, shards)
            level = np.zeros(len(names), np.uint64)
            if len(places):
                at = np.minimum(np.searchsorted(places, place), len(places) - 1)
                level = np.where(places[at] == place, levels[at], np.uint64(0))
            single = np.bincount(owner, level == 0, minlength=len(count)).astype(np.int64)
            may = (count > 0) & (4 * single <= count)  # a partner has at most 5/4 as many shingles
            begin = np.append(0, np.cumsum(count))
            ordered = names[np.lexsort((names, level, owner))].view(np.int64)
            bits = np.bincount(owner * SKETCH + (names >> np.uint64(7)).astype(np.int64) % SKETCH, minlength=len(count) * SKETCH)
            packed = np.packbits((bits & 1).astype(np.uint8).reshape(-1, SKETCH), axis=1)
            for i in range(len(count)):
                own = names[begin[i] : begin[i + 1]]
                node.append(tx.hashlib.blake2b(own, digest_size=16).digest() if may[i] else None)
                sets.append(ordered[begin[i] : begin[i + 1]] if may[i] else None)
                sketches.append(packed[i].tobytes() if may[i] else None)
            sizes.append(count)
            alone.append(single)
        return pa.table(
            {
                key: rows.column(key),
                "size": pa.array(np.concatenate(sizes), pa.int64()),
                "alone": pa.array(np.concatenate(alone), pa.int64()),
                "node": pa.array(node, pa.binary()),
                "shingles": pa.array(sets, pa.list_(pa.int64())),
                "sketch": pa.array(sketches, pa.binary()),
            }
        )

    return run


def _near(size: Column, other: Column, outside: Column) -> Column:
    """Whether so many shingles outside the intersection still allow a link."""
    return outside * 9 <= size + other


def _similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that link: sketches first, then the sets themselves."""
    side = lambda c, *more: nodes.select(F.col("id").alias(c), *(F.col(m).alias(f"{m}_{c}") for m in more))
    drawn = pairs.join(side("a", "sketch", "size"), "a").join(side("b", "sketch", "size"), "b")

    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH // 8) for c in ("sketch_a", "sketch_b"))
            differ = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            may = differ * 9 <= batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(may))

    kind = nodes.schema["id"].dataType.simpleString()
    near = drawn.mapInArrow(run, f"a {kind}, b {kind}")
    both = near.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(100 * shared >= 80 * (F.size("shingles_a") + F.size("shingles_b") - shared)).select("a", "b")


def link(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)``: set size, and the smallest key reachable by links.

    A text with fewer than five words has one shingle, all of it. Missing texts and texts without
    words have none and link with nothing.
    """
    spark = docs.sparkSession
    blocks, shards = bl.deal(docs, key, text)
    kind = docs.schema[key].dataType.simpleString()
    out, back = bl.Post(shards, "shard", ASKED), bl.Post(shards, "block", TOLD)
    asked = out.carry(blocks.groupBy("block").applyInArrow(bl.sending(out, _ask(text, shards)), bl.BUNDLES))
    told = back.carry(asked.groupBy("node").applyInArrow(bl.replying(out, back, _reply), bl.BUNDLES))
    schema = f"`{key}` {kind}, size long, alone long, node binary, shingles array<long>, sketch binary"
    folder = fresh_dir(spark, "shingle-sets")
    keep = _keep(key, text, shards, back)
    blocks.groupBy("block").cogroup(told.groupBy("node")).applyInArrow(keep, schema).write.parquet(folder)
    held = spark.read.parquet(folder).withColumnRenamed(key, "id")

    # One document stands for all with the same set: the one with the smallest key.
    named = held.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    nodes = held.join(named, ["node", "id"], "left_semi").dropDuplicates(["id"])
    # In rare-first order a link shows among the first fifth; shingles that are alone never match.
    first = F.col("size") - F.ceil(F.col("size") * 0.8 - 1e-9).cast("long") + 1
    rows = nodes.where(first > F.col("alone")).select(
        "id", "size", "alone", F.posexplode(F.slice("shingles", F.col("alone").cast("int") + 1, (first - F.col("alone")).cast("int"))).alias("at", "shingle")
    ).withColumn("at", F.col("at") + F.col("alone"))
    place = F.struct("at", "id", "size", "alone")
    hubs = rows.groupBy("shingle").agg(F.min(place).alias("hub"), F.count("*").alias("n")).where("n > 1").select("shingle", "hub")
    shared = fresh_dir(spark, "shared-shingles")
    rows.join(hubs, "shingle").write.parquet(shared)
    rows = spark.read.parquet(shared)

    def may(x: Column, y: Column) -> Column:
        """Whether two documents that share a shingle can link, by what their orders say of the rest."""
        most = F.least(x["size"] - x["at"], y["size"] - y["at"])
        return (most * 9 >= (x["size"] + y["size"]) * 4) & _near(x["size"], y["size"], x["alone"] + y["alone"])

    own = F.struct("at", "id", "size", "alone")
    pairs = rows.where((F.col("id") != F.col("hub.id")) & may(own, F.col("hub"))).select(
        F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")
    ).distinct()
    links = _similar(pairs, nodes).checkpoint()
    members = nodes.select(F.col("id").alias("node"))
    edges = lambda found: found.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = components(members, edges(links))

    # Documents that share a rare shingle but not yet a group are compared with each other.
    grouped = rows.drop("hub").join(groups.withColumnRenamed("node", "id"), "id")
    split = grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle")
    apart = grouped.join(split, "shingle", "left_semi").select("shingle", "component", own.alias("row"))
    x, y = apart.alias("x"), apart.alias("y")
    across = x.join(
        y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & may(F.col("x.row"), F.col("y.row"))
    ).select(F.col("x.row.id").alias("a"), F.col("y.row.id").alias("b")).distinct()
    more = _similar(across.join(pairs, ["a", "b"], "left_anti"), nodes).checkpoint()
    if more.limit(1).count():
        groups = components(members, edges(links.unionByName(more)))
    found = named.join(groups.select(F.col("node").alias("id"), "component"), "id").select("node", "component")
    # Only documents that may link have a node; the others need no join, and would all share a missing key.
    rest = held.where("node is null").select("id", "size", F.col("id").alias("component"))
    grouped = held.where("node is not null").select("id", "size", "node").join(found, "node").select("id", "size", "component")
    return grouped.unionByName(rest).select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )
