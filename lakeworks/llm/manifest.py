"""A Merkle manifest of a dataset: one digest that stands for all rows, and for each row the proof that it is in.

Rows of a group (a language, say) are the leaves of its tree, in the order of their keys, and the
groups' roots are the leaves of the tree above. Each tree is cut into aligned blocks of leaves.
A block builds its own subtree; then blocks climb to the root by a butterfly exchange. In each
round, ``fanout`` blocks that are equally far into neighbouring subtrees swap their subtrees'
roots, and each hashes the parent itself. So every block collects the upper part of its rows'
proofs on the way up, and nothing has to be handed down again.

A run of siblings is hashed as the SHA-256 of their digests as hexadecimal text, also where
the last run of a level has fewer members, or one.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators.ordered import positions
from lakeworks.session import fresh_dir

PROOF = "array<struct<before:string,after:string>>"
MADE = ("subroot", "root", "proof")


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` where it is NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's siblings upwards, each level from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _subtree(fanout: int, height: int):
    """Adds to the leaves of one block the block's root and the proof up to it."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        nodes, at = rows.column("leaf").to_pylist(), np.arange(rows.num_rows)
        part_of_more = rows.column("members")[0].as_py() > fanout**height
        before, after, way = [], [], []
        while len(nodes) > 1 or part_of_more and len(way) < height:
            way.append(at + len(before))
            parents = []
            for i in range(0, len(nodes), fanout):
                peers = nodes[i : i + fanout]
                before += ["".join(peers[:k]) for k in range(len(peers))]
                after += ["".join(peers[k + 1 :]) for k in range(len(peers))]
                parents.append(sha256("".join(peers).encode()).hexdigest())
            nodes, at = parents, at // fanout
        steps = pa.array(np.stack(way, 1).ravel() if way else [], pa.int64())
        sides = [pa.array(x, pa.string()).take(steps) for x in (before, after)]
        proof = pa.ListArray.from_arrays(
            pa.array(np.arange(rows.num_rows + 1) * len(way), pa.int32()), pa.StructArray.from_arrays(sides, names=["before", "after"])
        )
        top = pa.array(nodes * rows.num_rows, pa.string())
        return rows.select(["row", "tree", "block"]).append_column("top", top).append_column("lower", proof)

    return run


def _climb(blocks: DataFrame, fanout: int) -> DataFrame:
    """``(tree, block, top, upper)``: the root of each block's tree, and the proof from the block up to it.

    ``blocks`` holds ``tree, block, count, top``: a block's place in its tree, the number of blocks
    there, and its digest. Places up to the next power of ``fanout`` are filled with empty blocks,
    so that every block finds a partner in each round; they learn the digests of their subtree too.
    """
    most = blocks.agg(F.max("count")).first()[0] or 1
    rounds = next(r for r in range(64) if fanout**r >= most)
    width = F.lit(1).cast("long")
    for r in range(rounds):
        width = F.when(F.col("count") > fanout**r, F.lit(fanout ** (r + 1)).cast("long")).otherwise(width)
    copies = F.sequence(F.lit(0).cast("long"), F.floor((width - 1 - F.col("block")) / F.col("count")))
    held = blocks.select("tree", "count", "block", "top", F.explode(copies).alias("copy")).select(
        "tree", "count", (F.col("block") + F.col("copy") * F.col("count")).alias("block"),
        F.when(F.col("copy") == 0, F.col("top")).alias("top"), F.array().cast(PROOF).alias("upper"),
    )
    for r in range(rounds):
        step = fanout**r
        digit = F.when(F.col("count") > step, F.floor(F.col("block") / step) % fanout).otherwise(0)
        held = held.withColumn("digit", digit).withColumn("first", F.col("block") - F.col("digit") * step)
        met = F.collect_list(F.struct("digit", "top")).over(Window.partitionBy("tree", "first"))
        held = held.withColumn("met", F.array_sort(met))
        joined = lambda keep: F.array_join(F.transform(F.filter("met", keep), lambda p: p["top"]), "")
        side = F.struct(joined(lambda p: p["digit"] < F.col("digit")).alias("before"), joined(lambda p: p["digit"] > F.col("digit")).alias("after"))
        whole = joined(lambda p: p["digit"] >= 0)
        grows = F.col("count") > step
        held = held.select(
            "tree", "count", "block",
            F.when(~grows, F.col("top")).when(whole != "", F.sha2(whole, 256)).alias("top"),
            F.when(grows, F.concat("upper", F.array(side))).otherwise(F.col("upper")).alias("upper"),
        )
    return held.where(F.col("block") < F.col("count")).select("tree", "block", "top", "upper")


def build(leaves: DataFrame, group: str = "lang", key: str = "doc_id", fanout: int = 2, height: int = 12) -> DataFrame:
    """``leaves`` with ``subroot``, the digest of the row's group, ``root``, that of all rows, and ``proof``.

    ``leaves`` holds the digest of each row as ``leaf``, beside ``group`` and ``key``. Leaves are
    ordered by key and groups by name, NULL first in both; repeated rows are leaves of their own.
    ``proof`` lists the digests before and after the row's own, level by level up to the root. A
    tree of one leaf has that leaf as its root, and an empty table gives no rows. Other columns
    stay, unless they have one of the three names. A block holds ``fanout ** height`` leaves.
    """
    spark, folder = leaves.sparkSession, fresh_dir(leaves.sparkSession, "manifest")
    leaves = leaves.drop(*MADE)
    leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("tree"), F.col(key).alias("key"), "leaf").write.parquet(f"{folder}/leaves")
    placed = positions(spark.read.parquet(f"{folder}/leaves"), ["key", "leaf"], f"{folder}/ordered", ["tree"])
    size = fanout**height
    cut = placed.withColumn("block", F.floor(F.col("position") / size))
    kinds = StructType([placed.schema["row"], placed.schema["tree"]]).add("block", "long").add("members", "long").add("top", "string")
    out = StructType([f for f in kinds if f.name != "members"] + StructType.fromDDL(f"lower {PROOF}").fields)
    cut.groupBy("tree", "block").applyInArrow(_subtree(fanout, height), out).write.parquet(f"{folder}/subtrees")
    rows = spark.read.parquet(f"{folder}/subtrees")

    tops = rows.groupBy("tree", "block").agg(F.first("top").alias("top"))
    counts = tops.groupBy("tree").agg(F.max("block").alias("last")).select(F.col("tree").alias("of"), (F.col("last") + 1).alias("count"))
    blocks = tops.join(counts, tops["tree"].eqNullSafe(counts["of"])).drop("of")
    _climb(blocks, fanout).write.parquet(f"{folder}/blocks")
    climbed = spark.read.parquet(f"{folder}/blocks")

    groups = positions(climbed.where("block = 0").select("tree", "top"), ["tree"], f"{folder}/groups")
    forest = groups.select(F.lit(0).alias("tree"), F.col("position").alias("block"), F.col("members").alias("count"), "top")
    highest = _climb(forest, fanout).select(F.col("block").alias("position"), F.col("top").alias("root"), F.col("upper").alias("highest"))
    named = groups.select(F.col("tree").alias("of"), "position").join(highest, "position").drop("position")
    above = climbed.join(named, climbed["tree"].eqNullSafe(named["of"])).select(
        F.col("tree").alias("of"), F.col("block").alias("at"), F.col("top").alias("subroot"), "root", F.concat("upper", "highest").alias("upper")
    )
    found = rows.join(above, rows["tree"].eqNullSafe(above["of"]) & (rows["block"] == above["at"]))
    return found.select("row.*", "subroot", "root", F.concat("lower", "upper").alias("proof"))
