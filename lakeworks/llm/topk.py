"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's score is the sum of its partial scores over groups of dimensions. First, every task
lists the best partial scores of its vectors for each query, and their full scores give a safe
cutoff: the k-th best of them. Second, if a vector reaches the cutoff T, at least one of its m
partial scores reaches T/m, so only such entries are collected. Third, their missing partial
scores are resolved, exactly, and the best k of them are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 2
ROWS = 4096  # vectors scored at once
QUERIES = 512  # queries scored at once
LEAST = -(2**62)  # below every score
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``(vec_id, v)``: components as ``floor(scale * x)``; vectors with a missing or non-finite one are left out."""
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & ~broken).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


def _search(ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray | None):
    """Scores one task's vectors against all queries, block by block.

    Without cutoffs, entries among the k best of any group of dimensions compete, and the task
    yields each query's k best of them by full score. With cutoffs, it yields every entry that
    reaches its query's cutoff, looked for by the cutoff's even share in each group.
    """
    bounds = np.linspace(0, queries.shape[1], GROUPS + 1).astype(int)

    def run(batches):
        held = np.full((len(ids), k), LEAST), np.full((len(ids), k), -1)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                vec_ids = part.column("vec_id").to_numpy()
                v = part.column("v").flatten().to_numpy().reshape(len(vec_ids), -1)
                for q in range(0, len(ids), QUERIES):
                    own, asked = ids[q : q + QUERIES], queries[q : q + QUERIES]
                    # Whole numbers up to 2^53 are exact in double precision; larger ones stay integers.
                    most = float(np.abs(v).max(initial=0)) * float(np.abs(asked).sum(1).max(initial=0))
                    kind = np.float64 if most < 2**52 else np.int64
                    x, y = v.astype(kind), asked.astype(kind)
                    parts = [y[:, a:b] @ x[:, a:b].T for a, b in zip(bounds, bounds[1:], strict=False)]
                    total = sum(parts)
                    other = own[:, None] != vec_ids[None, :]
                    if cutoffs is None:
                        keep = np.zeros(total.shape, bool)
                        for p in parts:  # one more than k, as a query's own vector may be among them
                            top = np.argpartition(-p, min(k, p.shape[1] - 1), axis=1)[:, : k + 1]
                            np.put_along_axis(keep, top, True, axis=1)
                        score = np.where(keep & other, total, LEAST).astype(np.int64)
                        score = np.concatenate([held[0][q : q + QUERIES], score], axis=1)
                        named = np.concatenate([held[1][q : q + QUERIES], np.broadcast_to(vec_ids, total.shape)], axis=1)
                        top = np.argpartition(-score, k - 1, axis=1)[:, :k]
                        held[0][q : q + QUERIES] = np.take_along_axis(score, top, axis=1)
                        held[1][q : q + QUERIES] = np.take_along_axis(named, top, axis=1)
                    else:
                        least = cutoffs[q : q + QUERIES, None]
                        near = parts[0] * GROUPS >= least
                        for p in parts[1:]:
                            near |= p * GROUPS >= least
                        i, j = np.nonzero(near & other)
                        score = total[i, j].astype(np.int64)
                        i, j, score = (z[score >= least[i, 0]] for z in (i, j, score))
                        yield _found(own[i], vec_ids[j], score)
        if cutoffs is None:
            i, j = np.nonzero(held[0] > LEAST)
            yield _found(ids[i], held[1][i, j], held[0][i, j])

    return run


def _found(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids, vec_ids, scores)], names=["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, batch: int = 2048) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k vectors with the highest inner product, ties to smaller ids.

    Both inputs hold ``vec_id`` and whole-number components ``v``. A query is compared with the vectors of
    its own length; each length that occurs among the queries takes a search of its own. Repeated rows
    count once, and a query never finds its own id. Queries are taken in batches of ``batch``, so that
    what is broadcast has a fixed size however many there are.
    """
    spark = vectors.sparkSession
    asked = queries.select("vec_id", "v").distinct().withColumn("length", F.size("v"))
    out = spark.createDataFrame([], FOUND)
    for length, count in asked.where("length > 0").groupBy("length").agg(F.count("*")).orderBy("length").collect():
        own = vectors.select("vec_id", "v").where(F.size("v") == length)
        rounds = -(-count // batch)
        for r in range(rounds):
            part = asked.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == r)).toArrow()
            if part.num_rows:
                out = out.unionByName(_reached(own, part, length, k))
    return _best(out, k).select("query_id", "rank", "vec_id", "score")


def _reached(vectors: DataFrame, queries: pa.Table, length: int, k: int) -> DataFrame:
    """Every vector that reaches its query's cutoff, for one batch of queries."""
    ids = queries.column("vec_id").to_numpy()
    asked = queries.column("v").combine_chunks().flatten().to_numpy().reshape(-1, length)
    lists = vectors.mapInArrow(_search(ids, asked, k, None), FOUND).distinct()
    reached = _best(lists, k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    cutoff = {x.query_id: x.cutoff for x in reached.where(F.col("n") == k).collect()}
    least = np.array([cutoff.get(i, LEAST) for i in ids.tolist()], np.int64)
    return vectors.mapInArrow(_search(ids, asked, k, least), FOUND).distinct()
