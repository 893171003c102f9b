"""Order-dependent operators that still run in parallel.

A running maximum or a row number over a global order is usually written as a window without
``partitionBy``, which moves every row into one task. Here rows are cut into blocks of
consecutive places: each block is worked on by itself, and what all earlier blocks add comes
from a prefix over one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20


def running_max_before(df: DataFrame, order: str, value: str, out: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a lower ``order`` (NULL for the first)."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size).cast("long"))
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_bmax"))
    prefix = block_max.withColumn(
        "_before",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_block", "_before")
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = blocked.withColumn("_inner", F.max(value).over(inside))
    # One row per block: adaptive execution broadcasts it only when its measured size allows.
    joined = with_inner.join(prefix, "_block", "left")
    best = F.greatest(F.col("_inner"), F.col("_before"))
    return joined.withColumn(out, best).drop("_block", "_inner", "_before")


def positions(rows: DataFrame, order: Sequence[Column | str], folder: str, within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``position``, from 0 in the given order among rows of equal ``within``, and their number, ``members``.

    Rows are dealt by range over the tasks and stored, sorted, in the new ``folder``; only one
    count per task and group is summed up in order. Rows that tie keep the order they are read
    in, so a value held by a large share of all rows is cut as well. NULL equals NULL.
    """
    keys = [*within, *order, "_tie"]
    dealt = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt.drop("_tie").withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).write.parquet(folder)
    held = rows.sparkSession.read.parquet(folder)
    counts = held.groupBy("_part", *within).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*within)
    earlier = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        F.col("_part").alias("_p"), *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)], "_first",
        F.coalesce(earlier, F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("members"),
    )
    same = [held["_part"] == starts["_p"], *[held[c].eqNullSafe(starts[f"_w{i}"]) for i, c in enumerate(within)]]
    placed = held.join(starts, same).withColumn("position", F.col("_at") - F.col("_first") + F.col("_before"))
    return placed.select(*rows.columns, "position", "members")
