"""Joins between the traffic and weather feeds that keep their fan-out linear.

Relating every traffic reading to every weather reading of its hour (or of its exact instant)
multiplies the two sides: with one city and a fixed period, 10^8 rows a side would give some
10^11 pairs. The operators here aggregate each side to its join key first, join the small
aggregates, and weight the sums by the other side's counts, which gives the same figures as
the direct join. Where the result itself must repeat rows, the repeats are generated from a
count in bounded chunks, so one busy key never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

# Copies that one row stands for at most.
PIECE = 256


def match_counts(left: DataFrame, right: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """``left`` with the number of ``right`` rows of equal ``keys`` in ``count_col``, 1 if there is none.

    A row with more than ``PIECE`` matches comes several times, with numbers that add up to them; these
    rows are dealt over the tasks, so that no task has to repeat a row millions of times.

    ``right`` is reduced to one count per key before the join, so the join never sees duplicate right
    keys. Only the counts that repeat a row of ``left`` are kept, and they are stored: where they are
    few, as Spark can then tell, ``left`` is not shuffled for the join.
    """
    n = F.col(count_col)
    counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(n > 1)
    needed = stored(counts.join(left.select(*keys).distinct(), list(keys), "left_semi"), "matches")
    columns = [*left.columns, F.coalesce(n, F.lit(1)).cast("long").alias(count_col)]
    joined = left.join(needed, list(keys), "left").select(*columns)
    busy = needed.where(n > PIECE)
    if busy.isEmpty():
        return joined
    starts = F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(PIECE).cast("long")))
    pieces = left.join(busy, list(keys)).select(*columns).withColumn("_start", starts).hint("rebalance")
    size = F.least(F.lit(PIECE).cast("long"), n - F.col("_start"))
    return joined.where(n <= PIECE).unionByName(pieces.withColumn(count_col, size).drop("_start"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row as often as ``count_col`` says; that column is dropped."""
    columns = [c for c in df.columns if c != count_col]
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(count_col)))).select(*columns)


def repeat_per_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each ``left`` row once per ``right`` row with equal ``keys``, and once if there is none.

    Only ``left``'s columns are output.
    """
    return repeat_rows(match_counts(left, right, keys, "_matches"), "_matches")


def spread_join(
    rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", share: int = 1000, counts: DataFrame | None = None
) -> DataFrame:
    """``rows`` joined with ``facts`` on ``key``, where a few keys may hold most of the rows.

    The rows of each key that holds more than one in ``share`` of them are dealt over as many
    copies of its facts as that takes. There are fewer than ``share`` such keys, and fewer than
    twice as many copies. ``rows`` is counted first, so it should be a stored table; ``counts``
    saves that where ``(key, _n)``, the number of rows of each key, is known.
    """
    total = rows.count()
    copies = F.ceil(F.col("_n") * share / F.lit(max(total, 1))).cast("int").alias("_copies")
    counts = counts or rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    busy = counts.where(F.col("_n") * share > total).select(key, copies)
    held = busy.where((F.col("_copies") > 1) & F.col(key).isNotNull()).collect()
    if not held:
        return rows.join(facts, key, how)
    dealt = F.broadcast(rows.sparkSession.createDataFrame(held, busy.schema))
    n = F.coalesce("_copies", F.lit(1))
    left = rows.join(dealt, key, "left").withColumn("_copy", F.pmod(F.xxhash64(*rows.columns), n).cast("int"))
    right = facts.join(dealt, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), n - 1)))
    return left.drop("_copies").join(right.drop("_copies"), [key, "_copy"], how).drop("_copy")
