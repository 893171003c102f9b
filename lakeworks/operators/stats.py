"""Column statistics used to impute and repair: exact and approximate medians, modes.

All statistics are computed from per-value counts: ``groupBy(column_name, value).count()``
collapses repeated values map-side, so the shuffle carries at most one row per distinct value
and partition, and a value held by a third of all rows costs no more than any other. Exact
medians then need only the distinct values of each column in one place, which is bounded for
clipped, fixed-precision measures (for example at most 11,701 speeds between 3 and 120 with
two decimals). For unbounded columns, :func:`selected_medians` finds exact medians without
bringing all values together, and :func:`approx_medians` estimates them in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def _stacked(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns])
    )
    return df.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def value_frequencies(df: DataFrame, columns: Sequence[str], dtype: str = "string") -> DataFrame:
    """``(column_name, value, occurrences)`` for the non-NULL values of ``columns``."""
    stacked = _stacked(df, columns, dtype).where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, non_null, median)``: the exact interpolated median of each column.

    Columns without any non-NULL value are absent; callers treat a missing median as NULL.
    """
    return medians_of(value_frequencies(df, columns, "double"))


def medians_of(freq: DataFrame) -> DataFrame:
    """The medians that value frequencies stand for; a value may have several rows."""
    return freq.groupBy("column_name").agg(
        F.sum("occurrences").alias("non_null"),
        F.percentile(F.col("value"), F.lit(0.5), F.col("occurrences")).alias("median"),
    )


def selected_medians(df: DataFrame, columns: Sequence[str], at_once: int = 1 << 20) -> DataFrame:
    """The result of :func:`exact_medians` for columns with any number of distinct values.

    Values are cut into ranges and counted, and only the ranges that hold the middle are looked at
    again, until at most ``at_once`` distinct values of each column remain (two or more, as the
    middle may lie between two). NaN counts as missing.
    """
    if at_once < 2:
        raise ValueError("at_once must be at least 2")
    left = value_frequencies(df, columns, "double").where(~F.isnan("value")).checkpoint()
    totals = {r.column_name: r.total for r in left.groupBy("column_name").agg(F.sum("occurrences").alias("total")).collect()}
    below = dict.fromkeys(totals, 0)
    while True:
        cuts = left.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("kinds"), F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("cuts")
        )
        if not cuts.where(F.col("kinds") > at_once).limit(1).count():
            break
        placed = left.join(cuts, "column_name").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
        ranges = placed.groupBy("column_name", "range").agg(F.sum("occurrences").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        kept = {}
        for r in sorted(ranges.collect(), key=lambda r: (r.column_name, r.range)):  # at most RANGES a column
            total, before = totals[r.column_name], below[r.column_name]
            if r.column_name in kept:
                low, high, upto = kept[r.column_name]
                if upto <= total // 2:  # the middle lies between two ranges
                    kept[r.column_name] = low, r.low, upto + r.n
            elif before + r.n <= (total - 1) // 2:
                below[r.column_name] += r.n
            else:
                kept[r.column_name] = r.low, r.high, before + r.n
        inside = [(F.col("column_name") == c) & F.col("value").between(low, high) for c, (low, high, _) in kept.items()]
        left = left.where(reduce(or_, inside))

    known = df.sparkSession.createDataFrame([(c, totals[c], below[c]) for c in totals], "column_name string, non_null long, below long")
    upto = F.sum("occurrences").over(Window.partitionBy("column_name").orderBy("value")) + F.col("below")
    ranked = left.join(known, "column_name").withColumn("upto", upto)
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    middle = (at(F.floor((F.col("non_null") - 1) / 2)) + at(F.floor(F.col("non_null") / 2))) / 2
    return ranked.groupBy("column_name", "non_null").agg(middle.alias("median"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """``(column_name, non_null, median)`` with a rank error of about ``1/accuracy``.

    ``percentile_approx`` keeps a bounded sketch per partition, so it suits columns whose
    distinct values are too many for :func:`exact_medians`.
    """
    stacked = _stacked(df, columns, "double").where(F.col("value").isNotNull())
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, mode, occurrences)``: most frequent non-NULL text, ties to the smallest.

    The winner is ``min(struct(-count, value))`` per column, an ordinary partial aggregate,
    so the choice never needs all distinct values of a column in one task.
    """
    return modes_of(value_frequencies(df, columns, "string"))


def modes_of(freq: DataFrame) -> DataFrame:
    """The modes that value frequencies stand for; each value has one row."""
    best = freq.groupBy("column_name").agg(F.min(F.struct((-F.col("occurrences")).alias("neg"), "value")).alias("b"))
    return best.select("column_name", F.col("b.value").alias("mode"), (-F.col("b.neg")).alias("occurrences"))
