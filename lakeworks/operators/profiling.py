"""Profiling operators: value frequencies, table profiles, first rows and top-k lists.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k merged
into one small result, so no step ever sorts or gathers a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, occurrences)`` per value of each column, NULL as its own bucket."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    stacked = df.select(cells.alias("cell")).select("cell.column_name", "cell.value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """``(value, occurrences)`` of one column with its own type, NULL as one bucket."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in that order."""
    top = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(window).cast("int"))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, position, data_type, row_count, null_count)`` in one pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(t).alias("data_type"),
                F.col(f"n{i}").alias("null_count"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
    )
    out = counts.select("row_count", F.explode(cells).alias("c"))
    return out.select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        F.col("c.position").cast("int").alias("position"),
        "c.data_type",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("c.null_count").cast("long").alias("null_count"),
    )


def head_rows(df: DataFrame, order: str, k: int = 5) -> DataFrame:
    """The ``k`` first rows by ``order`` (repeats kept), with ``rank`` 1..k first."""
    top = ranked(df, [F.col(order).asc()], k)
    return top.select("rank", *df.columns)


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values: count descending, then value ascending, NULL last."""
    freq = frequencies(df, column)
    top = ranked(freq, [F.col("occurrences").desc(), F.col("value").asc_nulls_last()], k)
    return top.select("rank", F.col("value").cast("string").alias("value"), "occurrences")


def extreme_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """``(side, rank, value, occurrences)``: the ``k`` lowest and ``k`` highest distinct values.

    NULL sorts after every value in both directions.
    """
    freq = frequencies(df, column)
    low = ranked(freq, [F.col("value").asc_nulls_last()], k).withColumn("side", F.lit("lowest"))
    high = ranked(freq, [F.col("value").desc_nulls_last()], k).withColumn("side", F.lit("highest"))
    return low.unionByName(high).select("side", "rank", "value", "occurrences")


def tail_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The last ``k`` entries of the ascending frequency table (NULL bucket last), in order."""
    freq = frequencies(df, column)
    last = freq.orderBy(F.col("value").desc_nulls_first()).limit(k)
    window = Window.orderBy(F.col("value").asc_nulls_last())
    return last.select(F.row_number().over(window).cast("int").alias("position"), "value", "occurrences")
