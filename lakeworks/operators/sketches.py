"""Approximate summaries: heavy hitters and reproducible samples.

Heavy hitters use Misra-Gries summaries. Each partition keeps at most ``k`` counters while
it streams its rows (pandas inside the task, Spark partitions the work); the summaries are
merged with one small shuffle (at most ``k`` rows per partition) and reduced again to
``k`` counters. Every estimate is at most the true count and at most ``N / (k + 1)`` below
it, where N is the number of counted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """``(value, count)``: a merged Misra-Gries summary of the non-NULL values of ``column``."""
    schema = StructType([StructField("value", LongType()), StructField("count", LongType())])

    # The task function refers to nothing else in this module, so executors need only pandas.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch[column].dropna().astype("int64").value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                # Keep k counters: subtract the (k+1)-th largest count, drop what reaches zero.
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"value": counts.index.astype("int64"), "count": counts.values.astype("int64")})

    partial = df.select(column).where(F.col(column).isNotNull()).mapInPandas(summarise, schema)
    # At most k rows per partition reach this shuffle; the merged summary is checkpointed so
    # that the (k+1)-th largest count, one number, and the reduced summary read it only once.
    merged = partial.groupBy("value").agg(F.sum("count").alias("count")).checkpoint()
    row = merged.orderBy(F.col("count").desc()).offset(k).limit(1).first()
    cut = int(row["count"]) if row is not None else 0
    return merged.select("value", (F.col("count") - F.lit(cut)).alias("count")).where(F.col("count") > 0)


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """``(value, est_occurrences, rows)``: values that may hold at least ``share`` of the rows.

    With ``k = ceil(1 / error)`` counters each estimate is within ``error * N`` of the true
    count, so every value at ``share`` or above is reported and none below
    ``share - 2 * error`` is.
    """
    k = int(1 / error) + 1
    summary = misra_gries(df, column, k)
    rows = df.where(F.col(column).isNotNull()).count()
    return summary.where(F.col("count") >= F.lit(rows * (share - error))).select(
        F.col("value").alias(column), F.col("count").cast("long").alias("est_occurrences"), F.lit(rows).alias("rows")
    )


def content_sample(df: DataFrame, rate: float, seed: int) -> DataFrame:
    """Rows whose content hash, with ``seed``, falls below ``rate``: the same rows on any cluster."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(rate))


def sampled_null_rates(df: DataFrame, columns: list[str], rate: float, seed: int) -> DataFrame:
    """``(column_name, sampled_rows, null_rate)`` estimated from a content-seeded sample."""
    sample = content_sample(df, rate, seed)
    counts = sample.agg(
        F.count(F.lit(1)).alias("m"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    out = counts.select("m", F.explode(cells).alias("c"))
    return out.select(
        "c.column_name",
        F.col("m").cast("long").alias("sampled_rows"),
        F.when(F.col("m") > 0, F.col("c.nulls") / F.col("m")).alias("null_rate"),
    )
