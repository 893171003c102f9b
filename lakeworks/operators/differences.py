"""Differences between two tables: as collections of whole rows, and key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_tally(expected: DataFrame, stored: DataFrame, copies: str | None = None) -> DataFrame:
    """Every distinct row with how often it is ``expected`` and how often it is ``stored``.

    With ``copies``, the column of that name tells how often a row is expected. NULL equals NULL. Repeats are counted before the shuffle, so a row that fills much of a table is no hot key.
    """
    columns = [c for c in expected.columns if c != copies]
    both = expected.select(*columns, (F.col(copies) if copies else F.lit(1)).alias("expected"), F.lit(0).alias("stored")).unionByName(
        stored.select(*columns).withColumns({"expected": F.lit(0), "stored": F.lit(1)})
    )
    return both.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))


def key_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What turns ``old`` into ``new``: one row per key to ``insert``, ``update`` or ``delete``, with its values.

    ``keys`` identify a row within each table. A deleted key keeps its old values; equal rows do not appear.
    """
    values = [c for c in new.columns if c not in keys]
    held = F.struct(*values)
    both = old.select(*keys, held.alias("old"), F.lit(None).cast(new.select(held).schema[0].dataType).alias("new")).unionByName(
        new.select(*keys, F.lit(None).cast(old.select(held).schema[0].dataType).alias("old"), held.alias("new"))
    )
    pairs = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return pairs.select(*keys, change.alias("change"), F.coalesce("new", "old").alias("row")).select(*keys, "change", "row.*")
