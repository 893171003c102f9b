"""Keep-first deduplication of readings that repeat the same values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payload_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Every column except the excluded ones (ids and arrival-order columns)."""
    return [c for c in df.columns if c not in set(excluded)]


def keep_first(df: DataFrame, order: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """Keep, per group of rows equal outside ``excluded``, only the earliest row by ``order``.

    ``order`` is one column whose values are unique per row (copies of a row share it).
    Values are compared exactly and NULL equals NULL, as ``groupBy`` keys do. The earliest
    row's columns are taken with ``min`` and ``min_by``, which for fixed-width columns run as
    a hash aggregate with a map-side partial step: a payload repeated by a large share of
    the rows collapses to one partial row per input partition before the shuffle, so no
    task ever holds a whole duplicate group. Exact repeats of a row collapse into that row.
    The result has the input's columns in the input's order.
    """
    if len(order) != 1:
        raise ValueError("keep_first orders by a single column; combine several into one first")
    first = order[0]
    carried = [first] + [c for c in excluded if c != first]
    payload = payload_columns(df, carried)
    aggs = [F.min(first).alias(first)] + [F.min_by(c, first).alias(c) for c in carried[1:]]
    kept = df.groupBy(*payload).agg(*aggs)
    return kept.select(*df.columns)
