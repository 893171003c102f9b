"""Recognising payloads that arrived before, from their keys alone.

A payload is known by two 64-bit hashes of its values, and kept in a bucket by the date in its
event time. Readings arrive roughly in the order of their times, and equal payloads have equal
times, so new rows need only the keys of the few buckets that they touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("key_low", "key_high")
BUCKET = "bucket"
BUCKETS = 256


def bucket(time: str = "date_time") -> Column:
    """The bucket of a row: its date as written, whatever the layout, hashed."""
    return F.pmod(F.hash(F.substring(time, 1, 10)), F.lit(BUCKETS))


def keyed(rows: DataFrame, payload: Sequence[str], time: str = "date_time") -> DataFrame:
    """``rows`` with the key and bucket of their payload; a NULL equals only a NULL in the same column."""
    values = [F.col(c) for c in payload]
    name = lambda seed: F.xxhash64(F.lit(seed), *[v.isNull() for v in values], *values)
    return rows.withColumns({KEY[0]: name(1), KEY[1]: name(2), BUCKET: bucket(time)})


def touched(keys: DataFrame, rows: DataFrame, time: str = "date_time") -> DataFrame:
    """The part of the stored ``keys`` that lies in the buckets of ``rows``: at most :data:`BUCKETS` folders."""
    return keys.where(F.col(BUCKET).isin([r[0] for r in rows.select(bucket(time)).distinct().collect()]))
