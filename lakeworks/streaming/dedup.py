"""Continuous keep-first deduplication of raw traffic payloads.

Readings arrive in ascending ``row_seq``. Within a micro-batch each payload keeps its
earliest row (a hash aggregate with map-side combine, so a payload repeated by a large
share of rows never gathers in one task); payloads that earlier batches emitted are then
dropped. Their keys are stored beside the emitted rows, in buckets by date, and a batch reads
only the buckets it touches (see :mod:`lakeworks.operators.seen`). No payload is ever
forgotten, and a replayed batch re-derives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lakeworks.operators import seen
from lakeworks.operators.dedup import keep_first, payload_columns
from lakeworks.schemas import RAW_TRAFFIC
from lakeworks.streaming.batches import BatchTable

EXCLUDED = ("row_seq", "traffic_id")
KEYS = StructType([*[StructField(k, LongType()) for k in seen.KEY], StructField(seen.BUCKET, IntegerType())])


class StreamDedup:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.emitted = BatchTable(spark, f"{root}/emitted", RAW_TRAFFIC)
        self.keys = BatchTable(spark, f"{root}/keys", KEYS, (seen.BUCKET,))

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        payload = payload_columns(rows, EXCLUDED)
        first = seen.keyed(keep_first(rows, ["row_seq"], list(EXCLUDED)), payload)
        known = seen.touched(self.keys.read(before=batch_id), rows)
        self.emitted.write(first.join(known, list(seen.KEY), "left_anti"), batch_id)
        fresh = seen.keyed(self.emitted.read_batch(batch_id), payload).select(*KEYS.fieldNames())
        self.keys.write(fresh.hint("rebalance", seen.BUCKET), batch_id)

    def result(self) -> DataFrame:
        return self.emitted.read()
