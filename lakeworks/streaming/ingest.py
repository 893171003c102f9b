"""Continuous ingestion of landed CSV objects into bronze tables and a quarantine.

Each micro-batch holds whole objects (lines of ``bronze_csv_lines``). Objects already
reported by an earlier batch are skipped, so an object landed twice is ingested once. The
per-object report is written last: it is what marks an object as done.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lakeworks.sources import landed
from lakeworks.streaming.batches import BatchTable

OBJECTS = StructType([
    StructField("object_key", StringType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("table_name", StringType()),
    StructField("lines", LongType()),
    StructField("good_rows", LongType()),
    StructField("bad_lines", LongType()),
    StructField("skipped_lines", LongType()),
])

QUARANTINE = StructType([
    StructField("object_key", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("reason", StringType()),
])


def _bronze_schema(table: str) -> StructType:
    fields = [f for f in landed.FEEDS[table].fields if f.name != "row_seq"]
    return StructType([StructField("object_key", StringType()), StructField("line_no", LongType()), *fields])


class BronzeIngest:
    """Stores of one continuous ingestion under ``root``: bronze tables, quarantine, objects."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.bronze = {t: BatchTable(spark, f"{root}/bronze/{t}", _bronze_schema(t)) for t in landed.FEEDS}
        self.quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE)
        self.objects = BatchTable(spark, f"{root}/objects", OBJECTS)

    def handle(self, lines: DataFrame, batch_id: int) -> None:
        done = self.objects.read(before=batch_id).select("object_key")
        fresh = landed.spread(lines.join(done, "object_key", "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
        # Each line is parsed once; all three outputs are taken from the result.
        parsed = {t: landed.without_good_texts(landed.parse_lines(fresh, t)).persist(StorageLevel.MEMORY_AND_DISK) for t in self.bronze}
        try:
            for table, store in self.bronze.items():
                store.write(landed.good_rows(parsed[table], table), batch_id)
            self.quarantine.write(reduce(DataFrame.unionByName, map(landed.bad_lines, parsed.values())), batch_id)
            self.objects.write(landed.object_summary(fresh, parsed), batch_id)
        finally:
            for held in (*parsed.values(), fresh):
                held.unpersist()

    def report(self) -> DataFrame:
        """One row per ingested object: its lines, good rows, bad lines and skipped lines."""
        return self.objects.read()
