"""Continuous hourly traffic counts per area with an allowance for late readings.

State is the largest event time of each micro-batch and the ``row_seq`` values it handled. A
reading whose ``row_seq`` an earlier batch handled is a repeat and is dropped; only the part of
that table within the batch's own range of values is read. A reading whose event time is more than the allowance behind
the largest event time of earlier batches is late: it is set aside in its own table and
not counted. Like a Spark watermark, the cut-off only moves between batches, so every
reading that is on time by the latest event time of the rows before it is counted.

Each batch stores its own per-(hour, area) counts; the result sums them, so a replayed
batch replaces its counts instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lakeworks.functions.text import strip_text, title_case
from lakeworks.functions.timestamps import hour_start, parse_timestamp
from lakeworks.streaming.batches import BatchTable

PARTIALS = StructType([
    StructField("hour", TimestampNTZType()),
    StructField("area", StringType()),
    StructField("readings", LongType()),
    StructField("total_vehicles", LongType()),
])
PROGRESS = StructType([StructField("max_event_time", TimestampNTZType())])
HANDLED = StructType([StructField("row_seq", LongType())])
LATE = StructType([
    StructField("row_seq", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("area", StringType()),
    StructField("vehicle_count", LongType()),
    StructField("cutoff", TimestampNTZType()),
])


class StreamHourlyTraffic:
    def __init__(self, spark: SparkSession, root: str, allowance_hours: int = 6):
        root = root.rstrip("/")
        self.allowance_hours = allowance_hours
        self.partials = BatchTable(spark, f"{root}/partials", PARTIALS)
        self.progress = BatchTable(spark, f"{root}/progress", PROGRESS)
        self.handled = BatchTable(spark, f"{root}/handled", HANDLED)
        self.late = BatchTable(spark, f"{root}/late", LATE)

    def handle(self, raw: DataFrame, batch_id: int) -> None:
        seen = self.progress.read(before=batch_id).agg(F.max("max_event_time").alias("t")).first()
        low, high = raw.agg(F.min("row_seq"), F.max("row_seq")).first()
        area = F.coalesce(title_case(strip_text(F.col("area"))), F.lit("Unknown"))
        rows = raw.select("row_seq", parse_timestamp(F.col("date_time")).alias("event_time"), area.alias("area"), "vehicle_count")
        if low is not None:
            handled = self.handled.read(before=batch_id).where(F.col("row_seq").between(low, high))
            rows = rows.join(handled, "row_seq", "left_anti")
        rows = rows.dropDuplicates(["row_seq"])
        self.handled.write(rows.sort("row_seq"), batch_id)
        rows = rows.where(F.col("event_time").isNotNull())
        if seen.t is not None:
            # Passed as text so the zone-less time keeps its wall-clock value.
            latest = F.lit(seen.t.isoformat(sep=" ")).cast("timestamp_ntz")
            cutoff = F.timestamp_add("HOUR", F.lit(-self.allowance_hours), latest)
            is_late = F.col("event_time") < cutoff
            self.late.write(rows.where(is_late).withColumn("cutoff", cutoff), batch_id)
            counted = rows.where(~is_late)
        else:
            counted = rows
        self.partials.write(
            counted.groupBy(hour_start(F.col("event_time")).alias("hour"), "area").agg(
                F.count(F.lit(1)).alias("readings"), F.sum("vehicle_count").alias("total_vehicles")
            ),
            batch_id,
        )
        self.progress.write(rows.agg(F.max("event_time").alias("max_event_time")), batch_id)

    def result(self) -> DataFrame:
        return self.partials.read().groupBy("hour", "area").agg(
            F.sum("readings").cast("long").alias("readings"), F.sum("total_vehicles").cast("long").alias("total_vehicles")
        )
