"""Alerts raised while readings arrive, as soon as an area's traffic stays highly congested.

An alert is raised at the third reading in succession whose level is High, and not again until the
area has had another level. Whether a reading raises one depends on the three readings of its area
before it and on nothing else. The state kept between batches is therefore the last three readings of
each area, and within a batch an area's readings are judged in blocks, side by side; only the
readings at the edges of blocks are looked at across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lakeworks.functions.text import strip_text, title_case
from lakeworks.streaming.batches import BatchTable

ALERTS = StructType([
    StructField("row_seq", LongType()),
    StructField("area", StringType()),
    StructField("date_time", StringType()),
    StructField("first_row_seq", LongType()),
])
RECENT = StructType([*ALERTS.fields[:3], StructField("high", BooleanType())])
IN_A_ROW = 3


class CongestionAlerts:
    def __init__(self, spark: SparkSession, root: str, block: int = 100_000):
        """``block`` is the span of ``row_seq`` that one task judges for one area."""
        root = root.rstrip("/")
        self.block = block
        self.alerts = BatchTable(spark, f"{root}/alerts", ALERTS)
        self.recent = BatchTable(spark, f"{root}/recent", RECENT)

    def handle(self, raw: DataFrame, batch_id: int) -> None:
        """Judge a batch of raw readings, which arrive in ascending ``row_seq``; copies of a row count once."""
        area, level = (F.nullif(title_case(strip_text(F.col(c))), F.lit("")) for c in ("area", "congestion_level"))
        rows = raw.select("row_seq", area.alias("area"), "date_time", (level == "High").alias("high"))
        recent = self.recent.latest(upto=batch_id - 1)
        handled = recent.agg(F.max("row_seq")).first()[0]  # later batches hold greater numbers, but for copies
        fresh = rows.where("area is not null and high is not null").dropDuplicates(["row_seq"])
        if handled is not None:
            fresh = fresh.where(F.col("row_seq") > handled)

        place = Window.partitionBy("area", F.floor(F.col("row_seq") / self.block))
        numbered = _with_earlier(fresh, place.orderBy("row_seq")).withColumns({
            "place": F.row_number().over(place.orderBy("row_seq")), "size": F.count(F.lit(1)).over(place),
        })
        inner = numbered.where(F.col("place") > IN_A_ROW).select(*ALERTS.fieldNames(), "raised")
        edges = numbered.where((F.col("place") <= IN_A_ROW) | (F.col("place") > F.col("size") - IN_A_ROW))
        # In an area's sequence of edges, the rows before a block's first ones are those of the blocks before it.
        across = edges.select(*fresh.columns, (F.col("place") <= IN_A_ROW).alias("first")).unionByName(
            recent.withColumn("first", F.lit(False))
        )
        judged = _with_earlier(across, Window.partitionBy("area").orderBy("row_seq")).where("first").select(*ALERTS.fieldNames(), "raised")
        self.alerts.write(inner.unionByName(judged).where("raised"), batch_id)
        newest = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("row_seq")))
        self.recent.write(across.withColumn("newest", newest).where(F.col("newest") <= IN_A_ROW), batch_id)

    def result(self) -> DataFrame:
        """Every alert so far."""
        return self.alerts.read()


def _with_earlier(rows: DataFrame, order: Window) -> DataFrame:
    """``rows`` with ``raised``, whether each completes a run of High readings, and the run's ``first_row_seq``."""
    high = [F.coalesce(F.lag("high", n).over(order), F.lit(False)) for n in range(1, IN_A_ROW + 1)]
    raised = F.col("high") & high[0] & high[1] & ~high[2]
    return rows.withColumns({"raised": raised, "first_row_seq": F.lag("row_seq", IN_A_ROW - 1).over(order)})
