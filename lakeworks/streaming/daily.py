"""The daily traffic-weather analysis kept up to date as clean readings arrive.

Arrived readings are stored per batch and partitioned by month: traffic by its own day,
weather by the day of its hour (the day of the traffic it pairs with). A batch touches the
days of its traffic rows and the days whose hours gain weather rows; only those days are
recomputed, from the stored readings of their months alone (partition pruning). Their rows are
stored with the batch, together with the list of its days, and readers take each day from the last
batch that touched it. Groups that no longer arise on a touched day thus disappear, untouched
days are never written again, and a replayed batch stores the same days from the same readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.plans import gold
from lakeworks.schemas import CLEAN_TRAFFIC, CLEAN_WEATHER, COMBINED_ANALYSIS
from lakeworks.streaming.batches import BatchTable

DAY, MONTH = "day_key", "month_key"
TRAFFIC_COLUMNS = ("traffic_id", "date_time", "area", "vehicle_count", "avg_speed_kmh", "accident_count", "city")
WEATHER_COLUMNS = ("weather_id", "temperature_c", "date_time", "weather_condition", "city")


KEYS = (StructField(DAY, StringType()), StructField(MONTH, StringType()))


def _schema(source: StructType, columns: tuple[str, ...]) -> StructType:
    fields = {f.name: f for f in source.fields}
    return StructType([*[fields[c] for c in columns], *KEYS])


def day_key(ts_column: str) -> F.Column:
    return F.date_format(F.col(ts_column), "yyyy-MM-dd")


def _dated(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Timed rows with their day and month, dealt out so that a month's folder gets few, evenly filled files."""
    timed = rows.where(F.col("date_time").isNotNull()).select(*columns, day_key("date_time").alias(DAY))
    return timed.withColumn(MONTH, F.substring(DAY, 1, 7)).hint("rebalance", MONTH)


class DailyAnalysisStore:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.traffic = BatchTable(spark, f"{root}/traffic", _schema(CLEAN_TRAFFIC, TRAFFIC_COLUMNS), (MONTH,))
        self.weather = BatchTable(spark, f"{root}/weather", _schema(CLEAN_WEATHER, WEATHER_COLUMNS), (MONTH,))
        self.analyses = BatchTable(spark, f"{root}/result", StructType([*COMBINED_ANALYSIS.fields, KEYS[0]]))
        self.touched = BatchTable(spark, f"{root}/touched", StructType([KEYS[0]]))

    def apply(self, traffic: DataFrame, weather: DataFrame, batch_id: int) -> None:
        """Add new clean traffic and weather rows and analyse the days they touch anew."""
        self.traffic.write(_dated(traffic, TRAFFIC_COLUMNS), batch_id)
        self.weather.write(_dated(weather, WEATHER_COLUMNS), batch_id)
        # Touched days: at most one per calendar day, so a small list for static partition pruning.
        new_t, new_w = self.traffic.read_batch(batch_id), self.weather.read_batch(batch_id)
        days = sorted(r[0] for r in new_t.select(DAY).union(new_w.select(DAY)).distinct().collect())
        if not days:
            return
        of_days = F.col(MONTH).isin(sorted({d[:7] for d in days})) & F.col(DAY).isin(days)
        stored_t, stored_w = (table.read(before=batch_id + 1).where(of_days) for table in (self.traffic, self.weather))
        self.analyses.write(gold.combined_analysis(stored_t, stored_w).withColumn(DAY, day_key("analysis_day")).coalesce(1), batch_id)
        # Written last: it makes readers take these days from this batch.
        self.touched.write(new_t.sparkSession.createDataFrame([(d,) for d in days], self.touched.schema).coalesce(1), batch_id)

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler over the tagged union of both streams (see :func:`tagged`)."""
        self.apply(
            rows.where(F.col("feed") == "traffic").select(*TRAFFIC_COLUMNS),
            rows.where(F.col("feed") == "weather").select(*WEATHER_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Every day as the last batch that touched it left it."""
        last = self.touched.read_numbered().groupBy(DAY).agg(F.max("batch_id").alias("batch_id"))
        return self.analyses.read_numbered().join(last, [DAY, "batch_id"], "left_semi").select(*COMBINED_ANALYSIS.fieldNames())


def tagged(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Both clean streams as one, each row tagged with its feed, for a single streaming query."""
    t = traffic.select(F.lit("traffic").alias("feed"), *TRAFFIC_COLUMNS)
    w = weather.select(F.lit("weather").alias("feed"), *WEATHER_COLUMNS)
    return t.unionByName(w, allowMissingColumns=True)
