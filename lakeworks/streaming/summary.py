"""A continuously maintained weather summary per city and season.

Each micro-batch of clean weather rows adds its partial sums (exact decimals) and its
condition counts per (city, season); the summary over all batches so far is then rebuilt
from those small partial tables and stored as that batch's summary, replacing the previous
one. Since partial sums are exact, the final summary equals the one computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeworks.functions.numeric import EXACT_SUM, exact_sum, merged_sum, rounded_ratio
from lakeworks.plans.gold import UNKNOWN
from lakeworks.schemas import WEATHER_SUMMARY
from lakeworks.streaming.batches import BatchTable

PARTIALS = StructType([
    StructField("city", StringType()),
    StructField("season", StringType()),
    StructField("records", LongType()),
    StructField("temp_sum", EXACT_SUM),
    StructField("temp_n", LongType()),
    StructField("humidity_sum", EXACT_SUM),
    StructField("rain_sum", EXACT_SUM),
])
CONDITIONS = StructType([
    StructField("city", StringType()),
    StructField("season", StringType()),
    StructField("condition", StringType()),
    StructField("n", LongType()),
])


def _keys() -> list:
    return [F.col("city"), F.coalesce(F.col("season"), F.lit(UNKNOWN)).alias("season")]


class StreamWeatherSummary:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.partials = BatchTable(spark, f"{root}/partials", PARTIALS)
        self.conditions = BatchTable(spark, f"{root}/conditions", CONDITIONS)
        self.summary = BatchTable(spark, f"{root}/summary", WEATHER_SUMMARY)

    def handle(self, weather: DataFrame, batch_id: int) -> None:
        self.partials.write(weather.groupBy(*_keys()).agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum(F.col("temperature_c")).alias("temp_sum"),
            F.count("temperature_c").alias("temp_n"),
            exact_sum(F.coalesce(F.col("humidity"), F.lit(0))).alias("humidity_sum"),
            exact_sum(F.coalesce(F.col("rain_mm"), F.lit(0))).alias("rain_sum"),
        ), batch_id)
        condition = F.coalesce(F.col("weather_condition"), F.lit(UNKNOWN)).alias("condition")
        self.conditions.write(weather.groupBy(*_keys(), condition).agg(F.count(F.lit(1)).alias("n")), batch_id)
        self.summary.write(self._summary(batch_id + 1), batch_id)

    def _summary(self, before: int) -> DataFrame:
        totals = self.partials.read(before).groupBy("city", "season").agg(
            F.sum("records").alias("records"), merged_sum(F.col("temp_sum")).alias("temp_sum"), F.sum("temp_n").alias("temp_n"),
            merged_sum(F.col("humidity_sum")).alias("humidity_sum"), merged_sum(F.col("rain_sum")).alias("rain_sum"),
        )
        counts = self.conditions.read(before).groupBy("city", "season", "condition").agg(F.sum("n").alias("n"))
        # Most common condition; ties go to the smallest value.
        rank = F.row_number().over(Window.partitionBy("city", "season").orderBy(F.col("n").desc(), F.col("condition")))
        mode = counts.withColumn("r", rank).where("r = 1").select("city", "season", F.col("condition").alias("most_common_condition"))
        joined = totals.join(mode, [totals.city.eqNullSafe(mode.city), totals.season == mode.season], "left").select(
            totals.city, totals.season, "records", "temp_sum", "temp_n", "humidity_sum", "rain_sum", "most_common_condition"
        )
        return joined.select(
            "city", "season",
            F.col("records").cast("long").alias("records_count"),
            rounded_ratio(F.col("temp_sum"), F.col("temp_n")).alias("avg_temperature"),
            rounded_ratio(F.col("humidity_sum"), F.col("records")).alias("avg_humidity"),
            rounded_ratio(F.col("rain_sum"), F.lit(1)).alias("total_rainfall"),
            "most_common_condition",
        )

    def result(self) -> DataFrame:
        """The summary stored by the latest batch."""
        return self.summary.latest()
