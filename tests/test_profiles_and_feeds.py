"""Table profiles on made-up rows, and the values and faults of the generated feeds."""

from datetime import datetime

from pyspark.sql import functions as F

from lakeworks.functions.timestamps import parse_timestamp
from lakeworks.operators.profiling import table_profile
from lakeworks.sources import synthetic


def test_profile_counts_missing_values_of_every_column(spark):
    df = spark.createDataFrame([(1, None, "nan"), (2, None, ""), (2, 0.5, None)], "id long, x double, t string")
    got = sorted(map(tuple, table_profile("made", df).collect()), key=lambda r: r[2])
    assert got == [("made", "id", 1, "bigint", 3, 0), ("made", "x", 2, "double", 3, 2), ("made", "t", 3, "string", 3, 1)]
    assert [r.row_count for r in table_profile("none", df.limit(0)).collect()] == [0, 0, 0]


def test_generated_weather_stays_in_its_ranges_but_for_the_stated_faults(spark):
    n = 60_000
    made = synthetic.generate_weather(spark.range(n).select(F.col("id").alias("row_seq")))
    at = parse_timestamp(F.col("date_time"))
    share = lambda cond: F.avg(F.coalesce(cond, F.lit(False)).cast("int"))
    r = made.agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count_distinct(F.to_date(at)).alias("days"),
        share(F.col("temperature_c").isin(-30.0, 60.0)).alias("odd_temperature"),
        share(F.col("humidity").isin(-10, 150)).alias("odd_humidity"),
        share(F.col("rain_mm") >= 120).alias("odd_rain"),
        share(F.col("temperature_c").isNull()).alias("no_temperature"),
        share(at.isNull()).alias("no_time"),
        F.count_distinct("weather_id").alias("ids"),
        share((F.col("humidity").between(20, 100) | F.col("humidity").isin(-10, 150) | F.col("humidity").isNull())).alias("humidity_known"),
        F.count(F.when((F.month(at) == 7) & ~F.col("temperature_c").between(15, 35) & ~F.col("temperature_c").isin(-30.0, 60.0), 1)).alias("cold_july"),
    ).first()
    assert r.first >= datetime(2022, 1, 1) and r.last < datetime(2024, 12, 31) and r.days == 1095
    rates = {"odd_temperature": 0.005, "odd_humidity": 0.005, "odd_rain": 0.002, "no_temperature": 0.02, "no_time": 0.04}
    for name, rate in rates.items():
        assert abs(r[name] - rate) < 5 * (rate / n) ** 0.5, name
    assert r.humidity_known == 1 and r.cold_july == 0 and 0.88 * n < r.ids < 0.93 * n


def test_generated_accidents_follow_traffic(spark):
    made = synthetic.generate_traffic(spark.range(60_000).select(F.col("id").alias("row_seq"))).where("accident_count < 50")
    risky = F.coalesce((F.col("vehicle_count") > 4000) | (F.col("avg_speed_kmh") < 10), F.lit(False))
    means = {r.risky: r.mean for r in made.groupBy(risky.alias("risky")).agg(F.avg("accident_count").alias("mean")).collect()}
    assert abs(means[True] - 2) < 0.1 and abs(means[False] - 1) < 0.05
