"""Landed CSV objects, stored texts and table versions, on rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeworks import jobs, schemas
from lakeworks.plans import analytics
from lakeworks.sources.lake import Lake

HEADER = "﻿city,traffic_id,date_time,area,vehicle_count,avg_speed_kmh,accident_count,congestion_level,road_condition,visibility_m"
# Deliberately faulty lines: an open quote, a missing field, a number with a unit, a stray quote.
LINES = [
    HEADER,
    'London,1,2023-05-01 10:00:00,"Cam""den, north",5,40.5,0,Low,Dry,900',
    "  ",
    HEADER[1:],
    'London,2,"2023-05-01,x,5,40.5,0,Low,Dry,900',
    "London,3,2023-05-01 10:00:00,x,5",
    "London,4,2023-05-01 10:00:00,x,5,45 km/h,0,Low,Dry,900",
    'London,5,2023-05-01 10:00:00,a"b,5,40.5,0,Low,Dry,900',
    ',6,2023-05-01 10:00:00,"""", 7,,0,,Dry,',
    ',6,2023-05-01 10:00:00,"""",7,,0,, Dry ,',
    "",
]


@pytest.fixture
def lines(spark):
    at = datetime(2023, 5, 2)
    rows = [("bronze/raw_traffic/a b.csv", i, at, line) for i, line in enumerate(LINES, 1)]
    rows += [("bronze/raw_weather/é.csv", 1, at, ""), ("bronze/raw_weather/one.csv", 1, at, "x\r")]
    return spark.createDataFrame(rows, "object_key string, line_no long, landed_at timestamp_ntz, line string")


def test_text_sink_keeps_every_line(spark, sf0001):
    want = jobs.read_table(spark, sf0001, "bronze_csv_lines").select("object_key", "line_no", "line")
    got = jobs.text_sink(spark, sf0001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_versions_tell_what_readers_get(spark, tmp_path):
    lake, rows = Lake(spark, str(tmp_path)), spark.range(3)
    lake.write("silver", "t", rows)
    lake.store("silver", "t", rows.limit(2))
    lake.store("silver", "t", rows.limit(1))
    lake.write("silver", "t", rows)
    got = sorted(tuple(r)[2:] for r in lake.version_listing().collect())
    assert got == [(1, 3, False, False), (2, 2, True, False), (3, 1, True, True), (4, 3, False, False)]
    assert lake.read("silver", "t", rows.schema).count() == 1


def test_latest_weather_is_carried_over_empty_hours(spark):
    at = lambda day, hour, minute=0: datetime(2023, 5, day, hour, minute)
    weather = spark.createDataFrame(
        [(1, at(1, 10), "Rain"), (3, at(1, 10), "Snow"), (2, at(1, 10), "Fog"), (4, at(3, 9, 30), "Clear")],
        "row_seq long, date_time timestamp_ntz, weather_condition string",
    ).select("*", F.lit("London").alias("city"), *[F.lit(1.0).alias(c) for c in ("temperature_c", "rain_mm", "wind_speed_kmh")])
    times = [at(1, 9, 59), at(1, 10), at(1, 10), at(2, 23), at(3, 9, 29), at(3, 9, 31)]
    traffic = spark.createDataFrame(list(enumerate(times)), "row_seq long, date_time timestamp_ntz").withColumn("city", F.lit("London"))
    others = [f for f in schemas.CLEAN_TRAFFIC.fields if f.name not in traffic.columns]
    traffic = traffic.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])
    got = sorted((r.row_seq, r.weather_row_seq, r.weather_condition, r.weather_age_s)
                 for r in analytics.traffic_with_latest_weather(traffic, weather).collect())
    assert got == [(0, None, "Unknown", None), (1, 3, "Snow", 0), (2, 3, "Snow", 0), (3, 3, "Snow", 37 * 3600),
                   (4, 3, "Snow", 47 * 3600 + 29 * 60), (5, 4, "Clear", 60)]
