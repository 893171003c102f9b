"""How end-to-end runs read, store and stop, on a few readings made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lakeworks import session
from lakeworks.functions import day_start
from lakeworks.plans import etl
from lakeworks.schemas import CLEAN_WEATHER, RAW_TRAFFIC, RAW_WEATHER
from lakeworks.sources.lake import Lake, new_version

TRAFFIC = [(n, n, "2023-05-01 10:30:00", "Camden", 40 + n, 30.0, 0, "Low", "Dry", 900, "London") for n in (1, 2, 3)]
WEATHER = [(n, n, 8.0, f"2023-05-0{n} 10:30:00", 60, 1.5, "Spring", 9.0, "1000", "Rain", 1000.0, "London") for n in (1, 2)]


def test_merged_table_is_built_without_reading_fresh_silver_back(spark):
    weather, traffic = spark.createDataFrame(WEATHER, RAW_WEATHER), spark.createDataFrame(TRAFFIC, RAW_TRAFFIC)
    lake, run_id = Lake(spark, tempfile.mkdtemp(prefix="runs-")), new_version()
    read, scans = lake.read, spark.sparkContext.accumulator(0)
    counted = F.udf(lambda n: scans.add(1) or True, "boolean").asNondeterministic()
    lake.read = lambda *a: read(*a).where(counted("row_seq"))
    etl.store_silver(lake, run_id, weather, traffic)
    assert scans.value == 0
    assert sorted(r.row_seq for r in read("silver", "merged_data", CLEAN_WEATHER).collect()) == [1, 1, 1, 2]


def test_merged_table_of_a_resumed_run_uses_what_was_stored(spark):
    weather, traffic = spark.createDataFrame(WEATHER, RAW_WEATHER), spark.createDataFrame(TRAFFIC, RAW_TRAFFIC)
    lake, run_id = Lake(spark, tempfile.mkdtemp(prefix="runs-")), new_version()
    stop = lambda layer, table, df: etl.failing_after_first_partition(df) if table == "clean_weather" else df
    assert etl.run_etl(lake, weather, traffic, run_id, stop).failed_stage == "silver"
    assert etl.run_etl(lake, weather, traffic, run_id).ok
    assert sorted(r.row_seq for r in lake.read("silver", "merged_data", CLEAN_WEATHER).collect()) == [1, 1, 1, 2]


def test_a_table_in_several_partitions_is_stopped_where_it_lies(spark):
    assert etl.failing_after_first_partition(spark.range(0, 60, 1, 6)).rdd.getNumPartitions() == 6
    assert etl.failing_after_first_partition(spark.range(0, 60, 1, 1)).rdd.getNumPartitions() == 4


def test_feeds_are_read_in_small_tasks_unless_told_otherwise(spark):
    name = "spark.sql.files.maxPartitionBytes"
    own = spark.newSession()
    assert session.configure(own, short_rows=False).conf.get(name, None) is None
    assert session.configure(own).conf.get(name) == "16m"
    own.conf.set(name, "1m")
    assert session.configure(own).conf.get(name) == "1m"


def test_day_start_needs_no_time_zone(spark):
    times = [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(1969, 12, 31, 0, 0, 1), dt.datetime(2023, 3, 26, 1, 30), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(day_start(F.col("t")).alias("d"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/London", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.d for r in df.collect()] == [t and t.replace(hour=0, minute=0, second=0) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
