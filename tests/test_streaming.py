"""Continuous jobs on hand-built batches: replays, restarts, late rows and touched days."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from lakeworks.plans import gold
from lakeworks.schemas import CLEAN_TRAFFIC, CLEAN_WEATHER, RAW_TRAFFIC
from lakeworks.streaming import alerts, batches, daily, dedup, hourly, ingest, summary


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"lakeworks-{prefix}-")


def traffic(row_seq, tid=1, when="2023-05-01 10:00:00", area="Camden", vehicles=100):
    return (row_seq, tid, when, area, vehicles, 50.0, 1, "Low", "Dry", 1000, "London")


def test_dedup_keeps_first_payload_across_batches_and_replays(spark):
    store = dedup.StreamDedup(spark, fresh("dedup"))
    b0 = spark.createDataFrame([traffic(1, tid=7), traffic(2, tid=8), traffic(3, area=None), traffic(4, vehicles=5)], RAW_TRAFFIC)
    b1 = spark.createDataFrame([traffic(5, tid=9), traffic(6, area=None, tid=2), traffic(4, vehicles=5), traffic(7, vehicles=6)], RAW_TRAFFIC)
    store.handle(b0, 0)
    store.handle(b1, 1)
    store.handle(b1, 1)  # a replay after a stop
    assert sorted(r.row_seq for r in store.result().collect()) == [1, 3, 4, 7]


def test_dedup_over_a_restarted_file_stream(spark):
    root = fresh("dedup-stream")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    store = dedup.StreamDedup(spark, f"{root}/store")
    landings = [
        [traffic(1), traffic(2, vehicles=2)],
        [traffic(3), traffic(4, vehicles=3)],
        [traffic(5, vehicles=2), traffic(6, vehicles=4)],
    ]
    for n, part in enumerate(landings):
        spark.createDataFrame(part, RAW_TRAFFIC).write.parquet(f"{source}/landing-{n}")
        stream = spark.readStream.schema(RAW_TRAFFIC).parquet(f"{source}/landing-*")
        query = batches.writer(stream, store.handle, checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    assert sorted(r.row_seq for r in store.result().collect()) == [1, 2, 4, 6]


def test_hourly_counts_set_late_rows_aside(spark):
    job = hourly.StreamHourlyTraffic(spark, fresh("hourly"))
    b0 = spark.createDataFrame([traffic(1, when="2023-05-01 10:10:00", vehicles=10),
                                traffic(2, when="2023-05-01 12:00:00", area=" chelsea ", vehicles=20)], RAW_TRAFFIC)
    b1 = spark.createDataFrame([
        traffic(2, when="2023-05-01 12:00:00", area=" chelsea ", vehicles=20),  # repeat of an earlier row
        traffic(3, when="01/05/2023 05:59", vehicles=30),  # more than 6 hours behind 12:00: late
        traffic(4, when="2023-05-01T07:00", vehicles=40),
        traffic(5, when="not a time", vehicles=50),
        traffic(6, when="2023-05-01 10:30:00", area=None, vehicles=None),
    ], RAW_TRAFFIC)
    job.handle(b0, 0)
    job.handle(b1, 1)
    job.handle(b1, 1)
    got = {(r.hour.hour, r.area): (r.readings, r.total_vehicles) for r in job.result().collect()}
    assert got == {(10, "Camden"): (1, 10), (12, "Chelsea"): (1, 20), (7, "Camden"): (1, 40), (10, "Unknown"): (1, None)}
    assert [r.row_seq for r in job.late.read().collect()] == [3]


def weather(row_seq, when, temp=10.0, condition="Clear", season="Spring", humidity=50, rain=1.0):
    return (row_seq, row_seq, temp, dt.datetime.fromisoformat(when), humidity, rain, season, 5.0, 1000, condition, 1000.0, "London")


def test_weather_summary_after_each_batch_equals_one_pass(spark):
    job = summary.StreamWeatherSummary(spark, fresh("summary"))
    rows = [weather(1, "2023-05-01 10:00:00", 10.005), weather(2, "2023-05-01 11:00:00", 11.0, "Rain"),
            weather(3, "2023-06-01 11:00:00", -3.0, "Rain", season=None, humidity=None, rain=None),
            weather(4, "2023-06-02 11:00:00", None, "Fog", "Summer")]
    parts = [rows[:2], rows[2:]]
    seen = []
    for n, part in enumerate(parts):
        df = spark.createDataFrame(part, CLEAN_WEATHER)
        job.handle(df, n)
        job.handle(df, n)
        seen += part
        expected = gold.weather_summary(spark.createDataFrame(seen, CLEAN_WEATHER))
        assert sorted(job.result().collect()) == sorted(expected.collect())


def clean_traffic_row(row_seq, when, area="Camden"):
    return (row_seq, row_seq, dt.datetime.fromisoformat(when), area, 100, 40.0, 1, "Low", "Dry", 1000, "London")


def files_under(path):
    out = {}
    for dirpath, _, names in os.walk(path):
        for name in names:
            full = os.path.join(dirpath, name)
            out[full] = os.stat(full).st_mtime_ns
    return out


def test_daily_store_moves_unpaired_traffic_when_weather_arrives(spark):
    root = fresh("daily")
    store = daily.DailyAnalysisStore(spark, root)
    t = spark.createDataFrame([clean_traffic_row(1, "2023-05-01 10:15:00"), clean_traffic_row(2, "2023-05-02 09:00:00")], CLEAN_TRAFFIC)
    no_weather = spark.createDataFrame([], CLEAN_WEATHER)
    store.apply(t, no_weather, 0)
    assert sorted(r.weather_condition for r in store.result().collect()) == ["Unknown", "Unknown"]
    before = files_under(root)
    late_weather = spark.createDataFrame([weather(1, "2023-05-01 10:40:00", 12.0, "Rain")], CLEAN_WEATHER)
    store.apply(spark.createDataFrame([], CLEAN_TRAFFIC), late_weather, 1)
    store.apply(spark.createDataFrame([], CLEAN_TRAFFIC), late_weather, 1)
    got = {(r.analysis_day.day, r.weather_condition): (r.traffic_measurements, r.weather_measurements) for r in store.result().collect()}
    assert got == {(1, "Rain"): (1, 1), (2, "Unknown"): (1, 0)}
    assert before.items() <= files_under(root).items()  # nothing stored earlier is replaced or removed
    assert [r.analysis_day.day for r in store.analyses.read_batch(1).collect()] == [1]


LINES = "object_key string, line_no long, line string, landed_at timestamp_ntz"


def test_bronze_ingest_takes_each_object_once(spark):
    # Made-up landed objects for the test: one good row, one bad row, a blank line.
    header = "traffic_id,date_time,area,vehicle_count,avg_speed_kmh,accident_count,congestion_level,road_condition,visibility_m,city"
    when = dt.datetime(2024, 1, 1, 0, 0, 0)
    obj = [("bronze/raw_traffic/a.csv", 1, header, when),
           ("bronze/raw_traffic/a.csv", 2, "1,2023-01-01 00:00:00,Camden,5,10.5,0,Low,Dry,100,London", when),
           ("bronze/raw_traffic/a.csv", 3, "2,2023-01-01 00:00:00,Camden,five,10.5,0,Low,Dry,100,London", when),
           ("bronze/raw_traffic/a.csv", 4, "", when)]
    job = ingest.BronzeIngest(spark, fresh("ingest"))
    job.handle(spark.createDataFrame(obj, LINES), 0)
    job.handle(spark.createDataFrame(obj, LINES), 1)  # the same object landed again
    report = job.report().collect()
    assert [(r.object_key, r.lines, r.good_rows, r.bad_lines, r.skipped_lines) for r in report] == [
        ("bronze/raw_traffic/a.csv", 4, 1, 1, 2)]
    assert job.bronze["raw_traffic"].read().count() == 1
    assert [r.reason for r in job.quarantine.read().collect()] == ["bad_value"]


def test_batch_table_ignores_uncommitted_batches(spark):
    table = batches.BatchTable(spark, fresh("batches"), CLEAN_TRAFFIC)
    table.write(spark.createDataFrame([clean_traffic_row(1, "2023-05-01 10:15:00")], CLEAN_TRAFFIC), 0)
    os.makedirs(table.path(1))
    assert table.batch_ids() == [0]
    assert table.read().where(F.col("row_seq") == 1).count() == 1


def test_alerts_are_those_of_reading_every_area_in_order(spark):
    draw = random.Random(5)
    areas, levels = ["Camden", " camden ", "Chelsea", None, " "], ["High", "high ", "HIGH", "Low", None, ""]
    feed = []
    for n in range(1, 121):
        row = traffic(n, area=draw.choice(areas), when=f"as received {n}")
        feed += [row[:7] + (draw.choice(levels),) + row[8:]] * draw.choice([1, 1, 2])
    runs, expected, seen = {}, [], set()
    for row in feed:
        area, level = ((row[i] or "").strip().title() for i in (3, 7))
        if row[0] in seen or not area or not level:
            continue
        seen.add(row[0])
        runs[area] = [*runs.get(area, []), row[0]] if level == "High" else []
        if len(runs[area]) == 3:
            expected.append((row[0], area, row[2], runs[area][0]))
    job = alerts.CongestionAlerts(spark, fresh("alerts"), block=10)
    for batch_id, (a, b) in enumerate([(0, 60), (60, 63), (63, len(feed))]):
        part = spark.createDataFrame(feed[a:b], RAW_TRAFFIC)
        job.handle(part, batch_id)
        assert sorted(map(tuple, job.result().collect())) == [e for e in expected if e[0] <= feed[b - 1][0]]
    job.handle(part, batch_id)  # a replay after a stop
    assert len(expected) > 3 and sorted(map(tuple, job.result().collect())) == expected
