"""Lossless CSV storage, repeated rows and generated times on rows made up for the tests."""

import random
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from lakeworks.operators.components import components
from lakeworks.operators.differences import row_tally
from lakeworks.operators.joins import repeat_per_match, spread_join
from lakeworks.operators.ordered import positions
from lakeworks.operators.stats import selected_medians
from lakeworks.sources import synthetic
from lakeworks.sources.csv import csv_roundtrip, read_csv, write_csv
from lakeworks.sources.lake import Lake
from lakeworks.streaming.hourly import StreamHourlyTraffic


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", "", None, 'say "hi"', "a,b", " padded\t", "two\nlines", "null", "-"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, t string")
    assert sorted(csv_roundtrip(df, str(tmp_path / "t")).collect()) == sorted(df.collect())


def test_one_long_csv_part_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 900, 1, 1).select("id", F.concat(F.lit("two\nlines "), "id").alias("text"))
    write_csv(rows, str(tmp_path / "t"), maxRecordsPerFile="100")
    assert len(list((tmp_path / "t").glob("*.csv"))) == 9
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_csv(spark, str(tmp_path / "t"), rows.schema)
        assert back.rdd.getNumPartitions() > 4 and sorted(back.collect()) == sorted(rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_medians_of_columns_with_many_values(spark):
    rng = random.Random(4)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(5000)],
        "hot": [7.5 if i % 3 else rng.random() * 10 for i in range(5000)],
        "halves": [float(i) if i < 2500 else 1e9 + i for i in range(5000)],  # the middle lies in a gap
        "odd": [None if i % 2 or i == 0 else rng.choice([float("nan"), float(i)]) for i in range(5000)],
        "none": [None] * 5000,
    }
    rows = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} double" for c in columns))
    held = {c: [v for v in values if v is not None and v == v] for c, values in columns.items()}
    want = {c: (len(v), median(v)) for c, v in held.items() if v}
    for at_once in (2, 1 << 20):
        assert {r.column_name: (r.non_null, r.median) for r in selected_medians(rows, list(columns), at_once).collect()} == want


def test_a_row_repeats_once_per_match(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id int, k string")
    right = spark.createDataFrame([("a",)] * 2 + [("b",)] * 10_001, "k string")
    repeated = repeat_per_match(left, right, ["k"])
    assert Counter(r.id for r in repeated.collect()) == {1: 2, 2: 10_001, 3: 1, 4: 1}
    # Few keys repeat a row, so the rows themselves need no shuffle to meet their counts.
    assert "BroadcastHashJoin" in repeated._jdf.queryExecution().executedPlan().toString()


def test_generated_times_do_not_depend_on_the_time_zone(spark):
    before, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "Europe/London", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            made = synthetic.generate_weather(spark.range(3000).select(F.col("id").alias("row_seq")))
            seen.append(sorted((r.row_seq, r.date_time) for r in made.select("row_seq", "date_time").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]


def test_long_chains_are_one_component(spark):
    nodes = spark.range(200).select(F.col("id").alias("node"))
    edges = spark.range(198).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = {r.node: r.component for r in components(nodes, edges).collect()}
    assert got == {i: 0 if i < 199 else 199 for i in range(200)}


def test_hourly_counts_keep_rows_that_arrive_out_of_order(spark, tmp_path):
    rows = [(i, f"2023-05-01 {i % 5:02d}:10:00", "Camden", 1) for i in range(100)]
    schema = "row_seq long, date_time string, area string, vehicle_count long"
    jobs = StreamHourlyTraffic(spark, str(tmp_path / "hourly"))
    for batch, part in enumerate((rows[60:], rows[:60], rows[40:70])):  # the last repeats earlier ones
        jobs.handle(spark.createDataFrame(part, schema), batch)
    assert sum(r.readings for r in jobs.result().collect()) + jobs.late.read().count() == 100


def test_positions_among_ties_and_missing_groups(spark, tmp_path):
    groups = ["a"] * 700 + [None] * 40 + ["b"]
    rows = spark.createDataFrame([(g, i % 3 if g == "a" else None, i) for i, g in enumerate(groups)], "g string, k int, i int").repartition(9)
    got = positions(rows, [F.desc("k")], str(tmp_path / "p"), ["g"]).collect()
    for group in ("a", "b", None):
        own = sorted((r for r in got if r.g == group), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(groups.count(group))) and {r.members for r in own} == {len(own)}
        assert [r.k for r in own if r.k is not None] == sorted((r.k for r in own if r.k is not None), reverse=True)
    assert positions(rows.limit(0), ["k"], str(tmp_path / "none")).count() == 0


def test_busy_keys_join_like_others(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)] + [(None, -1)], "k int, i int")
    facts = spark.createDataFrame([(k, f"f{k}") for k in range(0, 3000, 2)] + [(1, "one"), (1, "two"), (None, "none")], "k int, f string")
    for how in ("inner", "left"):
        assert sorted(map(str, spread_join(rows, facts, "k", how, 20).collect())) == sorted(map(str, rows.join(facts, "k", how).collect()))


def test_stored_tables_are_packed_and_keep_every_row(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 2).select("id", F.lit("the same\nlines").alias("text"))
    lake = Lake(spark, str(tmp_path))
    version = lake.store("silver", "t", rows)
    files = [f for f in (tmp_path / f"silver/t/v={version}").iterdir() if f.name.startswith("part-")]
    assert sum(f.stat().st_size for f in files) < 5000 * 10
    assert sorted(lake.read("silver", "t", rows.schema).collect()) == sorted(rows.collect())


def test_rows_stored_as_copies_read_back_repeated(spark, tmp_path):
    texts = ["\\N", "", None, 'say "hi"', "a,b", " padded\t", "two\nlines", "#", "é"]
    rows = spark.range(0, 300_000, 1, 2).select(
        F.when(F.col("id") % 5 > 0, F.col("id")).alias("n"), F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int")).alias("t"),
        F.lit(0.1).alias("x"), F.expr("timestamp_ntz'2023-05-01 10:00:00'").alias("at"), (F.col("id") % 3 + 1).alias("copies"),
    )
    lake = Lake(spark, str(tmp_path))
    version = lake.store("silver", "t", rows, copies="copies")
    assert lake.manifest("silver", "t", version)["rows"] == 600_000
    tally = row_tally(rows, lake.read("silver", "t", rows.drop("copies").schema), "copies")
    assert tally.where("expected != stored").isEmpty() and tally.agg(F.sum("stored")).first()[0] == 600_000
    # Text is written once per row, not per copy: a few rows that stand for many take few records.
    assert len([f for f in (tmp_path / f"silver/t/v={version}").iterdir() if f.name.startswith("part-")]) == 4
