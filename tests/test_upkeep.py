"""Audits, undone runs, corrections and run logs on a storage root filled from a few readings."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakeworks.operators.differences import key_changes, row_tally
from lakeworks.plans import etl, silver, upkeep
from lakeworks.schemas import RAW_TRAFFIC, RAW_WEATHER
from lakeworks.sources.lake import Lake, new_version
from lakeworks.sources.run_log import RunLog

# Made-up readings for the test; row 4 repeats row 3 but for its id.
TRAFFIC = [
    (n, 100 + n, f"2023-05-0{1 + n % 3} 10:{n:02d}:00", "Camden", 10 * max(n, 4), 30.0 + max(n, 4), n % 2 if n > 4 else 0, "Low", "Dry", 900, "London")
    for n in (1, 2, 5, 6, 7, 8)
] + [(n, 100 + n, "2023-05-01 11:00:00", "Chelsea", 70, 44.5, 1, "High", "Wet", None, None) for n in (3, 4)]
WEATHER = [(n, n, 8.0 + n, f"2023-05-0{n} 10:30:00", 60, 1.5, "Spring", 9.0, "1000", "Rain", 1000.0, "London") for n in (1, 2, 3)]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def feeds(spark):
    return spark.createDataFrame(WEATHER, RAW_WEATHER).coalesce(1), spark.createDataFrame(TRAFFIC, RAW_TRAFFIC).coalesce(1)


@pytest.fixture()
def lake(spark, feeds):
    filled = Lake(spark, tempfile.mkdtemp(prefix="upkeep-"))
    assert etl.run_etl(filled, *feeds, new_version()).ok
    return filled


def test_audit_finds_lost_altered_and_doubled_rows_and_stores_them(spark, lake, monkeypatch):
    kept = upkeep.read_stored(lake, upkeep.TRAFFIC)
    damaged = kept.where("row_seq != 1").withColumn("accident_count", F.expr("accident_count + if(row_seq = 2, 1, 0)"))
    lake.store(*upkeep.TRAFFIC, damaged.unionByName(kept.where("row_seq = 3")))
    target = f"{lake.root}/review"
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(path) or write(self, path, *a, **k))
    found = {r.table_name: tuple(r)[2:] for r in upkeep.audit(lake, target).collect()}
    assert found.pop("clean_traffic") == (kept.count(), 2, 2)
    # Each feed is stored once while it is cleaned, and not again to be compared.
    assert sum("prepared-" in p for p in written) == 2 and not any("demanded" in p for p in written)
    assert len(found) == 5 and all(r[0] > 0 and r[1:] == (0, 0) for r in found.values())
    review = spark.read.parquet(f"{target}/silver/clean_traffic")
    assert sorted((r.row_seq, r.expected, r.stored) for r in review.collect()) == [(1, 1, 0), (2, 0, 1), (2, 1, 0), (3, 1, 2)]


def test_undone_run_leaves_every_table_as_before(lake, feeds):
    weather, traffic = feeds
    before = {t: rows(upkeep.read_stored(lake, t)) for t in lake.tables()}
    bad = [new_version(), new_version()]
    for run_id in bad:
        assert etl.run_etl(lake, weather, traffic.where("row_seq < 3"), run_id).ok
    with pytest.raises(ValueError, match="later run"):
        upkeep.undo_run(lake, bad[0])
    # A call stopped after its first table is finished by the next one.
    restore, done = lake.restore, []
    lake.restore = lambda *a: restore(*a) if not done and not done.append(a) else (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        upkeep.undo_run(lake, bad[1])
    lake.restore = restore
    assert len(upkeep.undo_run(lake, bad[1])) == len(before) - 1
    assert len(upkeep.undo_run(lake, bad[0])) == len(before)
    assert upkeep.undo_run(lake, bad[0]) == [] and upkeep.undo_run(lake, bad[1]) == []
    assert {t: rows(upkeep.read_stored(lake, t)) for t in lake.tables()} == before


def test_undoing_the_first_run_leaves_no_table(spark, feeds):
    lake, run_id = Lake(spark, tempfile.mkdtemp(prefix="upkeep-")), new_version()
    etl.store_bronze(lake, *feeds, run_id)
    upkeep.undo_run(lake, run_id)
    assert lake.tables() == [] and upkeep.undo_run(lake, run_id) == []
    with pytest.raises(FileNotFoundError):
        upkeep.read_stored(lake, ("bronze", "raw_traffic"))


def test_corrections_reach_all_layers_once(spark, lake, feeds):
    weather, traffic = feeds
    sent = traffic.where("row_seq in (3, 5)").withColumns({"withdrawn": F.expr("row_seq = 3"), "avg_speed_kmh": F.col("avg_speed_kmh") / 2})
    read, scans = lake.read, spark.sparkContext.accumulator(0)
    counted = F.udf(lambda n: scans.add(1) or True, "boolean").asNondeterministic()
    lake.read = lambda layer, *a: read(layer, *a).where(counted("row_seq")) if layer == "bronze" else read(layer, *a)
    stored = upkeep.apply_corrections(lake, "raw_traffic", sent.unionByName(sent))
    lake.read = read
    assert scans.value == len(TRAFFIC) + len(TRAFFIC) - 1  # once to correct the rows, once to clean those left
    assert stored == [("bronze", "raw_traffic"), upkeep.TRAFFIC, ("silver", "merged_data"), ("gold", "traffic_summary"), ("gold", "combined_analysis")]
    fixed = traffic.where("row_seq != 3").withColumn("avg_speed_kmh", F.expr("if(row_seq = 5, avg_speed_kmh / 2, avg_speed_kmh)"))
    got = upkeep.read_stored(lake, upkeep.TRAFFIC)
    assert rows(got) == rows(silver.clean_traffic(fixed))
    assert got.where("row_seq = 4").count() == 1  # no longer a repeat, its original being withdrawn
    assert all(r.missing_rows == r.unexpected_rows == 0 for r in upkeep.audit(lake).collect())
    assert upkeep.apply_corrections(lake, "raw_traffic", sent) == []


def test_log_keeps_failed_and_whole_runs(spark, feeds):
    lake = Lake(spark, tempfile.mkdtemp(prefix="upkeep-"))
    log = RunLog(spark, lake.root)
    assert log.entries().count() == 0

    def broken(layer, table, df):
        if layer == "silver":
            raise RuntimeError("no room")
        return df

    for interrupt in (broken, None):
        etl.run_etl(lake, *feeds, new_version(), interrupt, log)
    found = log.entries().orderBy("run_no", "started_at").collect()
    assert [(r.run_no, r.stage, r.status, r.message) for r in found] == [
        (1, "bronze", "succeeded", None), (1, "silver", "failed", "RuntimeError: no room"),
        (2, "bronze", "succeeded", None), (2, "silver", "succeeded", None), (2, "gold", "succeeded", None)]
    assert [r.row_count for r in found[:3]] == [11, 0, 11]
    assert all(r.started_at <= r.finished_at <= dt.datetime.now(dt.UTC).replace(tzinfo=None) for r in found)
    assert {layer for layer, _ in lake.tables()} == {"bronze", "silver", "gold"}


def test_changes_turn_the_old_table_into_the_new_one(spark):
    schema = "k int, part string, v double, w string"
    old = spark.createDataFrame([(1, None, 1.0, "a"), (2, "x", None, "b"), (3, "x", 3.0, None), (4, "x", 1.0, "d")], schema)
    new = spark.createDataFrame([(1, None, 1.5, "a"), (2, "x", None, "b"), (3, "y", 3.0, None), (4, "x", None, "d")], schema)
    got = {(r.k, r.part): (r.change, r.v, r.w) for r in key_changes(old, new, ["k", "part"]).collect()}
    assert got == {(1, None): ("update", 1.5, "a"), (3, "x"): ("delete", 3.0, None), (3, "y"): ("insert", 3.0, None), (4, "x"): ("update", None, "d")}
    assert key_changes(new, new, ["k", "part"]).count() == 0
    assert row_tally(old.unionByName(old), old).where("expected != 2 * stored").count() == 0
