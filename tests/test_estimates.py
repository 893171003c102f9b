"""Estimates, models, clusters and generators checked against brute-force answers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks import jobs
from lakeworks.operators import components, sketches
from lakeworks.schemas import RAW_TRAFFIC


def raw_pandas(folder, table):
    return pd.read_parquet(f"{folder}/{table}.parquet")


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.traffic_id: r.est_occurrences for r in jobs.approx_top_traffic_ids(spark, sf001).collect()}
    ids = raw_pandas(sf001, "raw_traffic")["traffic_id"].dropna().astype("int64")
    n, true = len(ids), ids.value_counts()
    for value, count in true.items():
        if count >= 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert true[value] >= 0.005 * n
        assert abs(est - true[value]) <= 0.001 * n


def test_heavy_hitters_with_one_hot_value(spark):
    # A third of the rows carry one value; the rest are spread thin.
    values = [7] * 3000 + list(range(100, 6100))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(8)
    got = {r.v: r.est_occurrences for r in sketches.heavy_hitters(df, "v", 0.01, 0.0005).collect()}
    assert list(got) == [7]
    assert abs(got[7] - 3000) <= 0.001 * len(values)


def test_sampled_fault_rates_within_bound(spark, sf001):
    got = {r.column_name: r for r in jobs.sampled_fault_rates(spark, sf001).collect()}
    raw = raw_pandas(sf001, "raw_traffic")
    assert set(got) == set(raw.columns) - {"row_seq"}
    m = {r.sampled_rows for r in got.values()}
    assert len(m) == 1 and m.pop() > 0
    for column, row in got.items():
        p = raw[column].isna().mean()
        bound = 4 * math.sqrt(p * (1 - p) / row.sampled_rows) + 1 / row.sampled_rows
        assert abs(row.null_rate - p) <= bound, column


def test_sample_is_decided_by_seed_and_content(spark, sf0001):
    raw = jobs.read_table(spark, sf0001, "raw_traffic")
    a = sketches.content_sample(raw, 0.2, 5).select("row_seq").collect()
    b = sketches.content_sample(raw.repartition(3), 0.2, 5).select("row_seq").collect()
    c = sketches.content_sample(raw, 0.2, 6).select("row_seq").collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_sampled_rates_of_empty_sample_are_null(spark):
    df = spark.createDataFrame([(1, None)], "row_seq long, x string")
    out = sketches.sampled_null_rates(df, ["x"], 0.0, 1).collect()
    assert out[0].sampled_rows == 0 and out[0].null_rate is None


def poisson_loglik(beta, x, y):
    eta = x @ beta
    return float(np.sum(y * eta - np.exp(eta)))


def test_accident_model_reaches_the_maximum(spark, sf0001):
    coefs = {r.feature: r.coefficient for r in jobs.accident_count_model(spark, sf0001).collect()}
    clean = jobs.clean_traffic(spark, sf0001).toPandas()
    names = [n for n in coefs if n != "intercept"]
    cols = [np.ones(len(clean))]
    for n in names:
        if n == "vehicles_per_1000":
            cols.append(clean["vehicle_count"].to_numpy(float) / 1000)
        elif n == "speed_per_100":
            cols.append(clean["avg_speed_kmh"].to_numpy(float) / 100)
        else:
            column, level = n.split("=")
            cols.append((clean[column] == level).to_numpy(float))
    x, y = np.column_stack(cols), clean["accident_count"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = np.exp(x @ beta)
        beta = beta + np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
    best = poisson_loglik(beta, x, y)
    fitted = poisson_loglik(np.array([coefs["intercept"]] + [coefs[n] for n in names]), x, y)
    assert abs(fitted - best) <= 1e-7 * abs(best)


def test_congestion_classifier_accuracy(spark, sf001):
    out = jobs.congestion_classifier(spark, sf001)
    rows = out.collect()
    assert rows and all(r.row_seq % 7 == 3 for r in rows)
    assert len({r.row_seq for r in rows}) == len(rows)
    assert {r.predicted for r in rows} <= {"Low", "Medium", "High"}
    assert sum(r.predicted == r.congestion_level for r in rows) >= 0.97 * len(rows)


def union_find_clusters(raw):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    raw = raw.drop_duplicates("row_seq")
    for s in raw["row_seq"]:
        parent[int(s)] = int(s)
    payload = [c for c in raw.columns if c not in ("row_seq", "traffic_id")]
    keys = [tuple("<null>" if pd.isna(v) else v for v in row) for row in raw[payload].itertuples(index=False)]
    by_key = {}
    for s, tid, key in zip(raw["row_seq"], raw["traffic_id"], keys):
        for k in ([("id", int(tid))] if not pd.isna(tid) else []) + [("payload", key)]:
            if k in by_key:
                union(by_key[k], int(s))
            else:
                by_key[k] = int(s)
    return {s: find(s) for s in parent}


def test_reading_clusters_match_union_find(spark, sf0001):
    got = {r.row_seq: (r.cluster_id, r.cluster_size) for r in jobs.reading_clusters(spark, sf0001).collect()}
    expected = union_find_clusters(raw_pandas(sf0001, "raw_traffic"))
    assert {s: c for s, (c, _) in got.items()} == expected
    sizes = pd.Series(expected).value_counts()
    assert all(size == sizes[c] for c, size in got.values())


def test_long_chain_is_one_cluster(spark):
    # Row i shares its id with row i+1 on even i and its payload on odd i: one chain of 40.
    rows = []
    for i in range(40):
        tid = 1000 + (i // 2) if i % 2 == 0 else 1000 + ((i - 1) // 2)
        vehicles = 500 + ((i + 1) // 2)
        rows.append((i + 1, tid, "2023-01-01 00:00:00", "Camden", vehicles, 10.0, 1, "Low", "Dry", 100, "London"))
    rows.append((99, None, "2023-01-01 00:00:00", "Camden", 1, 1.0, 1, "Low", "Dry", 1, None))
    # Readings without an id: two alike, and one with the payload of the chain's first reading.
    rows += [(98, *rows[-1][1:]), (100, None, *rows[0][2:])]
    df = spark.createDataFrame(rows, RAW_TRAFFIC)
    payload = [c for c in df.columns if c not in ("row_seq", "traffic_id")]
    found = components.clusters(df.union(df), "row_seq", "traffic_id", payload).collect()
    labels, sizes = {r.node: r.cluster_id for r in found}, {r.node: r.cluster_size for r in found}
    assert len(found) == 43 and sizes[7] == 41 and sizes[99] == 2 and labels[100] == 1
    assert {labels[i] for i in range(1, 41)} == {1}
    assert labels[98] == labels[99] == 98


@pytest.mark.parametrize("name,table", [("generate_weather", "raw_weather"), ("generate_traffic", "raw_traffic")])
def test_generators_match_raw_schema_and_are_seeded(spark, sf0001, name, table):
    raw = jobs.read_table(spark, sf0001, table)
    gen = getattr(jobs, name)(spark, sf0001)
    assert [(f.name, f.dataType) for f in gen.schema] == [(f.name, f.dataType) for f in raw.schema]
    again = getattr(jobs, name)(spark, sf0001).repartition(5)
    assert sorted(gen.collect()) == sorted(again.collect())
    assert gen.count() == raw.select("row_seq").distinct().count()


def test_generated_traffic_rates(spark):
    ids = spark.range(0, 200_000).withColumnRenamed("id", "row_seq")
    from lakeworks.sources import synthetic

    gen = synthetic.generate_traffic(ids, 3)
    stats = gen.agg(
        F.avg(F.col("vehicle_count").isNull().cast("double")).alias("veh_null"),
        F.avg((F.col("road_condition") == "nan").cast("double")).alias("road_nan"),
        F.avg(F.col("congestion_level").isNull().cast("double")).alias("cong_null"),
        F.min("row_seq").alias("lo"),
    ).first()
    assert abs(stats.veh_null - 0.02) < 0.003
    assert abs(stats.road_nan - 0.03) < 0.003
    assert abs(stats.cong_null - 0.03) < 0.003
