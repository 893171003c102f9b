"""Gold summaries on rows made up for the tests, against every pair worked out one by one."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lakeworks import jobs
from lakeworks.plans import gold

TRAFFIC = "traffic_id long, city string, date_time timestamp_ntz, area string, avg_speed_kmh double, vehicle_count long, accident_count long"
WEATHER = "weather_id long, city string, date_time timestamp_ntz, weather_condition string, temperature_c double"


@pytest.fixture(scope="module")
def feeds():
    rng, start = random.Random(3), datetime(2024, 3, 1)
    time = lambda: rng.choice([start + timedelta(minutes=rng.randrange(3 * 1440)), None] + [start] * 2)
    measure = lambda v: rng.choice([v, v, None])
    area, condition = [*"ABC", None], [None, *(f"c{i:02d}" for i in range(80))]  # more labels than one mask holds
    traffic = [(rng.choice([None, *range(30)]), rng.choice(["x", "y"]), time(), rng.choice(area), measure(rng.randrange(500) / 8),
                measure(rng.randrange(99)), measure(rng.randrange(4))) for _ in range(400)]
    weather = [(rng.choice([None, *range(20)]), "x", time(), rng.choice(condition), measure(rng.randrange(99) / 4)) for _ in range(300)]
    return traffic, weather


def pairs(traffic, weather):
    hour = lambda row: (row[1], row[2].replace(minute=0))
    by_hour = defaultdict(list)
    for w in weather:
        if w[2]:
            by_hour[hour(w)].append(w)
    groups = defaultdict(list)
    for t in traffic:
        if t[2]:
            for w in by_hour.get(hour(t), [(None, None, None, None, None)]):
                groups[t[2].replace(hour=0, minute=0), t[3] or "Unknown", w[3] or "Unknown"].append((t, w))
    return groups


@pytest.mark.parametrize("approximate", [False, True])
def test_daily_analysis_equals_all_pairs(spark, feeds, approximate):
    traffic, weather = feeds
    got = gold.combined_analysis(spark.createDataFrame(traffic, TRAFFIC), spark.createDataFrame(weather, WEATHER), approximate)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    want = {}
    for key, held in pairs(traffic, weather).items():
        ids = [len({p[side][0] for p in held} - {None}) for side in (0, 1)]
        mean = lambda side, at: [sum(v) / len(v) if v else None for v in [[p[side][at] for p in held if p[side][at] is not None]]][0]
        accidents = [t[6] for t, _ in held if t[6] is not None]
        if ids[0]:
            want[key] = (*ids, mean(1, 4), mean(0, 4), sum(accidents) if accidents else None, mean(0, 5))
    assert found.keys() == want.keys()
    for key, row in want.items():
        for x, y in zip(found[key], row, strict=True):
            assert x == y or abs(x - y) <= 0.005 + 1e-9, (key, found[key], row)


def test_daily_analysis_reads_each_feed_once_more_after_its_hours(spark, feeds):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in zip(feeds, (TRAFFIC, WEATHER), strict=True)]
    plan = gold.combined_analysis(*frames)._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"LogicalRDD [{name}_id#") for name in ("traffic", "weather")] == [1, 1]


def test_estimated_counts_are_near_the_exact_ones(spark, sf001):
    exact = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.combined_analysis(spark, sf001).collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.approx_combined_analysis(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for key, row in exact.items():
        assert found[key][2:] == row[2:]
        assert all(abs(x - y) <= max(1, 0.05 * y) for x, y in zip(found[key][:2], row[:2], strict=True))


def test_estimates_need_no_sketch_per_hour(spark, feeds):
    traffic, weather = (spark.createDataFrame(rows, schema) for rows, schema in zip(feeds, (TRAFFIC, WEATHER), strict=True))
    plan = gold.combined_analysis(traffic, weather, approximate=True)._jdf.queryExecution().executedPlan().toString()
    sketched = [line for line in plan.splitlines() if "partial_hll_sketch_agg" in line]
    assert len(sketched) == 2 and not any("hour#" in line.split("functions=")[0] for line in sketched)
