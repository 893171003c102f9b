"""Seeded, distributed generators of dirty weather and traffic readings.

Every random draw is a hash of ``(seed, tag, row_seq)`` turned into a uniform value in
[0, 1), so a row's values depend only on the seed and its sequence number: the same seed
gives the same table on any cluster and any partitioning, and the work is spread over the
partitions of the input sequence numbers (for example ``spark.range(n)`` or an existing
table's ``row_seq``). Faults are drawn independently per row, so their rates are those
given up to sampling error.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.labels import classify_congestion, derive_season

_SCALE = float(1 << 53)


def uniform(seed: int, tag: str) -> Column:
    """A uniform value in [0, 1) from the seed, a tag naming the draw, and ``row_seq``."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("row_seq"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """An integer in [lo, hi] from a uniform value."""
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("long")


def uniform_2dp(u: Column, lo: float, hi: float) -> Column:
    """A two-decimal value in [lo, hi) from a uniform value."""
    return F.round(F.lit(lo) + u * (hi - lo), 2)


def weighted(u: Column, choices: list[tuple[str, float]]) -> Column:
    """A label drawn with the given weights (they need not add up to one)."""
    total = sum(w for _, w in choices)
    expr, acc = None, 0.0
    for label, w in choices[:-1]:
        acc += w / total
        expr = (F.when(u < acc, label) if expr is None else expr.when(u < acc, label))
    return expr.otherwise(choices[-1][0])


def poisson(u: Column, lam: float, cap: int | None = None, tail: int = 30) -> Column:
    """A Poisson(lam) count by inverse CDF over literal thresholds, optionally capped."""
    expr, cdf, p = None, 0.0, math.exp(-lam)
    for k in range(tail):
        cdf += p
        expr = F.when(u < cdf, k) if expr is None else expr.when(u < cdf, k)
        p *= lam / (k + 1)
    out = expr.otherwise(tail).cast("long")
    return F.least(out, F.lit(cap)) if cap is not None else out


def with_faults(value: Column, u: Column, faults: list[tuple[float, Column]]) -> Column:
    """``value`` with each fault ``(rate, replacement)`` applied in order, later ones winning."""
    out, start = value, 0.0
    for rate, replacement in faults:
        out = F.when((u >= start) & (u < start + rate), replacement).otherwise(out)
        start += rate
    return out


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def written(ts: Column, layout: str) -> Column:
    """A zone-less time in the given layout, from its own fields, so that no session time zone matters."""
    text, places = ts.cast("string"), {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
    parts = [p for p in re.split(r"(yyyy|MM|dd|HH|mm|ss)", layout.replace("'", "")) if p]
    return F.concat(*(F.substring(text, *places[p]) if p in places else F.lit(p) for p in parts))


def _ts_text(ts: Column, u: Column, formats: list[tuple[float, str]], junk: list[tuple[float, str]]) -> Column:
    canonical = written(ts, "yyyy-MM-dd HH:mm:ss")
    faults = [(rate, written(ts, fmt)) for rate, fmt in formats] + [(rate, F.lit(tok)) for rate, tok in junk]
    return with_faults(canonical, u, faults)


# Weather generator parameters: value ranges, label weights and fault rates.
WEATHER_START = "2022-01-01 00:00:00"
WEATHER_DAYS = 1095
WEATHER_ID_BASE = 5001
TEMPERATURE_BY_SEASON = {"Winter": (-5, 15), "Spring": (5, 20), "Summer": (15, 35), "Autumn": (0, 25)}
WEATHER_CONDITIONS = [("Clear", 0.40), ("Rain", 0.20), ("Fog", 0.15), ("Storm", 0.05), ("Snow", 0.20)]
VISIBILITY_WORDS = ["low", "unknown", "N/A", "high"]


def generate_weather(ids: DataFrame, seed: int = 42, city: str = "London") -> DataFrame:
    """A dirty weather table with one reading per ``row_seq`` of ``ids``."""
    def u(tag: str) -> Column:
        return uniform(seed, tag)

    day = F.floor(u("day") * WEATHER_DAYS)
    minutes = day * 1440 + uniform_int(u("hour"), 0, 22) * 60 + uniform_int(u("minute"), 0, 58)
    ts = F.timestamp_add("MINUTE", minutes.cast("long"), F.to_timestamp_ntz(F.lit(WEATHER_START)))
    season = derive_season(ts)
    temp = None
    for name, (lo, hi) in TEMPERATURE_BY_SEASON.items():
        temp = (F.when(season == name, uniform_2dp(u("temp"), lo, hi)) if temp is None
                else temp.when(season == name, uniform_2dp(u("temp"), lo, hi)))
    reuse = F.lit(WEATHER_ID_BASE) + F.floor(u("reuse_pick") * 1000)
    wid = with_faults(F.lit(WEATHER_ID_BASE) + F.col("row_seq"), u("id"), [(0.10, reuse), (0.005, _null("long"))])
    out = ids.select(
        "row_seq",
        ts.alias("_ts"),
        wid.cast("long").alias("weather_id"),
        with_faults(temp, u("temp_f"), [(0.0025, F.lit(-30.0)), (0.0025, F.lit(60.0)), (0.02, _null("double"))]).alias("temperature_c"),
        _ts_text(ts, u("fmt"), [(0.10, "dd/MM/yyyy HH:mm"), (0.10, "yyyy-MM-dd'T'HH:mm")],
                 [(0.01, "25/:61"), (0.01, "2099-13-40"), (0.01, "nan"), (0.01, "unknown")]).alias("date_time"),
        with_faults(uniform_int(u("hum"), 20, 100), u("hum_f"),
                    [(0.0025, F.lit(-10).cast("long")), (0.0025, F.lit(150).cast("long")), (0.02, _null("long"))]).alias("humidity"),
        with_faults(uniform_2dp(u("rain"), 0, 50), u("rain_f"),
                    [(0.002, uniform_2dp(u("rain_o"), 120, 150)), (0.02, _null("double"))]).alias("rain_mm"),
        with_faults(season, u("season_f"), [(0.03, _null("string"))]).alias("season"),
        with_faults(uniform_2dp(u("wind"), 0, 80), u("wind_f"),
                    [(0.002, uniform_2dp(u("wind_o"), 200, 250)), (0.02, _null("double"))]).alias("wind_speed_kmh"),
        with_faults(uniform_int(u("vis"), 50, 10000).cast("string"), u("vis_f"),
                    [(0.001, F.lit("50000")), (0.02, _null("string")),
                     (0.01, F.element_at(F.array(*[F.lit(w) for w in VISIBILITY_WORDS]),
                                         (F.floor(u("vis_w") * len(VISIBILITY_WORDS)) + 1).cast("int")))]).alias("visibility_m"),
        with_faults(weighted(u("cond"), WEATHER_CONDITIONS), u("cond_f"), [(0.03, F.lit("nan"))]).alias("weather_condition"),
        with_faults(uniform_2dp(u("press"), 950, 1050), u("press_f"), [(0.02, _null("double"))]).alias("air_pressure_hpa"),
        with_faults(F.lit(city), u("city_f"), [(0.02, _null("string")), (0.01, F.lit("unknown"))]).alias("city"),
    )
    return out.drop("_ts")


# Traffic generator parameters.
TRAFFIC_START = "2023-01-01 00:00:00"
TRAFFIC_SECONDS = 730 * 86400
TRAFFIC_ID_BASE = 9001
AREAS = [("Camden", 0.15), ("Chelsea", 0.20), ("Islington", 0.15), ("Southwark", 0.15), ("Kensington", 0.25),
         ("Westminster", 0.10)]
BUSY_AREAS = ("Chelsea", "Westminster", "Kensington")
ROAD_CONDITIONS = [("Dry", 0.70), ("Wet", 0.20), ("Snowy", 0.05), ("Damaged", 0.05)]


def generate_traffic(ids: DataFrame, seed: int = 42, city: str = "London") -> DataFrame:
    """A dirty traffic table with one reading per ``row_seq`` of ``ids``.

    Vehicle counts depend on the area before it is blanked; speeds, accidents and the
    congestion level depend on the earlier columns after their faults.
    """
    def u(tag: str) -> Column:
        return uniform(seed, tag)

    ts = F.timestamp_add("SECOND", F.floor(u("second") * TRAFFIC_SECONDS).cast("long"),
                         F.to_timestamp_ntz(F.lit(TRAFFIC_START)))
    area = weighted(u("area"), AREAS)
    vehicles = F.when(area.isin(*BUSY_AREAS), uniform_int(u("veh"), 100, 5000)).otherwise(uniform_int(u("veh"), 0, 3000))
    step1 = ids.select(
        "row_seq",
        ts.alias("_ts"),
        area.alias("_area"),
        with_faults(vehicles, u("veh_f"), [(0.003, uniform_int(u("veh_o"), 20000, 29999)), (0.02, _null("long"))]).alias("vehicle_count"),
    )
    v = F.col("vehicle_count")
    speed = (F.when(v > 3000, uniform_2dp(u("spd"), 3, 30)).when(v < 500, uniform_2dp(u("spd"), 40, 100))
             .otherwise(uniform_2dp(u("spd"), 3, 120)))
    step2 = step1.withColumn(
        "avg_speed_kmh",
        with_faults(speed, u("spd_f"), [(0.005, uniform_2dp(u("spd_o"), -10, -1)), (0.02, _null("double"))]),
    )
    s = F.col("avg_speed_kmh")
    risky = F.coalesce((v > 4000) | (s < 10), F.lit(False))
    accidents = F.when(risky, poisson(u("acc"), 2.0)).otherwise(poisson(u("acc"), 1.0, cap=10))
    reuse = F.lit(TRAFFIC_ID_BASE) + F.floor(u("reuse_pick") * 1000)
    tid = with_faults(F.lit(TRAFFIC_ID_BASE) + F.col("row_seq"), u("id"), [(0.10, reuse), (0.005, _null("long"))])
    step3 = step2.withColumn(
        "accident_count",
        with_faults(accidents, u("acc_f"), [(0.001, uniform_int(u("acc_o"), 50, 69)), (0.02, _null("long"))]),
    )
    return step3.select(
        "row_seq",
        tid.cast("long").alias("traffic_id"),
        _ts_text(F.col("_ts"), u("fmt"), [(0.10, "dd/MM/yyyy HH:mm"), (0.10, "yyyy-MM-dd'T'HH:mm:00")],
                 [(0.005, "TBD"), (0.005, "2099-00-00 99:99"), (0.01, "nan")]).alias("date_time"),
        with_faults(F.col("_area"), u("area_f"), [(0.02, _null("string"))]).alias("area"),
        "vehicle_count",
        "avg_speed_kmh",
        "accident_count",
        with_faults(classify_congestion(v, s), u("cong_f"), [(0.03, _null("string"))]).alias("congestion_level"),
        with_faults(weighted(u("road"), ROAD_CONDITIONS), u("road_f"), [(0.03, F.lit("nan"))]).alias("road_condition"),
        with_faults(uniform_int(u("vis"), 50, 10000), u("vis_f"), [(0.02, _null("long"))]).alias("visibility_m"),
        with_faults(F.lit(city), u("city_f"), [(0.01, _null("string"))]).alias("city"),
    )
