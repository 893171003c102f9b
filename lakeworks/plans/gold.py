"""Gold summaries over the silver tables.

Means and totals are exact: sums are kept as whole numbers and rounded half away from zero to two
decimals in integer arithmetic (:func:`lakeworks.functions.numeric.rounded_ratio`).
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.numeric import exact_sum, merged_sum, rounded_ratio, times
from lakeworks.functions.timestamps import day_start, hour_start
from lakeworks.session import stored

UNKNOWN = "Unknown"


def _or_unknown(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def _mean_null_as_zero(col: str) -> Column:
    return rounded_ratio(exact_sum(F.coalesce(F.col(col), F.lit(0))), F.count(F.lit(1)))


def _mean_skip_null(col: str) -> Column:
    return rounded_ratio(exact_sum(F.col(col)), F.count(F.col(col)))


def weather_summary(clean_weather: DataFrame) -> DataFrame:
    """Climate per city and season; a NULL season shows as Unknown."""
    return clean_weather.groupBy(F.col("city"), _or_unknown("season").alias("season")).agg(
        F.count(F.lit(1)).alias("records_count"),
        _mean_skip_null("temperature_c").alias("avg_temperature"),
        _mean_null_as_zero("humidity").alias("avg_humidity"),
        rounded_ratio(exact_sum(F.coalesce(F.col("rain_mm"), F.lit(0))), F.lit(1)).alias("total_rainfall"),
        F.mode(_or_unknown("weather_condition"), True).alias("most_common_condition"),
    )


def traffic_summary(clean_traffic: DataFrame) -> DataFrame:
    """Traffic per area and road condition; NULL keys show as Unknown, NULL measures count 0."""
    return clean_traffic.groupBy(_or_unknown("area").alias("area"), _or_unknown("road_condition").alias("road_condition")).agg(
        F.count(F.lit(1)).alias("records_count"),
        F.sum(F.coalesce(F.col("vehicle_count"), F.lit(0))).cast("long").alias("total_vehicles"),
        _mean_null_as_zero("avg_speed_kmh").alias("avg_speed"),
        F.sum(F.coalesce(F.col("accident_count"), F.lit(0))).cast("long").alias("total_accidents"),
        _mean_null_as_zero("visibility_m").alias("avg_visibility"),
    )


def traffic_hours(clean_traffic: DataFrame) -> DataFrame:
    """Clean traffic with its hour, day and display area, rows without a time left out."""
    t = clean_traffic.where(F.col("date_time").isNotNull())
    return t.select(
        "traffic_id", "city", "avg_speed_kmh", "vehicle_count", "accident_count",
        hour_start(F.col("date_time")).alias("hour"),
        day_start(F.col("date_time")).alias("analysis_day"),
        _or_unknown("area").alias("area"),
    )


def weather_hours(clean_weather: DataFrame) -> DataFrame:
    """Clean weather with its hour and display condition."""
    w = clean_weather.where(F.col("date_time").isNotNull())
    return w.select(
        "weather_id", "city", "temperature_c",
        hour_start(F.col("date_time")).alias("hour"),
        _or_unknown("weather_condition").alias("weather_condition"),
    )


GROUP = ["analysis_day", "area", "weather_condition"]
HOUR = ["city", "hour"]
#: Labels that one bit mask holds; further ones take further masks.
WORD = 63


def _numbered(labels: DataFrame, label: str) -> DataFrame:
    """``(label, word, flag)``: a bit of a mask for each label; Unknown always has the first one.

    Labels come from the cleaning rules' short lists, so one task numbers them.
    """
    known = labels.where(F.col(label) != UNKNOWN).select(label).distinct()
    number = known.select(label, F.row_number().over(Window.orderBy(label)).alias("number"))
    number = number.unionByName(labels.sparkSession.range(1).select(F.lit(UNKNOWN).alias(label), F.lit(0).alias("number")))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % WORD)
    return number.select(label, F.floor(F.col("number") / WORD).alias("word"), flag.alias("flag"))


def _with_masks(rows: DataFrame, key: str, own: str, met: DataFrame, label: str, names: DataFrame, unmet: bool) -> DataFrame:
    """``(analysis_day, own, key, word, mask)``: each row with the labels of its hour as a bit mask.

    The masks are stored, so that Spark knows how few they are and need not shuffle ``rows`` by hour.
    """
    masks = met.select(*HOUR, label).distinct().join(names, label).groupBy(*HOUR, "word").agg(F.bit_or("flag").alias("mask"))
    seen = rows.where(F.col(key).isNotNull()).select(*HOUR, own, key).join(stored(masks, f"{label}-masks"), HOUR, "left" if unmet else "inner")
    word, mask = F.coalesce("word", F.lit(0)).alias("word"), F.coalesce("mask", F.lit(1)).alias("mask")
    return seen.select(day_start(F.col("hour")).alias("analysis_day"), own, key, word, mask)


def _taken_apart(per_mask: DataFrame, names: DataFrame) -> DataFrame:
    return per_mask.join(names, "word").where(F.col("mask").bitwiseAND(F.col("flag")) != 0)


def distinct_ids(rows: DataFrame, key: str, own: str, met: DataFrame, label: str, unmet: bool = False) -> DataFrame:
    """``(analysis_day, own, label, n)``: distinct keys over the rows whose hour each label of ``met`` occurs in.

    No row is copied for the labels of its hour. An hour's labels are one bit mask, the masks of a key's
    hours are combined by a bitwise OR, and keys are counted per mask before masks are taken apart.
    With ``unmet``, rows of an hour without any label count as Unknown; else they are left out.
    """
    names = _numbered(met, label)
    seen = _with_masks(rows, key, own, met, label, names, unmet)
    per_key = seen.groupBy("analysis_day", own, key, "word").agg(F.bit_or("mask").alias("mask"))
    per_mask = per_key.groupBy("analysis_day", own, "word", "mask").agg(F.count(F.lit(1)).alias("n"))
    return _taken_apart(per_mask, names).groupBy("analysis_day", own, label).agg(F.sum("n").alias("n"))


def estimated_ids(rows: DataFrame, key: str, own: str, met: DataFrame, label: str, unmet: bool = False, rsd: float = 0.01) -> DataFrame:
    """As :func:`distinct_ids`, estimated: one HyperLogLog sketch per day, own label and mask, merged per label.

    Most hours of a day have the same labels, so there are far fewer sketches than hours.
    """
    precision = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    names = _numbered(met, label)
    seen = _with_masks(rows, key, own, met, label, names, unmet)
    per_mask = seen.groupBy("analysis_day", own, "word", "mask").agg(F.hll_sketch_agg(key, precision).alias("sketch"))
    return _taken_apart(per_mask, names).groupBy("analysis_day", own, label).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))


def combined_analysis(clean_traffic: DataFrame, clean_weather: DataFrame, approximate: bool = False) -> DataFrame:
    """Daily traffic per area and weather condition over traffic-weather pairs of the same hour.

    The figures are those of pairing every traffic row with every weather row of its city and
    hour (an unpaired traffic row kept once as Unknown), but the pairs are never built. Each
    feed is reduced to one row per hour and area, or hour and condition, with its sums and row
    count, and stored; joined, they weight each other's sums. Distinct ids are counted from bit masks (see
    :func:`distinct_ids`), so each reading is read once, whatever the weather of its hour. With
    ``approximate`` they are HyperLogLog estimates; everything else stays exact.
    """
    ids = estimated_ids if approximate else distinct_ids
    t = traffic_hours(clean_traffic)
    w = weather_hours(clean_weather)
    traffic = stored(t.groupBy(*HOUR, "area").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(F.col("avg_speed_kmh")).alias("speed_sum"), F.count("avg_speed_kmh").alias("speed_n"),
        exact_sum(F.col("vehicle_count")).alias("veh_sum"), F.count("vehicle_count").alias("veh_n"),
        F.sum("accident_count").alias("accidents"),
    ), "traffic-hours")
    weather = stored(w.groupBy(*HOUR, "weather_condition").agg(
        F.count(F.lit(1)).alias("nw"), exact_sum(F.col("temperature_c")).alias("temp_sum"), F.count("temperature_c").alias("temp_n")
    ), "weather-hours")
    pairs = traffic.join(weather, HOUR, "left").withColumn("nw", F.coalesce("nw", F.lit(1)))
    figures = pairs.groupBy(
        day_start(F.col("hour")).alias("analysis_day"), "area", F.coalesce("weather_condition", F.lit(UNKNOWN)).alias("weather_condition")
    ).agg(
        merged_sum(times(F.col("temp_sum"), F.col("rows"))).alias("temp_sum"), F.sum(F.col("temp_n") * F.col("rows")).alias("temp_n"),
        merged_sum(times(F.col("speed_sum"), F.col("nw"))).alias("speed_sum"), F.sum(F.col("speed_n") * F.col("nw")).alias("speed_n"),
        merged_sum(times(F.col("veh_sum"), F.col("nw"))).alias("veh_sum"), F.sum(F.col("veh_n") * F.col("nw")).alias("veh_n"),
        F.sum(F.col("accidents") * F.col("nw")).alias("total_accidents"),
    )
    traffic_ids = ids(t, "traffic_id", "area", weather, "weather_condition", unmet=True).withColumnRenamed("n", "traffic_measurements")
    weather_ids = ids(w, "weather_id", "weather_condition", traffic, "area").withColumnRenamed("n", "weather_measurements")
    return figures.join(traffic_ids, GROUP).join(weather_ids, GROUP, "left").select(
        *GROUP,
        F.col("traffic_measurements").cast("long").alias("traffic_measurements"),
        F.coalesce("weather_measurements", F.lit(0)).cast("long").alias("weather_measurements"),
        rounded_ratio(F.col("temp_sum"), F.col("temp_n")).alias("avg_temperature"),
        rounded_ratio(F.col("speed_sum"), F.col("speed_n")).alias("avg_traffic_speed"),
        F.col("total_accidents").cast("long").alias("total_accidents"),
        rounded_ratio(F.col("veh_sum"), F.col("veh_n")).alias("avg_vehicle_count"),
    )
