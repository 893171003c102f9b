"""Analyses over the silver tables: hourly, daily and monthly figures, rankings, relations.

Joins between traffic and weather always go through per-hour aggregates of one side, so no
query pairs individual traffic and weather readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.labels import derive_season
from lakeworks.functions.timestamps import day_start, hour_start, month_start
from lakeworks.operators.profiling import ranked
from lakeworks.plans.gold import UNKNOWN

RAINY = ("Rain", "Storm")


def hourly_traffic_by_area(traffic: DataFrame) -> DataFrame:
    """Hourly totals per area; means are not rounded."""
    return traffic.groupBy(hour_start(F.col("date_time")).alias("hour"), "area").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("vehicle_count").cast("long").alias("total_vehicles"),
        F.avg("avg_speed_kmh").alias("avg_speed"),
        F.sum("accident_count").cast("long").alias("total_accidents"),
        F.count(F.when(F.col("congestion_level") == "High", 1)).alias("high_congestion"),
    )


def daily_weather_by_condition(weather: DataFrame) -> DataFrame:
    """Daily figures per weather condition."""
    return weather.groupBy(day_start(F.col("date_time")).alias("day"), "weather_condition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("weather_id").alias("distinct_ids"),
        F.avg("temperature_c").alias("avg_temperature"),
        F.sum("rain_mm").alias("total_rain"),
        F.max("wind_speed_kmh").alias("max_wind"),
        F.min("visibility_m").alias("min_visibility"),
    )


def hourly_weather_by_condition(weather: DataFrame) -> DataFrame:
    """Hourly figures per city and weather condition; the mean is not rounded."""
    return weather.groupBy("city", hour_start(F.col("date_time")).alias("hour"), "weather_condition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature"),
        F.sum("rain_mm").alias("total_rain"),
    )


def traffic_with_latest_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Each traffic reading with the latest weather reading of its city at or before its time.

    Both feeds are first reduced to one row per instant, so that an hour holds few rows however many
    readings it has. The latest weather is then carried forward within each hour, and from hour to
    hour over one row per hour.
    """
    seen = F.struct(
        F.col("row_seq").alias("weather_row_seq"), F.col("date_time").alias("weather_time"),
        "weather_condition", "temperature_c", "rain_mm", "wind_speed_kmh",
    )
    known = weather.groupBy("city", "date_time").agg(F.max_by(seen, "row_seq").alias("latest"))
    asked = traffic.select("city", "date_time", F.lit(None).cast(known.schema["latest"].dataType).alias("latest"))
    instants = known.unionByName(asked.distinct()).withColumn("hour", hour_start(F.col("date_time")))
    # At an instant with weather and traffic, the frame takes in both rows.
    so_far = Window.partitionBy("city", "hour").orderBy("date_time").rangeBetween(Window.unboundedPreceding, 0)
    within = instants.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).distinct()
    earlier = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("city", "hour").agg(F.max_by("latest", F.when(F.col("latest").isNotNull(), F.col("date_time"))).alias("closing"))
    hours = hours.select("city", "hour", F.last("closing", ignorenulls=True).over(earlier).alias("before"))
    found = within.join(hours, ["city", "hour"]).select("city", "date_time", F.coalesce("latest", "before").alias("latest"))
    age = F.expr("CAST(CAST(date_time - latest.weather_time AS INTERVAL SECOND) AS BIGINT)")
    return traffic.join(found, ["city", "date_time"]).select(
        "row_seq", "date_time", "area", "vehicle_count", "avg_speed_kmh", "accident_count", "congestion_level", "road_condition",
        "latest.weather_row_seq", "latest.weather_time", age.alias("weather_age_s"),
        F.coalesce("latest.weather_condition", F.lit(UNKNOWN)).alias("weather_condition"),
        "latest.temperature_c", "latest.rain_mm", "latest.wind_speed_kmh",
    )


def monthly_climate(weather: DataFrame) -> DataFrame:
    """One row per calendar month present, with its season."""
    month = month_start(F.col("date_time"))
    return weather.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_c").alias("avg_temperature"),
        F.min("temperature_c").alias("min_temperature"),
        F.max("temperature_c").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.sum("rain_mm").alias("total_rain"),
        F.count(F.when(F.col("weather_condition").isin(*RAINY), 1)).alias("rain_readings"),
    ).select(
        "month", derive_season(F.col("month")).alias("season"), "readings", "avg_temperature", "min_temperature",
        "max_temperature", "avg_humidity", "total_rain", "rain_readings",
    )


def prevailing_condition(weather: DataFrame) -> DataFrame:
    """``(city, hour, weather_condition)``: the most frequent condition of each hour, ties to the smallest."""
    per = weather.groupBy("city", hour_start(F.col("date_time")).alias("hour"), "weather_condition").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per.groupBy("city", "hour").agg(F.min(F.struct((-F.col("n")).alias("neg"), "weather_condition")).alias("b"))
    return best.select("city", "hour", F.col("b.weather_condition").alias("weather_condition"))


def accidents_by_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Accidents and speed per prevailing weather condition, each traffic reading counted once."""
    t = traffic.withColumn("hour", hour_start(F.col("date_time")))
    joined = t.join(prevailing_condition(weather), ["city", "hour"], "left")
    cond = F.coalesce(F.col("weather_condition"), F.lit(UNKNOWN))
    out = joined.groupBy(cond.alias("weather_condition")).agg(
        F.count(F.lit(1)).alias("traffic_readings"),
        F.sum("accident_count").cast("long").alias("total_accidents"),
        F.avg("avg_speed_kmh").alias("avg_speed"),
    )
    return out.select(
        "weather_condition", "traffic_readings", "total_accidents",
        (F.col("total_accidents") / F.col("traffic_readings")).alias("accidents_per_reading"), "avg_speed",
    )


def congestion_by_hour_of_day(traffic: DataFrame) -> DataFrame:
    """Share of High and Low congestion and mean speed per area and hour of day."""
    out = traffic.groupBy("area", F.hour("date_time").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("congestion_level") == "High", 1)).alias("high"),
        F.count(F.when(F.col("congestion_level") == "Low", 1)).alias("low"),
        F.avg("avg_speed_kmh").alias("avg_speed"),
    )
    return out.select(
        "area", "hour_of_day", "readings",
        (F.col("high") / F.col("readings")).alias("high_share"),
        (F.col("low") / F.col("readings")).alias("low_share"),
        "avg_speed",
    )


def speed_rain_correlation(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Per area, Pearson correlation of hourly mean speed with the hour's mean rainfall."""
    speed = traffic.groupBy("city", hour_start(F.col("date_time")).alias("hour"), "area").agg(
        F.avg("avg_speed_kmh").alias("speed")
    )
    rain = weather.groupBy("city", hour_start(F.col("date_time")).alias("hour")).agg(F.avg("rain_mm").alias("rain"))
    both = speed.join(rain, ["city", "hour"], "inner").where(F.col("speed").isNotNull() & F.col("rain").isNotNull())
    out = both.groupBy("area").agg(
        F.count(F.lit(1)).alias("hours"),
        F.corr("speed", "rain").alias("r"),
        F.var_pop("speed").alias("vs"),
        F.var_pop("rain").alias("vr"),
    )
    valid = (F.col("hours") >= 2) & (F.col("vs") > 0) & (F.col("vr") > 0)
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("r")))
    return out.select("area", F.col("hours").cast("long").alias("hours"), F.when(valid, r).alias("correlation"))


def weather_coverage_gaps(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Per day: traffic hours, those without any weather reading, and their traffic readings."""
    t_hours = traffic.groupBy(
        "city", hour_start(F.col("date_time")).alias("hour"), day_start(F.col("date_time")).alias("day")
    ).agg(F.count(F.lit(1)).alias("readings"))
    w_hours = weather.select("city", hour_start(F.col("date_time")).alias("hour")).distinct().withColumn(
        "covered", F.lit(True)
    )
    joined = t_hours.join(w_hours, ["city", "hour"], "left")
    uncovered = F.col("covered").isNull()
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("traffic_hours"),
        F.count(F.when(uncovered, 1)).alias("uncovered_hours"),
        F.coalesce(F.sum(F.when(uncovered, F.col("readings"))), F.lit(0)).cast("long").alias("uncovered_readings"),
    )


def season_area_summary(traffic: DataFrame) -> DataFrame:
    """Traffic figures per season (from each reading's month) and area."""
    out = traffic.groupBy(derive_season(F.col("date_time")).alias("season"), "area").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("avg_speed_kmh").alias("avg_speed"),
        F.sum("accident_count").cast("long").alias("total_accidents"),
        F.avg("visibility_m").alias("avg_visibility"),
    )
    return out.select(
        "season", "area", "readings", "avg_speed", "total_accidents",
        (F.col("total_accidents") / F.col("readings")).alias("accidents_per_reading"), "avg_visibility",
    )


def busiest_hours(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hours with most readings; ties to the earlier hour."""
    per = traffic.groupBy(hour_start(F.col("date_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vehicle_count").cast("long").alias("total_vehicles")
    )
    top = ranked(per, [F.col("readings").desc(), F.col("hour").asc()], k)
    return top.select("rank", "hour", "readings", "total_vehicles")


def worst_accident_days(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (day, area) pairs with most accidents; ties to the earlier day, then smaller area."""
    per = traffic.groupBy(day_start(F.col("date_time")).alias("day"), "area").agg(
        F.sum("accident_count").cast("long").alias("total_accidents"), F.count(F.lit(1)).alias("readings")
    )
    order = [F.col("total_accidents").desc_nulls_last(), F.col("day").asc(), F.col("area").asc_nulls_last()]
    return ranked(per, order, k).select("rank", "day", "area", "total_accidents", "readings")


def hourly_match_counts(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Per clean traffic reading: weather readings and distinct weather ids of its city and hour."""
    w = weather.groupBy("city", hour_start(F.col("date_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("weather_matches"), F.count_distinct("weather_id").alias("distinct_weather_ids")
    )
    t = traffic.select("row_seq", "city", hour_start(F.col("date_time")).alias("hour"))
    joined = t.join(w, ["city", "hour"], "left")
    return joined.select(
        "row_seq", "hour",
        F.coalesce(F.col("weather_matches"), F.lit(0)).cast("long").alias("weather_matches"),
        F.coalesce(F.col("distinct_weather_ids"), F.lit(0)).cast("long").alias("distinct_weather_ids"),
    )


def daily_distinct_ids(traffic: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Readings and distinct reading ids per day and area (estimated with HyperLogLog++ if asked)."""
    distinct = F.approx_count_distinct("traffic_id", rsd) if approximate else F.count_distinct("traffic_id")
    name = "approx_distinct_ids" if approximate else "distinct_ids"
    return traffic.groupBy(day_start(F.col("date_time")).alias("day"), "area").agg(
        F.count(F.lit(1)).alias("readings"), distinct.cast("long").alias(name)
    )


def unusual_traffic_hours(traffic: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Hours whose mean vehicle count is more than ``deviations`` standard deviations from what is usual.

    Usual is the mean over the hours of the same area, weekday and time of day, each counting once.
    Windows run over hours, not readings, so a group grows only with the weeks that the table spans.
    """
    hours = traffic.groupBy("area", hour_start(F.col("date_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("vehicle_count").alias("avg_vehicles")
    )
    peers = Window.partitionBy("area", F.weekday("hour"), F.hour("hour"))
    judged = hours.withColumns({
        "usual_vehicles": F.avg("avg_vehicles").over(peers), "spread": F.stddev_pop("avg_vehicles").over(peers),
    })
    far = F.abs(F.col("avg_vehicles") - F.col("usual_vehicles")) > deviations * F.col("spread")
    return judged.where((F.col("spread") > 0) & far).select(
        "area", "hour", "readings", "avg_vehicles", "usual_vehicles",
        ((F.col("avg_vehicles") - F.col("usual_vehicles")) / F.col("spread")).alias("deviation"),
    )


def hourly_weather_series(weather: DataFrame) -> DataFrame:
    """One row per city and hour from its first reading to its last, gaps filled from both neighbours.

    An hour without readings lies on the straight line between the hours around its gap, and takes the
    condition of the nearer one, the earlier if both are equally near. Each city's window runs over
    hours, not readings.
    """
    measures = ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh"]
    conditions = weather.groupBy("city", hour_start(F.col("date_time")).alias("hour"), "weather_condition").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(m).cast("double")).alias(m) for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures]
    )
    hours = conditions.groupBy("city", "hour").agg(
        F.sum("n").alias("readings"), *[(F.sum(m) / F.sum(f"n_{m}")).alias(m) for m in measures],
        F.min_by("weather_condition", F.struct(-F.col("n"), "weather_condition")).alias("weather_condition"),
    )
    following = F.lead(F.struct("hour", *measures, "weather_condition")).over(Window.partitionBy("city").orderBy("hour"))
    gap = F.coalesce((F.col("next.hour") - F.col("hour")).cast("interval hour").cast("int"), F.lit(1))
    steps = hours.withColumn("next", following).withColumn("gap", gap).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    own = F.col("step") == 0
    between = lambda m: F.when(own, F.col(m)).otherwise(F.col(m) + (F.col(f"next.{m}") - F.col(m)) * F.col("step") / F.col("gap"))
    near = F.col("step") * 2 <= F.col("gap")
    return steps.select(
        "city", F.timestamp_add("HOUR", F.col("step"), F.col("hour")).alias("hour"), F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        *[between(m).alias(m) for m in measures],
        F.when(near, F.col("weather_condition")).otherwise(F.col("next.weather_condition")).alias("weather_condition"),
    )
