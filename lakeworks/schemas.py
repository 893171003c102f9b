"""Declared schemas of the raw, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampNTZType()

RAW_TRAFFIC = _schema(
    ("row_seq", L),
    ("traffic_id", L),
    ("date_time", S),
    ("area", S),
    ("vehicle_count", L),
    ("avg_speed_kmh", D),
    ("accident_count", L),
    ("congestion_level", S),
    ("road_condition", S),
    ("visibility_m", L),
    ("city", S),
)

RAW_WEATHER = _schema(
    ("row_seq", L),
    ("weather_id", L),
    ("temperature_c", D),
    ("date_time", S),
    ("humidity", L),
    ("rain_mm", D),
    ("season", S),
    ("wind_speed_kmh", D),
    ("visibility_m", S),
    ("weather_condition", S),
    ("air_pressure_hpa", D),
    ("city", S),
)

CLEAN_TRAFFIC = _schema(
    ("row_seq", L),
    ("traffic_id", L),
    ("date_time", TS),
    ("area", S),
    ("vehicle_count", L),
    ("avg_speed_kmh", D),
    ("accident_count", L),
    ("congestion_level", S),
    ("road_condition", S),
    ("visibility_m", L),
    ("city", S),
)

CLEAN_WEATHER = _schema(
    ("row_seq", L),
    ("weather_id", L),
    ("temperature_c", D),
    ("date_time", TS),
    ("humidity", L),
    ("rain_mm", D),
    ("season", S),
    ("wind_speed_kmh", D),
    ("visibility_m", L),
    ("weather_condition", S),
    ("air_pressure_hpa", D),
    ("city", S),
)

WEATHER_SUMMARY = _schema(
    ("city", S),
    ("season", S),
    ("records_count", L),
    ("avg_temperature", D),
    ("avg_humidity", D),
    ("total_rainfall", D),
    ("most_common_condition", S),
)

TRAFFIC_SUMMARY = _schema(
    ("area", S),
    ("road_condition", S),
    ("records_count", L),
    ("total_vehicles", L),
    ("avg_speed", D),
    ("total_accidents", L),
    ("avg_visibility", D),
)

COMBINED_ANALYSIS = _schema(
    ("analysis_day", TS),
    ("area", S),
    ("weather_condition", S),
    ("traffic_measurements", L),
    ("weather_measurements", L),
    ("avg_temperature", D),
    ("avg_traffic_speed", D),
    ("total_accidents", L),
    ("avg_vehicle_count", D),
)

# Columns of the traffic and weather feeds without their arrival sequence number.
TRAFFIC_FIELDS = [f for f in RAW_TRAFFIC.fields if f.name != "row_seq"]
WEATHER_FIELDS = [f for f in RAW_WEATHER.fields if f.name != "row_seq"]
