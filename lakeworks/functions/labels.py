"""Derived labels: season of a month and congestion level of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names in calendar order, with the months each one covers.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")
SEASON_MONTHS = {"Spring": (3, 4, 5), "Summer": (6, 7, 8), "Autumn": (9, 10, 11), "Winter": (12, 1, 2)}

# Congestion thresholds: Low below this many vehicles and above this speed.
LOW_MAX_VEHICLES = 1000
LOW_MIN_SPEED = 60
# High above this many vehicles or below this speed.
HIGH_MIN_VEHICLES = 4500
HIGH_MAX_SPEED = 15


def derive_season(ts: Column) -> Column:
    """Months 3-5 Spring, 6-8 Summer, 9-11 Autumn, otherwise Winter; NULL for a NULL time."""
    month = F.month(ts)
    return (
        F.when(month.isNull(), F.lit(None).cast("string"))
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Autumn")
        .otherwise("Winter")
    )


def classify_congestion(vehicles: Column, speed: Column) -> Column:
    """Ordered threshold rules; a comparison with a missing value counts as false."""
    low = (vehicles < LOW_MAX_VEHICLES) & (speed > LOW_MIN_SPEED)
    high = (vehicles > HIGH_MIN_VEHICLES) | (speed < HIGH_MAX_SPEED)
    return F.when(F.coalesce(low, F.lit(False)), "Low").when(F.coalesce(high, F.lit(False)), "High").otherwise("Medium")
