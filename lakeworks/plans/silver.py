"""Silver tables: cleaned traffic and weather, and weather repeated per same-instant traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeworks.functions.timestamps import DEFAULT_FORMATS
from lakeworks.operators.cleaning import ROW_ORDER, clean
from lakeworks.operators.joins import match_counts, repeat_rows
from lakeworks.rules import TRAFFIC_RULES, WEATHER_RULES, CleaningRules

# How often a row of ``merged_counts`` occurs in the merged table.
COPIES = "copies"


def clean_traffic(
    raw: DataFrame, rules: CleaningRules = TRAFFIC_RULES, order: Sequence[str] = ROW_ORDER,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> DataFrame:
    """Raw traffic to silver: deduplicated, timed, one city, repaired labels, imputed measures."""
    return clean(raw, rules, order, formats)


def clean_weather(
    raw: DataFrame, rules: CleaningRules = WEATHER_RULES, order: Sequence[str] = ROW_ORDER,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> DataFrame:
    """Raw weather to silver: as traffic, plus the season recomputed from the parsed month."""
    return clean(raw, rules, order, formats)


def merged_counts(clean_weather_df: DataFrame, clean_traffic_df: DataFrame) -> DataFrame:
    """The rows of :func:`merged_data` before they are repeated, with how often in ``copies``.

    Over a fixed span of time the repeats grow with the square of the feeds, these rows only as the feeds do.
    """
    return match_counts(clean_weather_df, clean_traffic_df.select("date_time", "city"), ["date_time", "city"], COPIES)


def merged_data(clean_weather_df: DataFrame, clean_traffic_df: DataFrame) -> DataFrame:
    """Each clean weather row once per clean traffic row at the same second and city (at least once)."""
    return repeat_rows(merged_counts(clean_weather_df, clean_traffic_df), COPIES)
