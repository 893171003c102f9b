"""Cleaning rules as data: numeric ranges and fills, label allow-lists and repairs.

A :class:`CleaningRules` value fully describes how one raw feed becomes its silver table, so
the traffic and weather cleaners are one cleaner with two rule sets. The rule sets can be
fixed in code (:data:`TRAFFIC_RULES`, :data:`WEATHER_RULES`) or read from the ``range_rules``
and ``label_rules`` tables with :func:`rules_from_tables`; both give the same result.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

MODE = "mode"


@dataclass(frozen=True)
class RangeRule:
    """Clip ``column`` to [lo, hi]; fill NULL with the column median or a constant."""

    column: str
    lo: float | None
    hi: float | None
    value_type: str = "float"  # "int": fill value truncated, output long; "float": double
    fill: str = "median"  # "median" or "constant"
    fill_value: float | None = None


@dataclass(frozen=True)
class LabelRule:
    """Keep ``column`` values in ``allowed``; replace the rest with ``repair``.

    ``repair`` is :data:`MODE` (the column's most frequent value over the cleaned rows) or a
    fixed label. ``normalise`` strips and title-cases the value first; a NULL then becomes
    the text ``Nan`` and competes for the mode like any other value. Without ``normalise``
    the raw text is compared and NULL is not counted for the mode.
    """

    column: str
    allowed: tuple[str, ...]
    repair: str = MODE
    normalise: bool = False


@dataclass(frozen=True)
class CleaningRules:
    """Everything the cleaner needs to know about one feed."""

    name: str
    id_column: str
    ranges: tuple[RangeRule, ...]
    labels: tuple[LabelRule, ...]
    city: str = "London"
    recompute_season: bool = False
    normalised_labels: tuple[str, ...] = field(default_factory=tuple)

    def with_tables(self, ranges: tuple[RangeRule, ...], labels: tuple[LabelRule, ...]) -> "CleaningRules":
        return replace(self, ranges=ranges, labels=labels)


TRAFFIC_AREAS = ("Camden", "Chelsea", "Islington", "Southwark", "Kensington")
CONGESTION_LEVELS = ("Low", "Medium", "High")
ROAD_CONDITIONS = ("Dry", "Wet", "Snowy", "Damaged")
WEATHER_CONDITIONS = ("Clear", "Rain", "Fog", "Storm", "Snow")

TRAFFIC_RULES = CleaningRules(
    name="traffic",
    id_column="traffic_id",
    ranges=(
        RangeRule("vehicle_count", 0, 10000, "int"),
        RangeRule("avg_speed_kmh", 3, 120, "float"),
        RangeRule("accident_count", 0, 20, "int"),
        RangeRule("visibility_m", 50, 10000, "int"),
    ),
    labels=(
        LabelRule("area", TRAFFIC_AREAS, MODE, normalise=True),
        LabelRule("congestion_level", CONGESTION_LEVELS, MODE),
        LabelRule("road_condition", ROAD_CONDITIONS, MODE),
    ),
    normalised_labels=("area",),
)

WEATHER_RULES = CleaningRules(
    name="weather",
    id_column="weather_id",
    ranges=(
        RangeRule("temperature_c", 5, 35, "float"),
        RangeRule("humidity", 20, 100, "int"),
        RangeRule("rain_mm", 0, 100, "float"),
        RangeRule("wind_speed_kmh", 0, 80, "float"),
        RangeRule("visibility_m", 50, 50000, "int"),
        RangeRule("air_pressure_hpa", 950, 1050, "float", "constant", 1000.0),
    ),
    labels=(LabelRule("weather_condition", WEATHER_CONDITIONS, "Clear", normalise=True),),
    recompute_season=True,
    normalised_labels=("weather_condition",),
)


def rules_from_tables(base: CleaningRules, range_rules: DataFrame, label_rules: DataFrame) -> CleaningRules:
    """Replace ``base``'s ranges and labels with the rule-table rows of its rule set.

    The rule tables are small fixed lookup tables (one row per column or allowed label), so
    they are read to the driver; the data itself never is. Which label columns are stripped
    and title-cased stays a property of the feed (``base.normalised_labels``).
    """
    ranges = []
    for r in sorted(
        range_rules.where(range_rules.rule_set == base.name).collect(), key=lambda r: r["column_name"]
    ):
        ranges.append(
            RangeRule(
                r["column_name"], r["min_value"], r["max_value"], r["value_type"], r["fill"], r["fill_value"]
            )
        )
    allowed: dict[str, list[str]] = {}
    repairs: dict[str, str] = {}
    for r in label_rules.where(label_rules.rule_set == base.name).collect():
        allowed.setdefault(r["column_name"], []).append(r["allowed_label"])
        repairs[r["column_name"]] = r["repair"]
    labels = tuple(
        LabelRule(col, tuple(sorted(vals)), repairs[col], normalise=col in base.normalised_labels)
        for col, vals in sorted(allowed.items())
    )
    return base.with_tables(tuple(ranges), labels)
