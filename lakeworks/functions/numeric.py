"""Numeric coercion, clipping and exact rounding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

# A plain decimal number: optional sign, digits, optional fraction. No exponent, no units.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# An exact sum: whole thousandths, and what lies beyond them in units of 10^-20.
SUM_FIELDS = ("thousandths", "beyond")
EXACT_SUM = StructType().add("thousandths", DecimalType(38, 0)).add("beyond", DecimalType(38, 0))
BEYOND = 10**17
# Up to this size, thousandths are summed as plain integers, which hold the sum of 9 * 10^10 such values.
PLAIN_SIZE = 10.0**5


def parse_plain_number(text: Column, allow_space: bool = True) -> Column:
    """Text that is a plain decimal number as a double, else NULL.

    ``allow_space`` accepts white space around the number. Spark's own cast would also take
    forms such as ``5d`` or ``Infinity``; the pattern guard keeps only plain numbers.
    """
    number = lambda body: F.when(body.rlike(PLAIN_NUMBER), body.try_cast("double"))
    # Most texts have no white space, so it is only removed where the text as it stands is no number.
    return F.coalesce(number(text), number(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))) if allow_space else number(text)


def to_number(col: Column, source_type: str) -> Column:
    """A measure as a double: NaN and non-numbers become NULL."""
    if source_type == "string":
        return parse_plain_number(col)
    as_double = col.cast("double")
    return F.when(~F.isnan(as_double), as_double)


def clip(col: Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone would not keep it)."""
    out = col
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(col.isNotNull(), out)


def exact_sum(col: Column) -> Column:
    """The exact sum of a measure, for :func:`rounded_ratio`, :func:`merged_sum` and :func:`times`.

    A double is read by its shortest decimal text, so 1.015 stays 1.015, with up to 20 decimals.
    Thousandths and what lies beyond them are summed apart, as whole numbers: neither a long
    fraction nor very many rows can make the sum inexact or too large. Most measures are a small
    number of thousandths and are summed as plain integers; only the others need decimals.
    """
    double = col.cast("double")
    rounded = F.when(F.abs(double) <= PLAIN_SIZE, F.rint(double * 1000).cast("long"))
    plain = F.when(rounded / F.lit(1000.0) == double, rounded)
    value = F.when(plain.isNull(), col.cast("decimal(36,20)"))
    whole = F.floor(value, F.lit(3))
    beyond = (value - whole).cast("decimal(20,20)")
    for _ in range(2):  # in two steps of ten places, as one would need more digits than a decimal has
        beyond = (beyond * F.lit(10**10)).cast("decimal(30,10)")
    plain_sum = F.sum(plain).cast("decimal(38,0)")
    parts = (whole * F.lit(1000)).cast("decimal(38,0)"), beyond.cast("decimal(38,0)")
    sums = F.coalesce(plain_sum + F.sum(parts[0]), plain_sum, F.sum(parts[0])), F.coalesce(F.sum(parts[1]), plain_sum * 0)
    return F.struct(*[total.cast("decimal(38,0)").alias(name) for total, name in zip(sums, SUM_FIELDS, strict=True)])


def _parts(total: Column, change: Callable[[Column], Column]) -> Column:
    return F.struct(*[change(total[name]).cast("decimal(38,0)").alias(name) for name in SUM_FIELDS])


def merged_sum(total: Column) -> Column:
    """Aggregates exact sums into one."""
    return _parts(total, F.sum)


def times(total: Column, count: Column) -> Column:
    """An exact sum as if every value in it had occurred ``count`` times."""
    return _parts(total, lambda part: part * count)


def rounded_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """An exact sum over ``count``, rounded half away from zero to at most three decimals.

    The rounding is done in integers, so no intermediate rounding can push a value across the
    half-way mark. NULL when ``count`` is 0 or NULL or the sum is over no values.
    """
    thousandths, beyond = (total[name] for name in SUM_FIELDS)
    thousandths, beyond = thousandths + F.call_function("div", beyond, F.lit(BEYOND)), beyond % F.lit(BEYOND)
    below = (thousandths < 0) & (beyond > 0)  # the part beyond always adds; count it from zero instead
    size = F.when(below, -thousandths - 1).otherwise(F.abs(thousandths))
    rest = F.when(below, F.lit(BEYOND) - beyond).otherwise(beyond)
    half = F.when(rest * 2 >= F.lit(BEYOND), 1).otherwise(0)
    denom = (count * F.lit(10 ** (3 - digits))).cast("decimal(38,0)")
    whole = F.call_function("div", (size * 2 + half + denom).cast("decimal(38,0)"), (denom * 2).cast("decimal(38,0)"))
    signed = F.when(thousandths < 0, -whole).otherwise(whole)
    return F.when((count > 0) & thousandths.isNotNull(), signed.cast("double") / F.lit(10.0**digits))
