"""The rule-driven cleaner that turns a raw feed into its silver table.

Cleaning runs in a fixed order, because the order changes the result:

1. keep the first arrival of every group of rows equal outside the id and arrival columns;
2. drop rows whose id is NULL or -1;
3. parse ``date_time`` and drop rows no accepted layout reads;
4. read a NULL city as the feed's city, strip it and keep only that city.

Medians and modes are taken over the rows that survive these four steps, then every numeric
column is clipped and imputed and every label column is repaired. The surviving rows, clipped and
normalised, are stored once in the shared folder: the statistics and the output both read them from
there, so a feed is deduplicated and parsed once, however often its silver table is read. The
statistics are a few numbers and labels; they are written into the output plan as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.labels import derive_season
from lakeworks.functions.numeric import clip, to_number
from lakeworks.functions.text import strip_text, title_case
from lakeworks.functions.timestamps import DEFAULT_FORMATS, parse_timestamp
from lakeworks.operators.dedup import keep_first
from lakeworks.operators.stats import medians_of, modes_of, value_frequencies
from lakeworks.rules import MODE, CleaningRules, LabelRule, RangeRule
from lakeworks.session import stored

ROW_ORDER = ("row_seq",)
NULL_LABEL = "Nan"
FREQUENCIES = "statistic string, column_name string, value string, occurrences long"


def id_present(df: DataFrame, id_column: str) -> Column:
    return F.col(id_column).isNotNull() & (F.col(id_column) != -1)


def city_kept(city: Column, expected: str) -> Column:
    return known_first(F.coalesce(city, F.lit(expected)), [expected], strip_text) == F.lit(expected)


def known_first(text: Column, known: Sequence[str], change: Callable[[Column], Column]) -> Column:
    """``change(text)``, worked out once for the ``known`` texts, which most rows hold, and per row for others."""
    cases = F
    for k in known:
        cases = cases.when(text == k, change(F.lit(k)))
    return cases.otherwise(change(text)) if known else change(text)


def clean_prefix(
    raw: DataFrame,
    rules: CleaningRules,
    order: Sequence[str] = ROW_ORDER,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> DataFrame:
    """Steps 1-4: deduplicate, drop missing ids, parse times, keep one city.

    ``date_time`` becomes a timestamp and ``city`` the feed's city; other columns are raw.
    """
    return surviving(keep_first(raw, order, list(order) + [rules.id_column]), rules, formats)


def surviving(first: DataFrame, rules: CleaningRules, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Steps 2-4, for rows without repeats."""
    kept = first.where(id_present(first, rules.id_column))
    timed = kept.withColumn("date_time", parse_timestamp(F.col("date_time"), formats)).where(
        F.col("date_time").isNotNull()
    )
    return timed.where(city_kept(F.col("city"), rules.city)).withColumn("city", F.lit(rules.city))


def normalise_label(col: Column, known: Sequence[str] = ()) -> Column:
    """Strip and title-case a label; NULL becomes the text ``Nan``. ``known`` labels are the usual ones."""
    return F.coalesce(known_first(col, known, lambda text: title_case(strip_text(text))), F.lit(NULL_LABEL))


def coerced(df: DataFrame, rule: RangeRule) -> Column:
    """A numeric rule's column as a clipped double (NULL stays NULL)."""
    source = dict(df.dtypes)[rule.column]
    number = to_number(F.col(rule.column), source)
    if rule.value_type == "int" and source == "string":
        number = F.floor(F.abs(number)) * F.signum(number)
    return clip(number, rule.lo, rule.hi)


def prepare(survivors: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clip numeric columns and normalise label columns, before any imputation."""
    cols = {}
    for r in rules.ranges:
        if r.column in survivors.columns:
            cols[r.column] = coerced(survivors, r)
    for lab in rules.labels:
        if lab.column in survivors.columns and lab.normalise:
            cols[lab.column] = normalise_label(F.col(lab.column), lab.allowed)
    if rules.recompute_season and "season" in survivors.columns:
        cols["season"] = derive_season(F.col("date_time"))
    return survivors.withColumns(cols)


def frequencies(prepared: DataFrame, rules: CleaningRules) -> DataFrame:
    """``(statistic, column_name, value, occurrences)``: the value counts behind every median and mode the rules need.

    Counts of several tables, put together, give the statistics of all their rows.
    """
    wanted = {
        "med": [r.column for r in rules.ranges if r.fill == "median" and r.column in prepared.columns],
        "mode": [lab.column for lab in rules.labels if lab.repair == MODE and lab.column in prepared.columns],
    }
    parts = [
        value_frequencies(prepared, columns, kind).select(F.lit(name).alias("statistic"), "column_name", F.col("value").cast("string").alias("value"), "occurrences")
        for (name, columns), kind in zip(wanted.items(), ("double", "string"), strict=True) if columns
    ]
    return reduce(DataFrame.unionByName, parts) if parts else prepared.sparkSession.createDataFrame([], FREQUENCIES)


def statistics_of(counts: DataFrame) -> dict[str, object]:
    """Every median (``med_<col>``) and mode (``mode_<col>``) that :func:`frequencies` hold, read in one job."""
    numbers = counts.where("statistic = 'med'").withColumn("value", F.col("value").cast("double"))
    merged = counts.where("statistic = 'mode'").groupBy("column_name", "value").agg(F.sum("occurrences").alias("occurrences"))
    found = medians_of(numbers).select(F.concat(F.lit("med_"), "column_name").alias("k"), F.col("median").cast("string").alias("v")).unionByName(
        modes_of(merged).select(F.concat(F.lit("mode_"), "column_name").alias("k"), F.col("mode").alias("v"))
    )
    return {r.k: float(r.v) if r.k.startswith("med_") else r.v for r in found.collect()}


def statistics(prepared: DataFrame, rules: CleaningRules) -> dict[str, object]:
    """The statistics of one table."""
    return statistics_of(frequencies(prepared, rules))


def _stat(stats: dict[str, object], key: str, dtype: str) -> Column:
    return F.lit(stats.get(key)).cast(dtype)


def filled_numeric(rule: RangeRule, stats: dict[str, object]) -> Column:
    col = F.col(rule.column)
    if rule.fill == "median":
        fill = _stat(stats, f"med_{rule.column}", "double")
        if rule.value_type == "int":
            fill = F.floor(F.abs(fill)) * F.signum(fill)
    else:
        fill = F.lit(rule.fill_value)
    out = F.coalesce(col, fill)
    return out.cast("long") if rule.value_type == "int" else out.cast("double")


def repaired_label(rule: LabelRule, stats: dict[str, object]) -> Column:
    col = F.col(rule.column)
    repair = _stat(stats, f"mode_{rule.column}", "string") if rule.repair == MODE else F.lit(rule.repair)
    return F.when(col.isin(*rule.allowed), col).otherwise(repair)


def apply_rules(prepared: DataFrame, rules: CleaningRules, stats: dict[str, object]) -> DataFrame:
    """Impute numeric columns and repair labels; output columns keep their input order."""
    data = prepared
    exprs = {}
    for r in rules.ranges:
        if r.column in prepared.columns:
            exprs[r.column] = filled_numeric(r, stats)
        elif r.fill == "constant":
            exprs[r.column] = F.lit(r.fill_value).cast("long" if r.value_type == "int" else "double")
    for lab in rules.labels:
        if lab.column in prepared.columns:
            exprs[lab.column] = repaired_label(lab, stats)
    columns = list(prepared.columns) + [c for c in exprs if c not in prepared.columns]
    return data.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in columns])


def clean(
    raw: DataFrame,
    rules: CleaningRules,
    order: Sequence[str] = ROW_ORDER,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> DataFrame:
    """Raw feed to silver under ``rules``. A missing constant-filled column is added."""
    prepared = stored(prepare(clean_prefix(raw, rules, order, formats), rules), f"prepared-{rules.name}")
    return apply_rules(prepared, rules, statistics(prepared, rules))
