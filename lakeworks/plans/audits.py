"""Audits of the raw feeds and of cleaning: where rows go, how dirty each column is.

Every report is one or two aggregations over the raw or clean tables, with conditional
counts evaluated in a single pass; nothing is collected except the small rule tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.labels import SEASONS, classify_congestion, derive_season
from lakeworks.functions.numeric import parse_plain_number
from lakeworks.functions.text import strip_text, title_case
from lakeworks.functions.timestamps import matched_format, parse_timestamp
from lakeworks.operators.cleaning import ROW_ORDER, city_kept, id_present
from lakeworks.operators.dedup import keep_first, payload_columns
from lakeworks.operators.ordered import running_max_before
from lakeworks.rules import CleaningRules, RangeRule


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per ``row_seq``: copies of a row (same ``row_seq``) are identical."""
    return df.dropDuplicates(["row_seq"])


def cleaning_quarantine(raw: DataFrame, rules: CleaningRules, table_name: str) -> DataFrame:
    """Rows removed by the first four cleaning steps, each with the first reason that applies."""
    rows = distinct_rows(raw)
    kept = keep_first(raw, ROW_ORDER, ["row_seq", rules.id_column])
    dup = rows.join(kept.select("row_seq"), "row_seq", "left_anti").withColumn("reason", F.lit("duplicate"))
    parsed = parse_timestamp(F.col("date_time"))
    reason = (
        F.when(~id_present(kept, rules.id_column), "missing_id")
        .when(parsed.isNull(), "bad_date_time")
        .when(~city_kept(F.col("city"), rules.city), "other_city")
    )
    later = kept.withColumn("reason", reason).where(F.col("reason").isNotNull())
    out = dup.unionByName(later)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "row_seq",
        F.col(rules.id_column).alias("id"),
        "date_time",
        "city",
        "reason",
    )


STAGES = ("input", "deduplicated", "id_present", "time_parsed", "city_kept")


def cleaning_stage_counts(raw: DataFrame, rules: CleaningRules, table_name: str) -> DataFrame:
    """Rows left after each cleaning stage; the counts never rise."""
    total = raw.count()
    kept = keep_first(raw, ROW_ORDER, ["row_seq", rules.id_column])
    ok_id = id_present(kept, rules.id_column)
    ok_time = ok_id & parse_timestamp(F.col("date_time")).isNotNull()
    ok_city = ok_time & city_kept(F.col("city"), rules.city)
    later = kept.agg(
        F.count(F.lit(1)).alias("n2"),
        F.count(F.when(ok_id, 1)).alias("n3"),
        F.count(F.when(ok_time, 1)).alias("n4"),
        F.count(F.when(ok_city, 1)).alias("n5"),
    )
    both = later.withColumn("n1", F.lit(total))
    cells = F.array(
        *[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(f"n{i + 1}").alias("rows_after"))
          for i, s in enumerate(STAGES)]
    )
    return both.select(F.explode(cells).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        F.col("c.stage_no").cast("int").alias("stage_no"),
        "c.stage",
        F.col("c.rows_after").cast("long").alias("rows_after"),
    )


def _allowed_labels(rules: CleaningRules) -> dict[str, tuple[str, ...]]:
    allowed = {lab.column: lab.allowed for lab in rules.labels}
    allowed["city"] = (rules.city,)
    if rules.recompute_season:
        allowed["season"] = SEASONS
    return allowed


def fault_census(raw: DataFrame, rules: CleaningRules, table_name: str) -> DataFrame:
    """Per raw column: NULL, invalid, out-of-range and valid counts over every row."""
    ranges: dict[str, RangeRule] = {r.column: r for r in rules.ranges}
    allowed = _allowed_labels(rules)
    types = dict(raw.dtypes)
    columns = [c for c in raw.columns if c != "row_seq"]
    aggs = []
    for c in columns:
        col = F.col(c)
        number: Column | None = None
        if c == rules.id_column:
            invalid = col == -1
        elif c == "date_time":
            invalid = parse_timestamp(col).isNull()
        elif c in allowed:
            invalid = ~col.isin(*allowed[c])
        elif types[c] == "string":
            number = parse_plain_number(col)
            invalid = number.isNull()
        else:
            number = col.cast("double")
            invalid = F.isnan(number)
        if c in ranges and number is not None:
            r = ranges[c]
            out = (number < F.lit(r.lo)) | (number > F.lit(r.hi))
            out_of_range = col.isNotNull() & ~invalid & out
        else:
            out_of_range = F.lit(False)
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(col.isNotNull() & invalid, 1)).alias(f"{c}__invalid"),
            F.count(F.when(out_of_range, 1)).alias(f"{c}__range"),
        ]
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__invalid").alias("invalid_count"),
                F.col(f"{c}__range").alias("out_of_range_count"),
            )
            for c in columns
        ]
    )
    out = counts.select("rows", F.explode(cells).alias("c"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("c.null_count").cast("long").alias("null_count"),
        F.col("c.invalid_count").cast("long").alias("invalid_count"),
        F.col("c.out_of_range_count").cast("long").alias("out_of_range_count"),
        (F.col("rows") - F.col("c.null_count") - F.col("c.invalid_count") - F.col("c.out_of_range_count"))
        .cast("long")
        .alias("valid_count"),
    )


def timestamp_format_census(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows per event-time layout (``none`` when no layout reads the text) and their share."""
    fmt = F.coalesce(matched_format(F.col("date_time")), F.lit("none"))
    counts = raw.groupBy(fmt.alias("format")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per layout, so the window over all of them is a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "format",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / total).alias("share"),
    )


def duplicate_payload_groups(raw: DataFrame, id_column: str) -> DataFrame:
    """Groups of distinct readings that repeat one payload under other ids or sequence numbers."""
    rows = raw.distinct()
    payload = payload_columns(rows, ["row_seq", id_column])
    groups = rows.groupBy(*payload).agg(
        F.min("row_seq").alias("first_row_seq"),
        F.min_by(id_column, "row_seq").alias("kept_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(id_column).alias("distinct_ids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_row_seq",
        F.col("copies").cast("long").alias("copies"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        "kept_id",
    )


def id_reuse_report(raw: DataFrame, id_column: str, table_name: str) -> DataFrame:
    """Ids carried by readings with at least two different payloads."""
    rows = raw.where(F.col(id_column).isNotNull()).distinct()
    payload = payload_columns(rows, ["row_seq", id_column])
    per_id = rows.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*payload)).alias("payloads"),
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
    )
    return per_id.where(F.col("payloads") >= 2).select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("id"),
        F.col("rows").cast("long").alias("rows"),
        F.col("payloads").cast("long").alias("payloads"),
        "first_row_seq",
        "last_row_seq",
    )


LATE_AFTER_SECONDS = 3600


def late_rows(raw: DataFrame, allowance_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Readings whose event time is more than ``allowance_s`` behind the latest seen before them."""
    timed = (
        distinct_rows(raw)
        .select("row_seq", parse_timestamp(F.col("date_time")).alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )
    seen = running_max_before(timed, "row_seq", "event_time", "max_seen")
    lateness = F.timestamp_diff("SECOND", F.col("event_time"), F.col("max_seen"))
    return seen.withColumn("lateness_s", lateness.cast("long")).where(F.col("lateness_s") > allowance_s).select(
        "row_seq", "event_time", "max_seen", "lateness_s"
    )


def congestion_check(raw: DataFrame) -> DataFrame:
    """Each distinct reading's congestion level recomputed from counts and speed."""
    rows = distinct_rows(raw)
    derived = classify_congestion(F.col("vehicle_count"), F.col("avg_speed_kmh"))
    return rows.select(
        "row_seq", "vehicle_count", "avg_speed_kmh", "congestion_level",
        derived.alias("derived_level"),
        F.coalesce(F.col("congestion_level") == derived, F.lit(False)).alias("agrees"),
    )


def season_check(raw: DataFrame) -> DataFrame:
    """Each timed weather reading's season recomputed from its month."""
    timed = raw.withColumn("event_time", parse_timestamp(F.col("date_time"))).where(F.col("event_time").isNotNull())
    derived = derive_season(F.col("event_time"))
    return timed.select(
        "row_seq", "event_time", "season",
        derived.alias("derived_season"),
        F.coalesce(F.col("season") == derived, F.lit(False)).alias("agrees"),
    )


def silver_validation(clean: DataFrame, rules: CleaningRules, table_name: str) -> DataFrame:
    """Violations per (column, check) of a silver table; every check appears, even at zero."""
    ranges = {r.column: r for r in rules.ranges}
    allowed = _allowed_labels(rules)
    if "season" in clean.columns:
        allowed["season"] = SEASONS
    checks: list[tuple[str, str, Column]] = []
    for c in clean.columns:
        checks.append((c, "not_null", F.col(c).isNull()))
        if c in ranges:
            r = ranges[c]
            checks.append((c, "in_range", (F.col(c) < F.lit(r.lo)) | (F.col(c) > F.lit(r.hi))))
        if c in allowed:
            checks.append((c, "allowed", ~F.coalesce(F.col(c).isin(*allowed[c]), F.lit(False))))
    counts = clean.agg(*[F.count(F.when(cond, 1)).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"), F.col(f"v{i}").alias("violations"))
          for i, (c, k, _) in enumerate(checks)]
    )
    per_check = counts.select(F.explode(cells).alias("c")).select("c.*")
    repeated = (
        clean.groupBy("row_seq").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        .select(F.lit("row_seq").alias("column_name"), F.lit("unique").alias("check_name"), "violations")
    )
    return per_check.unionByName(repeated).select(
        F.lit(table_name).alias("table_name"), "column_name", "check_name",
        F.col("violations").cast("long").alias("violations"),
    )


def label_normalisation(raw: DataFrame, column: str) -> DataFrame:
    """Each distinct non-NULL raw text of ``column`` with its stripped, title-cased form."""
    values = raw.where(F.col(column).isNotNull()).select(F.col(column).alias("raw_value")).distinct()
    return values.select(
        F.lit(column).alias("column_name"), "raw_value", title_case(strip_text(F.col("raw_value"))).alias("cleaned")
    )

