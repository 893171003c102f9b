"""Ready-made jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the input tables (``<folder>/<table>.parquet``)
and returns the result as a DataFrame, lazily where the job only reads. Jobs that store tables
write into a fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks import session
from lakeworks.functions.timestamps import matched_format, parse_timestamp
from lakeworks.operators import components, profiling, sketches
from lakeworks.operators.cleaning import ROW_ORDER, clean_prefix, coerced, prepare
from lakeworks.operators.dedup import keep_first
from lakeworks.operators.stats import approx_medians, exact_medians, modes, selected_medians
from lakeworks.plans import analytics, audits, etl, gold, landed_lake, models, silver
from lakeworks.rules import TRAFFIC_RULES, WEATHER_RULES, CleaningRules, rules_from_tables
from lakeworks.sources import csv, landed, synthetic, text
from lakeworks.sources.lake import Lake, new_version
from lakeworks.streaming.daily import DailyAnalysisStore


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, name)


def clean_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Silver traffic from ``raw_traffic``."""
    return silver.clean_traffic(_raw(spark, folder, "raw_traffic"))


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Silver weather from ``raw_weather``."""
    return silver.clean_weather(_raw(spark, folder, "raw_weather"))


def merged_data(spark: SparkSession, folder: str) -> DataFrame:
    """Clean weather repeated once per same-instant clean traffic reading."""
    return silver.merged_data(clean_weather(spark, folder), clean_traffic(spark, folder))


def weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Climate per city and season."""
    return gold.weather_summary(clean_weather(spark, folder))


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per area and road condition."""
    return gold.traffic_summary(clean_traffic(spark, folder))


def combined_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic per area and weather condition, over same-hour traffic-weather pairs."""
    return gold.combined_analysis(clean_traffic(spark, folder), clean_weather(spark, folder))


# --- single operators on the raw feeds -------------------------------------------------------

def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic without repeated payloads, keeping the earliest arrival of each."""
    raw = _raw(spark, folder, "raw_traffic")
    return keep_first(raw, ROW_ORDER, ["row_seq", "traffic_id"])


def _both_raw(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    t = _raw(spark, folder, "raw_traffic").select(F.lit("raw_traffic").alias("table_name"), *columns)
    w = _raw(spark, folder, "raw_weather").select(F.lit("raw_weather").alias("table_name"), *columns)
    return t.unionByName(w)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw event-time text parsed, with the layout that read it."""
    rows = _both_raw(spark, folder, ["row_seq", "date_time"]).dropDuplicates(["table_name", "row_seq"])
    return rows.select(
        "table_name", "row_seq", "date_time",
        parse_timestamp(F.col("date_time")).alias("parsed"),
        matched_format(F.col("date_time")).alias("format"),
    )


def coerce_and_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather measures as numbers clamped to their ranges, NULL kept."""
    raw = _raw(spark, folder, "raw_weather")
    cols = [
        coerced(raw, r).cast("long" if r.value_type == "int" else "double").alias(r.column)
        for r in WEATHER_RULES.ranges
    ]
    return raw.select("row_seq", *cols)


def _survivors(spark: SparkSession, folder: str, table: str, rules: CleaningRules) -> DataFrame:
    return prepare(clean_prefix(_raw(spark, folder, table), rules), rules)


def _median_rows(spark: SparkSession, folder: str, approximate: bool) -> DataFrame:
    parts = []
    for table, rules in (("raw_traffic", TRAFFIC_RULES), ("raw_weather", WEATHER_RULES)):
        cols = [r.column for r in rules.ranges if r.fill == "median"]
        data = _survivors(spark, folder, table, rules)
        stats = approx_medians(data, cols) if approximate else exact_medians(data, cols)
        names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
        ints = [r.column for r in rules.ranges if r.value_type == "int"]
        full = names.join(stats, "column_name", "left").select(
            F.lit(table).alias("table_name"), "column_name", "pos",
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
            F.col("median").cast("double").alias("median"),
            F.when(F.col("column_name").isin(*ints), F.floor(F.abs("median")) * F.signum("median"))
            .otherwise(F.col("median")).cast("double").alias("fill_value"),
        )
        parts.append(full)
    return parts[0].unionByName(parts[1]).drop("pos")


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the clipped measures over the rows that reach imputation."""
    return _median_rows(spark, folder, approximate=False)


def approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians (rank error far below 1%) of the clipped measures."""
    return _median_rows(spark, folder, approximate=True).drop("fill_value")


def unclipped_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the raw measures as received, to see how far outliers move them."""
    measures = {
        "raw_traffic": ["vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m"],
        "raw_weather": ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh", "air_pressure_hpa"],
    }
    traffic, weather = (
        selected_medians(_raw(spark, folder, table), columns).select(F.lit(table).alias("table_name"), "column_name", "non_null", "median")
        for table, columns in measures.items()
    )
    return traffic.unionByName(weather)


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent values of the traffic label columns over the rows that reach repair."""
    data = _survivors(spark, folder, "raw_traffic", TRAFFIC_RULES)
    cols = [lab.column for lab in TRAFFIC_RULES.labels]
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    found = modes(data, cols)
    return names.join(found, "column_name", "left").select(
        "column_name", "mode", F.coalesce(F.col("occurrences"), F.lit(0)).cast("long").alias("occurrences")
    )


def title_case_text(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct raw area and weather-condition text is stripped and title-cased."""
    a = audits.label_normalisation(_raw(spark, folder, "raw_traffic"), "area")
    w = audits.label_normalisation(_raw(spark, folder, "raw_weather"), "weather_condition")
    return a.unionByName(w)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every raw traffic label value, NULL as its own bucket."""
    raw = _raw(spark, folder, "raw_traffic")
    return profiling.value_counts(raw, ["area", "congestion_level", "road_condition", "city"])


PROFILED = ("raw_traffic", "raw_weather", "bronze_csv_lines", "range_rules", "label_rules")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and per-column type, position and NULL count of every project table."""
    parts = [profiling.table_profile(t, _raw(spark, folder, t)) for t in PROFILED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw traffic rows in arrival order."""
    return profiling.head_rows(_raw(spark, folder, "raw_traffic"), "row_seq", 5)


def top_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw ids and event-time texts of each feed."""
    parts = []
    for table, cols in (("raw_traffic", ["traffic_id", "date_time"]), ("raw_weather", ["weather_id", "date_time"])):
        raw = _raw(spark, folder, table)
        for c in cols:
            top = profiling.top_values(raw, c, 10)
            parts.append(top.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rank", "value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five lowest and highest distinct raw humidity values with their counts."""
    return profiling.extreme_values(_raw(spark, folder, "raw_weather"), "humidity", 5)


def tail_values(spark: SparkSession, folder: str) -> DataFrame:
    """The last five entries of the ascending raw vehicle-count frequency table."""
    return profiling.tail_values(_raw(spark, folder, "raw_traffic"), "vehicle_count", 5)


# --- audits ----------------------------------------------------------------------------------

def _rules(spark: SparkSession, folder: str, base: CleaningRules) -> CleaningRules:
    return rules_from_tables(base, _raw(spark, folder, "range_rules"), _raw(spark, folder, "label_rules"))


def _per_feed(fn) -> DataFrame:
    t = fn("raw_traffic", TRAFFIC_RULES)
    w = fn("raw_weather", WEATHER_RULES)
    return t.unionByName(w)


def cleaning_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows removed before the column rules, with the first reason for each, stored as a table."""
    return session.stored(_per_feed(lambda t, r: audits.cleaning_quarantine(_raw(spark, folder, t), r, t)), "quarantine")


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage for both feeds."""
    return _per_feed(lambda t, r: audits.cleaning_stage_counts(_raw(spark, folder, t), r, t))


def fault_census(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, invalid, out-of-range and valid counts of every raw column."""
    return _per_feed(lambda t, r: audits.fault_census(_raw(spark, folder, t), _rules(spark, folder, r), t))


def timestamp_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event-time texts counted by layout."""
    return _per_feed(lambda t, r: audits.timestamp_format_census(_raw(spark, folder, t), t))


def duplicate_payload_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of raw traffic readings repeating one payload."""
    return audits.duplicate_payload_groups(_raw(spark, folder, "raw_traffic"), "traffic_id")


def id_reuse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reading ids reused for different payloads, in both feeds."""
    return _per_feed(lambda t, r: audits.id_reuse_report(_raw(spark, folder, t), r.id_column, t))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic readings more than an hour behind the latest event time seen before them."""
    return audits.late_rows(_raw(spark, folder, "raw_traffic"))


def classify_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic congestion levels recomputed and compared."""
    return audits.congestion_check(_raw(spark, folder, "raw_traffic"))


def derive_season(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather seasons recomputed from the event month and compared."""
    return audits.season_check(_raw(spark, folder, "raw_weather"))


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the silver tables' promises, per column and check."""
    t = audits.silver_validation(clean_traffic(spark, folder), _rules(spark, folder, TRAFFIC_RULES), "clean_traffic")
    w = audits.silver_validation(clean_weather(spark, folder), _rules(spark, folder, WEATHER_RULES), "clean_weather")
    return t.unionByName(w)


def rule_driven_clean_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Clean traffic with ranges, fills and allow-lists read from the rule tables."""
    return silver.clean_traffic(_raw(spark, folder, "raw_traffic"), _rules(spark, folder, TRAFFIC_RULES))


def rule_driven_clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Clean weather with ranges, fills and allow-list read from the rule tables."""
    return silver.clean_weather(_raw(spark, folder, "raw_weather"), _rules(spark, folder, WEATHER_RULES))


# --- analyses over silver --------------------------------------------------------------------

def hourly_traffic_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic totals per area."""
    return analytics.hourly_traffic_by_area(clean_traffic(spark, folder))


def daily_weather_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather figures per condition."""
    return analytics.daily_weather_by_condition(clean_weather(spark, folder))


def hourly_weather_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather figures per city and condition."""
    return analytics.hourly_weather_by_condition(clean_weather(spark, folder))


def traffic_with_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean traffic reading with the latest weather known at its time."""
    return analytics.traffic_with_latest_weather(clean_traffic(spark, folder), clean_weather(spark, folder))


def monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate figures."""
    return analytics.monthly_climate(clean_weather(spark, folder))


def accidents_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and speed per prevailing weather condition of the reading's hour."""
    return analytics.accidents_by_weather(clean_traffic(spark, folder), clean_weather(spark, folder))


def congestion_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion shares and mean speed per area and hour of day."""
    return analytics.congestion_by_hour_of_day(clean_traffic(spark, folder))


def speed_rain_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, correlation of hourly speed and rainfall."""
    return analytics.speed_rain_correlation(clean_traffic(spark, folder), clean_weather(spark, folder))


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, traffic hours and readings without weather."""
    return analytics.weather_coverage_gaps(clean_traffic(spark, folder), clean_weather(spark, folder))


def season_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic figures per season and area."""
    return analytics.season_area_summary(clean_traffic(spark, folder))


def busiest_hours_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest hours."""
    return analytics.busiest_hours(clean_traffic(spark, folder), 10)


def worst_accident_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten area-days with most accidents."""
    return analytics.worst_accident_days(clean_traffic(spark, folder), 10)


def hourly_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings of each clean traffic reading's hour."""
    return analytics.hourly_match_counts(clean_traffic(spark, folder), clean_weather(spark, folder))


def unusual_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose traffic is far from what is usual for their area, weekday and time of day."""
    return analytics.unusual_traffic_hours(clean_traffic(spark, folder))


def hourly_weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather without gaps; missing hours lie between their neighbours."""
    return analytics.hourly_weather_series(clean_weather(spark, folder))


def daily_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and distinct ids per day and area."""
    return analytics.daily_distinct_ids(clean_traffic(spark, folder))


def approx_distinct_daily_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and estimated distinct ids per day and area."""
    return analytics.daily_distinct_ids(clean_traffic(spark, folder), approximate=True)


def approx_combined_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The daily analysis with estimated distinct reading counts."""
    return gold.combined_analysis(clean_traffic(spark, folder), clean_weather(spark, folder), approximate=True)


# --- storage: CSV tables, layers and the end-to-end run ---------------------------------------

def _lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(spark, session.fresh_dir(spark, purpose))


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Store both raw tables unchanged in bronze; report the rows read back."""
    lake = _lake(spark, "bronze-landing")
    run_id = new_version()
    etl.store_bronze(lake, _raw(spark, folder, "raw_weather"), _raw(spark, folder, "raw_traffic"), run_id)
    return etl.layer_counts(lake, "bronze", etl.BRONZE_TABLES)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic stored as headered CSV in a fresh folder and read back with its types."""
    return csv.csv_roundtrip(_raw(spark, folder, "raw_traffic"), session.fresh_dir(spark, "csv-roundtrip"))


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV objects stored as text unchanged and read back line by line."""
    root = session.fresh_dir(spark, "text-sink")
    text.store_text_objects(_raw(spark, folder, "bronze_csv_lines"), root)
    return text.read_text_objects(spark, root)


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three silver tables built from the raw tables; report their row counts."""
    lake = _lake(spark, "silver-layer")
    etl.store_silver(lake, new_version(), _raw(spark, folder, "raw_weather"), _raw(spark, folder, "raw_traffic"))
    return etl.layer_counts(lake, "silver", etl.SILVER_TABLES)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver, then the three gold summaries built from stored silver; report gold counts."""
    lake = _lake(spark, "gold-layer")
    run_id = new_version()
    etl.store_silver(lake, run_id, _raw(spark, folder, "raw_weather"), _raw(spark, folder, "raw_traffic"))
    etl.store_gold(lake, run_id)
    return etl.layer_counts(lake, "gold", etl.GOLD_TABLES)


def _run(spark: SparkSession, folder: str, lake: Lake, run_id: str, interrupt: etl.Interrupt | None = None) -> etl.RunReport:
    return etl.run_etl(lake, _raw(spark, folder, "raw_weather"), _raw(spark, folder, "raw_traffic"), run_id, interrupt)


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and gold in order; every stored table with its row count."""
    lake = _lake(spark, "etl-run")
    report = _run(spark, folder, lake, new_version())
    if not report.ok:
        raise etl.RunStopped(f"stage {report.failed_stage} failed: {report.error}")
    return lake.inventory()


def _stop_in_silver_weather(layer: str, table: str, df: DataFrame) -> DataFrame:
    return etl.failing_after_first_partition(df) if (layer, table) == ("silver", "clean_weather") else df


def etl_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped while storing silver weather, then restarted; ends as an uninterrupted run."""
    lake = _lake(spark, "etl-restart")
    run_id = new_version()
    first = _run(spark, folder, lake, run_id, _stop_in_silver_weather)
    if first.ok:
        raise etl.RunStopped("the run was expected to stop while storing silver/clean_weather")
    second = _run(spark, folder, lake, run_id)
    if not second.ok:
        raise etl.RunStopped(f"stage {second.failed_stage} failed: {second.error}")
    return lake.inventory()


def layer_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What each layer holds after an end-to-end run."""
    return etl_run(spark, folder)


# --- landed CSV objects ----------------------------------------------------------------------

def _landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root = session.fresh_dir(spark, "landed")
    return landed.store(_raw(spark, folder, "bronze_csv_lines"), table, root)


def bronze_csv_ingest_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Landed traffic CSV lines stored as typed bronze rows, bad lines in quarantine; the bronze rows."""
    return landed.good_rows(_landed(spark, folder, "raw_traffic"), "raw_traffic")


def bronze_csv_ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weather CSV lines stored as typed bronze rows, bad lines in quarantine; the bronze rows."""
    return landed.good_rows(_landed(spark, folder, "raw_weather"), "raw_weather")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed CSV line that cannot become a typed row, with the reason."""
    return _per_feed(lambda table, _: landed.bad_lines(_landed(spark, folder, table)))


def _clean_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return session.stored(landed_lake.clean_landed(_landed(spark, folder, table), table), f"silver-{table}")


def clean_landed_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Silver traffic built from landed CSV objects, first arrivals kept, and stored."""
    return _clean_landed(spark, folder, "raw_traffic")


def clean_landed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Silver weather built from landed CSV objects, first arrivals kept, and stored."""
    return _clean_landed(spark, folder, "raw_weather")


def landed_combined_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The daily traffic-weather analysis from landed CSV objects, stored."""
    daily = gold.combined_analysis(clean_landed_traffic(spark, folder), clean_landed_weather(spark, folder))
    return session.stored(daily, "gold-combined")


def recover_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines whose only fault is a hand-keyed number, repaired and moved to bronze; the repairs."""
    lines = _raw(spark, folder, "bronze_csv_lines")
    lake = landed_lake.LandedLake(spark, session.fresh_dir(spark, "landed-lake"))
    lake.ingest(lines)
    lake.recover(lines)
    return lake.repairs()


# --- estimates, models and clusters over the raw traffic feed --------------------------------

def approx_top_traffic_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic ids holding at least 1% of the rows, with bounded-error counts.

    Merged Misra-Gries summaries with 2001 counters: every id at 1% or more is reported,
    none below 0.95%, and each estimate is at most 0.05% of the rows below the true count.
    """
    session.shared_dir(spark)
    raw = _raw(spark, folder, "raw_traffic")
    return sketches.heavy_hitters(raw, "traffic_id", share=0.01, error=0.0005).select("traffic_id", "est_occurrences")


SAMPLE_SEED = 20240601


def sampled_fault_rates(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Missing-value rate of each raw traffic column from a seeded, content-decided 1% sample."""
    raw = _raw(spark, folder, "raw_traffic")
    columns = [c for c in raw.columns if c != "row_seq"]
    return sketches.sampled_null_rates(raw, columns, 0.01, seed)


def accident_count_model(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson regression coefficients of accident counts over the clean traffic table."""
    return models.accident_count_model(clean_traffic(spark, folder))


def congestion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A decision tree learns congestion levels; held-out readings (row_seq % 7 = 3) are labelled.

    Labelled rows are the distinct readings whose stated level is Low, Medium or High.
    """
    raw = _raw(spark, folder, "raw_traffic")
    labelled = (
        raw.where(F.col("congestion_level").isin(*models.LEVELS))
        .select("row_seq", "vehicle_count", "avg_speed_kmh", "congestion_level")
        .dropDuplicates(["row_seq"])
    )
    held_out = F.pmod(F.col("row_seq"), F.lit(7)) == 3
    return models.congestion_classifier(labelled.where(~held_out), labelled.where(held_out))


def reading_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw traffic readings grouped by chains of shared ids or identical payloads."""
    session.shared_dir(spark)
    raw = _raw(spark, folder, "raw_traffic")
    payload = [c for c in raw.columns if c not in ("row_seq", "traffic_id")]
    found = components.clusters(raw, "row_seq", "traffic_id", payload)
    return found.select(F.col("node").alias("row_seq"), "cluster_id", "cluster_size")


# --- seeded generators of dirty feeds ---------------------------------------------------------

GENERATOR_SEED = 42


def generate_weather(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """A dirty weather table, one generated reading per distinct ``row_seq`` of raw weather."""
    ids = _raw(spark, folder, "raw_weather").select("row_seq").distinct()
    return synthetic.generate_weather(ids, seed)


def generate_traffic(spark: SparkSession, folder: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """A dirty traffic table, one generated reading per distinct ``row_seq`` of raw traffic."""
    ids = _raw(spark, folder, "raw_traffic").select("row_seq").distinct()
    return synthetic.generate_traffic(ids, seed)


# --- incremental daily analysis ---------------------------------------------------------------

def combined_analysis_incremental(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The daily analysis built by merging ``batches`` row_seq ranges of clean readings in order.

    Each batch rewrites only the days it touches; the returned final table equals
    :func:`combined_analysis` over all rows whatever the batch boundaries.
    """
    traffic, weather = clean_traffic(spark, folder), clean_weather(spark, folder)
    store = DailyAnalysisStore(spark, session.fresh_dir(spark, "daily-analysis"))
    t_lo, t_hi = traffic.agg(F.min("row_seq"), F.max("row_seq")).first()
    w_lo, w_hi = weather.agg(F.min("row_seq"), F.max("row_seq")).first()
    lo = min(v for v in (t_lo, w_lo, 0) if v is not None)
    hi = max(v for v in (t_hi, w_hi, 0) if v is not None)
    edges = [lo + (hi - lo + 1) * i // batches for i in range(batches)] + [hi + 1]
    for i in range(batches):
        in_range = (F.col("row_seq") >= edges[i]) & (F.col("row_seq") < edges[i + 1])
        store.apply(traffic.where(in_range), weather.where(in_range), i)
    return store.result()
