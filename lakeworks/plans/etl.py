"""The end-to-end run: land raw tables in bronze, build silver from bronze, gold from silver.

Each stage reads what the previous stage stored, so the stored tables are the interface
between stages. Stages run in order and a failure stops the run at that stage. A run has an
id; restarting with the same id resumes it: tables the run already committed are kept and
everything else is stored again. Because readers only see committed versions (see
:mod:`lakeworks.sources.lake`), an interrupted run never exposes a half-stored table, and the
restarted run ends with exactly the tables of an uninterrupted one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks import schemas
from lakeworks.plans import gold, silver
from lakeworks.sources.lake import Lake
from lakeworks.sources.run_log import RunLog, now

log = logging.getLogger(__name__)

BRONZE_TABLES = ("raw_weather", "raw_traffic")
SILVER_TABLES = ("clean_traffic", "clean_weather", "merged_data")
GOLD_TABLES = ("weather_summary", "traffic_summary", "combined_analysis")
STAGE_TABLES = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}


class RunStopped(RuntimeError):
    """Raised when a run is stopped before it finishes."""


@dataclass
class RunReport:
    run_id: str
    completed: list[str] = field(default_factory=list)
    failed_stage: str | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.failed_stage is None


Interrupt = Callable[[str, str, DataFrame], DataFrame]


def store_once(
    lake: Lake, layer: str, table: str, build: Callable[[], DataFrame], run_id: str, interrupt: Interrupt | None = None,
    copies: str | None = None,
) -> DataFrame | None:
    """Store a table for this run unless the run already committed it; ``copies`` as in :meth:`Lake.write`.

    Returns the rows just stored, or None if they were stored before.
    """
    done = [v for v in lake.versions(layer, table) if f"-{run_id}-" in v]
    if done:
        log.info("%s/%s already stored by run %s", layer, table, run_id)
        return None
    df = build()
    if interrupt is not None:
        df = interrupt(layer, table, df)
    lake.store(layer, table, df, run_id, copies=copies)
    return df


def store_bronze(
    lake: Lake, raw_weather: DataFrame, raw_traffic: DataFrame, run_id: str, interrupt: Interrupt | None = None
) -> None:
    store_once(lake, "bronze", "raw_weather", lambda: raw_weather, run_id, interrupt)
    store_once(lake, "bronze", "raw_traffic", lambda: raw_traffic, run_id, interrupt)


def read_bronze(lake: Lake) -> tuple[DataFrame, DataFrame]:
    weather = lake.read("bronze", "raw_weather", schemas.RAW_WEATHER)
    traffic = lake.read("bronze", "raw_traffic", schemas.RAW_TRAFFIC)
    return weather, traffic


def store_silver(
    lake: Lake, run_id: str, weather: DataFrame, traffic: DataFrame, interrupt: Interrupt | None = None
) -> None:
    """Clean each feed once; the merged table is built from the rows of the other two.

    A feed cleaned just now is still there as prepared rows, which are read faster than its CSV text. Only one
    that the run stored before it was stopped is read back.
    """
    clean_traffic = store_once(lake, "silver", "clean_traffic", lambda: silver.clean_traffic(traffic), run_id, interrupt)
    clean_weather = store_once(lake, "silver", "clean_weather", lambda: silver.clean_weather(weather), run_id, interrupt)

    def merged() -> DataFrame:
        held = [own if own is not None else read for own, read in zip((clean_traffic, clean_weather), read_silver(lake), strict=True)]
        return silver.merged_counts(held[1], held[0])

    store_once(lake, "silver", "merged_data", merged, run_id, interrupt, silver.COPIES)


def read_silver(lake: Lake) -> tuple[DataFrame, DataFrame]:
    ct = lake.read("silver", "clean_traffic", schemas.CLEAN_TRAFFIC)
    cw = lake.read("silver", "clean_weather", schemas.CLEAN_WEATHER)
    return ct, cw


def store_gold(lake: Lake, run_id: str, interrupt: Interrupt | None = None) -> None:
    summarise(lake, run_id, *read_silver(lake), interrupt)


def summarise(lake: Lake, run_id: str, traffic: DataFrame, weather: DataFrame, interrupt: Interrupt | None = None) -> None:
    """Store the three gold tables over clean traffic and weather."""
    store_once(lake, "gold", "weather_summary", lambda: gold.weather_summary(weather), run_id, interrupt)
    store_once(lake, "gold", "traffic_summary", lambda: gold.traffic_summary(traffic), run_id, interrupt)
    store_once(lake, "gold", "combined_analysis", lambda: gold.combined_analysis(traffic, weather), run_id, interrupt)


def run_etl(
    lake: Lake, raw_weather: DataFrame, raw_traffic: DataFrame, run_id: str, interrupt: Interrupt | None = None, run_log: RunLog | None = None
) -> RunReport:
    """Run (or resume) the three stages in order; stop at the first failure and report it.

    With a ``run_log``, every stage adds an entry to it as soon as it ends, failed or not.

    ``interrupt`` may replace the frame about to be stored for a (layer, table), for
    instance with :func:`failing_after_first_partition` to test restarts.
    """
    run_started = now()

    def ended(stage: str, started_at: datetime, error: str | None) -> None:
        if run_log is not None:
            rows = 0 if error else sum(lake.manifest(stage, t, lake.versions(stage, t)[-1])["rows"] for t in STAGE_TABLES[stage])
            run_log.add(run_id, run_started, stage, started_at, rows, error)

    return run_stages(run_id, {
        "bronze": lambda: store_bronze(lake, raw_weather, raw_traffic, run_id, interrupt),
        "silver": lambda: store_silver(lake, run_id, *read_bronze(lake), interrupt),
        "gold": lambda: store_gold(lake, run_id, interrupt),
    }, ended)


def run_stages(
    run_id: str, steps: dict[str, Callable[[], None]], ended: Callable[[str, datetime, str | None], None] | None = None
) -> RunReport:
    """Run the named stages in order; stop at the first failure and report it.

    ``ended`` is told of each stage that ends: its name, when it began and its error, if any.
    """
    report = RunReport(run_id)
    for stage, step in steps.items():
        started_at = now()
        try:
            step()
        except Exception as exc:  # a failed stage ends the run; later stages must not run
            report.failed_stage, report.error = stage, f"{type(exc).__name__}: {exc}"
            log.error("stage %s failed: %s", stage, report.error)
        else:
            report.completed.append(stage)
        if ended is not None:
            ended(stage, started_at, report.error)
        if not report.ok:
            break
    return report


def layer_counts(lake: Lake, layer: str, tables: tuple[str, ...]) -> DataFrame:
    """``(table_name, row_count)`` of the given stored tables of one layer."""
    return lake.row_counts((layer, t) for t in tables).drop("layer")


def failing_after_first_partition(df: DataFrame) -> DataFrame:
    """``df`` whose tasks fail after the first partition, as a crash in mid-store would.

    Storing it leaves a version with some part files and no commit marker. Only a table in a single
    partition is dealt out first.
    """
    stop = F.when(F.spark_partition_id() > 0, F.raise_error(F.lit("run stopped while storing"))).otherwise(F.lit(True))
    parts = df if df.rdd.getNumPartitions() > 1 else df.repartition(4)
    return parts.where(stop.cast("boolean"))
