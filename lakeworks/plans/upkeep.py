"""Keeping a filled storage root right: auditing it, undoing a bad load, and correcting readings.

The root is one that :func:`lakeworks.plans.etl.run_etl` fills. All three only add versions or
folders, so that a reader is never disturbed and a stopped job can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeworks import schemas
from lakeworks.operators.differences import row_tally
from lakeworks.plans import gold, silver
from lakeworks.sources.lake import Lake, new_version


@dataclass(frozen=True)
class Derived:
    """How a table is built from others, each named as (layer, table).

    If ``copies`` names a column of what is built, the table has each row as often as that says.
    """

    sources: tuple[tuple[str, str], ...]
    build: Callable[..., DataFrame]
    copies: str | None = None


TRAFFIC, WEATHER = ("silver", "clean_traffic"), ("silver", "clean_weather")
#: Every derived table, sources first.
DERIVED = {
    TRAFFIC: Derived((("bronze", "raw_traffic"),), silver.clean_traffic),
    WEATHER: Derived((("bronze", "raw_weather"),), silver.clean_weather),
    ("silver", "merged_data"): Derived((WEATHER, TRAFFIC), silver.merged_counts, silver.COPIES),
    ("gold", "weather_summary"): Derived((WEATHER,), gold.weather_summary),
    ("gold", "traffic_summary"): Derived((TRAFFIC,), gold.traffic_summary),
    ("gold", "combined_analysis"): Derived((TRAFFIC, WEATHER), gold.combined_analysis),
}
SCHEMAS = {
    "raw_traffic": schemas.RAW_TRAFFIC, "raw_weather": schemas.RAW_WEATHER,
    "clean_traffic": schemas.CLEAN_TRAFFIC, "clean_weather": schemas.CLEAN_WEATHER, "merged_data": schemas.CLEAN_WEATHER,
    "weather_summary": schemas.WEATHER_SUMMARY, "traffic_summary": schemas.TRAFFIC_SUMMARY,
    "combined_analysis": schemas.COMBINED_ANALYSIS,
}


def read_stored(lake: Lake, table: tuple[str, str]) -> DataFrame:
    """The rows that readers of a table get."""
    return lake.read(*table, SCHEMAS[table[1]])


# --- audit ------------------------------------------------------------------------------------

def audit(lake: Lake, target: str | None = None) -> DataFrame:
    """Compares every silver and gold table, row by row, with what stored bronze demands.

    Returns ``(layer, table_name, stored_rows, missing_rows, unexpected_rows)``. The differing rows are
    kept for review under ``target`` (by default a new folder ``audits/<time>`` of the root), one Parquet
    table each, with how often a row is ``expected`` and how often it is ``stored``. Gold is compared with
    summaries of the demanded silver rows, so damage in silver does not hide damage in gold.
    """
    target = target or f"{lake.root}/audits/{new_version('audit')}"
    demanded: dict[tuple[str, str], DataFrame] = {}
    found = []
    for table, derived in DERIVED.items():
        # Cleaned rows are read from the prepared ones that their build stored, so they need no copy of their own.
        expected = demanded[table] = derived.build(*[demanded[s] if s in demanded else read_stored(lake, s) for s in derived.sources])
        seen = Observation()
        surplus = F.col("stored") - F.col("expected")
        tally = row_tally(expected, read_stored(lake, table), derived.copies).observe(
            seen, F.sum("stored").alias("stored"),
            F.sum(F.greatest(-surplus, F.lit(0))).alias("missing"), F.sum(F.greatest(surplus, F.lit(0))).alias("unexpected"),
        )
        tally.where(surplus != 0).write.parquet(f"{target}/{'/'.join(table)}")
        found.append((*table, *[seen.get[k] or 0 for k in ("stored", "missing", "unexpected")]))
    return lake.spark.createDataFrame(found, "layer string, table_name string, stored_rows long, missing_rows long, unexpected_rows long")


# --- undoing a run ----------------------------------------------------------------------------

def undo_run(lake: Lake, run_id: str) -> list[tuple[str, str]]:
    """Returns every table that a run stored to its state before that run; the tables returned.

    The earlier versions become current again without being copied. A table already returned is left
    alone, so a stopped call is finished by the next one. Raises ``ValueError``, before anything is
    changed, if a later run has stored one of the tables: its rows build on the bad ones, so it must be
    undone first. An undone run cannot be resumed; load its data under a new run id.
    """
    back = []
    for table in lake.ever_stored():
        versions = lake.versions(*table)
        own = [v for v in versions if f"-{run_id}-" in v]
        if not own:
            continue
        facts = {v: lake.manifest(*table, v)["facts"] for v in versions[versions.index(own[0]) :]}
        if any(f.get("undoes") == run_id for f in facts.values()):
            continue
        # What readers see: a restored version stands for the one that it restores.
        if facts[versions[-1]].get("restores", versions[-1]) not in own:
            raise ValueError(f"a later run has stored {'/'.join(table)}; undo that run first")
        earlier = versions[: versions.index(own[0])]
        back.append((table, earlier[-1] if earlier else None))
    for table, version in back:
        shown = lake.manifest(*table, version)["facts"].get("restores", version) if version else None
        lake.restore(*table, version, {"undoes": run_id, "restores": shown})
    return [table for table, _ in back]


# --- corrections ------------------------------------------------------------------------------

def corrected(rows: DataFrame, corrections: DataFrame, seen: Observation | None = None) -> DataFrame:
    """``rows`` with ``corrections`` applied to every copy of the reading that each names by ``row_seq``.

    A correction holds ``row_seq``, ``withdrawn`` (boolean) and the reading's new values. Readings that
    ``rows`` lacks are not added. Of several corrections of one reading, a withdrawal counts first, then
    the one with the greatest values, so that their order does not matter. ``seen`` counts the rows
    ``changed`` or withdrawn while the result is written.
    """
    values = [c for c in rows.columns if c != "row_seq"]
    fixes = corrections.where(F.col("row_seq").isNotNull()).groupBy("row_seq").agg(
        F.max(F.struct(F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"), *values)).alias("fix")
    )
    joined = rows.join(fixes, "row_seq", "left")
    if seen is not None:
        differs = reduce(or_, [~F.col(c).eqNullSafe(F.col("fix")[c]) for c in values])
        joined = joined.observe(seen, F.count_if(F.col("fix").isNotNull() & (F.col("fix.withdrawn") | differs)).alias("changed"))
    kept = joined.where(F.col("fix").isNull() | ~F.col("fix.withdrawn"))
    return kept.select(*[
        F.when(F.col("fix").isNull(), F.col(c)).otherwise(F.col("fix")[c]).alias(c) if c in values else F.col(c) for c in rows.columns
    ])


def apply_corrections(lake: Lake, table: str, corrections: DataFrame) -> list[tuple[str, str]]:
    """Applies ``corrections`` to a stored bronze table and rebuilds what derives from it; the tables stored.

    The table is read once: its new version is written and only committed if a row has changed. So
    readers see no new version if the corrections change no row and no derived table is behind.
    """
    bronze, seen = ("bronze", table), Observation()
    version = lake.write(*bronze, corrected(read_stored(lake, bronze), corrections, seen), new_version("corrections"))
    changed = seen.get.get("changed", 0) > 0
    if changed:
        lake.commit(*bronze, version)
    return [bronze] * changed + bring_up_to_date(lake)


def bring_up_to_date(lake: Lake) -> list[tuple[str, str]]:
    """Builds every derived table anew that is older than one of its sources; the tables stored.

    A call that was stopped leaves the rest behind its sources, and the next call builds it.
    """
    run_id, stored = new_version("refresh"), []
    newest = lambda table: max(lake.versions(*table), default="")
    for table, derived in DERIVED.items():
        if newest(table) < max(map(newest, derived.sources)):
            lake.store(*table, derived.build(*[read_stored(lake, s) for s in derived.sources]), run_id, copies=derived.copies)
            stored.append(table)
    return stored
