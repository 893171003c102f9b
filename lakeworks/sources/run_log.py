"""A lasting log of runs, stage by stage, in the ``logs`` folder of a storage root.

Each entry is a small JSON text of its own in the folder of its day, written when its stage ends.
Entries are therefore never rewritten, and a run that dies keeps those of its finished stages.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.sources.files import Files
from lakeworks.sources.lake import new_version

ENTRY = (
    "run_id string, run_started timestamp_ntz, stage string, status string, row_count long, message string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)


def now() -> dt.datetime:
    """The present time in UTC, without a zone."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/logs/runs"
        self._files = Files(spark)

    def add(self, run_id: str, run_started: dt.datetime, stage: str, started_at: dt.datetime, row_count: int, error: str | None) -> None:
        """Log a stage that has just ended; with an ``error`` it failed."""
        finished_at = max(now(), started_at)  # the machine's clock may have been set back
        entry = {
            "run_id": run_id, "run_started": run_started.isoformat(), "stage": stage, "status": "failed" if error else "succeeded",
            "row_count": row_count, "message": error, "started_at": started_at.isoformat(), "finished_at": finished_at.isoformat(),
        }
        self._files.put(f"{self.path}/day={finished_at:%Y-%m-%d}/{new_version(run_id)}.json", json.dumps(entry))

    def entries(self) -> DataFrame:
        """Every stage that ended, with the number of its run in the order in which runs started."""
        if not self._files.exists(self.path):
            held = self.spark.createDataFrame([], ENTRY)
        else:
            held = self.spark.read.schema(ENTRY).json(self.path)
        runs = held.groupBy("run_id").agg(F.min("run_started").alias("first"))  # a resumed run is still the same run
        numbered = runs.select("run_id", F.row_number().over(Window.orderBy("first", "run_id")).alias("run_no"))
        return held.join(numbered, "run_id").select(
            "run_no", "stage", "status", "row_count", "message", "started_at", "finished_at"
        )
