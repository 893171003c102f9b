"""Tables written one micro-batch at a time: ``<root>/batch_id=<n>/attempt=<time>``.

Every attempt at a batch gets a folder of its own, and readers take the newest one that Spark has
committed (``_SUCCESS``). A replayed batch therefore never adds rows twice, a write cut short by a
stop is invisible, and nothing that an earlier run stored is replaced or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from lakeworks.sources.files import Files
from lakeworks.sources.lake import new_version

PREFIX = "batch_id="
ATTEMPT = "attempt="


@dataclass
class BatchTable:
    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self._files = Files(self.spark)

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{PREFIX}{batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as batch ``batch_id``; readers no longer see an earlier attempt at it."""
        writer = df.select(*self.schema.fieldNames()).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path(batch_id)}/{ATTEMPT}{new_version()}")

    def _committed(self, batch_id: int) -> str | None:
        """The folder of the newest committed attempt at a batch."""
        names = [name for name, is_dir in self._files.children(self.path(batch_id)) if is_dir and name.startswith(ATTEMPT)]
        paths = (f"{self.path(batch_id)}/{name}" for name in sorted(names, reverse=True))
        return next((p for p in paths if self._files.exists(f"{p}/_SUCCESS")), None)

    def _folders(self) -> dict[int, str]:
        """The folder of every committed batch, in order of the batches."""
        found = sorted(int(name[len(PREFIX):]) for name, is_dir in self._files.children(self.root) if is_dir and name.startswith(PREFIX))
        return {b: path for b in found if (path := self._committed(b))}

    def batch_ids(self) -> list[int]:
        """Committed batches, in order."""
        return list(self._folders())

    def _frame(self, folders: Sequence[str]) -> DataFrame:
        """The given batches as one table with a column ``batch_id``; folders are read from the table's
        root, so the batch id and any partition columns inside a batch come from the folder names."""
        full = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        if not folders:
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.root).parquet(*folders)
        return df.select(*full.fieldNames())

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """As :meth:`read`, with the ``batch_id`` of every row."""
        return self._frame([path for b, path in self._folders().items() if before is None or b < before])

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every committed batch with an id below ``before`` (all when None)."""
        return self.read_numbered(before).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one batch just written."""
        return self._frame([p for p in [self._committed(batch_id)] if p]).drop("batch_id")

    def latest(self, upto: int | None = None) -> DataFrame:
        """The newest committed batch at or below ``upto``: for tables replaced whole per batch."""
        return self._frame([path for b, path in self._folders().items() if upto is None or b <= upto][-1:]).drop("batch_id")


def writer(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> DataStreamWriter:
    """A ``foreachBatch`` writer with its checkpoint; the caller picks the trigger and starts it."""
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
