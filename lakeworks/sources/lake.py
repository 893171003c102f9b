"""Layered table storage: ``<root>/<layer>/<table>``, each table a folder of gzipped, headered CSV files.

Every store of a table writes a new version folder ``<root>/<layer>/<table>/v=<version>``;
a version is complete once the marker ``_SUCCESS`` follows its last row. Readers use the
newest complete version, so a table being rewritten, or left half-written by a stopped run,
is never seen as complete, and a rerun replaces a table by committing a newer version.
Nothing is deleted: earlier versions stay until an operator removes them.

The marker is the version's manifest, a small JSON text. It names the folders whose rows make up
the version, so that a version can add rows to an earlier one without writing that again, and it
holds the number of rows, counted while they were written, so that listings read no table data.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.sources.csv import read_csv, write_csv
from lakeworks.sources.files import Files

LAYERS = ("bronze", "silver", "gold")
SUCCESS = "_SUCCESS"
# Part files are gzipped at its fastest level: they cannot be split anyway, and take far less room.
PACKED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def new_version(run_id: str | None = None) -> str:
    """A version name that sorts after every earlier one: time in ms, run id, attempt."""
    stamp = f"{int(time.time() * 1000):013d}"
    return f"{stamp}-{run_id or 'run'}-{uuid.uuid4().hex[:8]}"


@dataclass
class Lake:
    spark: SparkSession
    root: str
    _rows: dict[str, int] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.files = Files(self.spark)

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        base = self.table_path(layer, table)
        names = [n[2:] for n, is_dir in self.files.children(base) if is_dir and n.startswith("v=")]
        return [v for v in sorted(names) if self.files.exists(f"{base}/v={v}/{SUCCESS}")]

    def current(self, layer: str, table: str) -> str | None:
        """Path of the newest complete version, or None if the table was never completed."""
        found = self.versions(layer, table)
        return f"{self.table_path(layer, table)}/v={found[-1]}" if found else None

    def store(
        self, layer: str, table: str, df: DataFrame, run_id: str | None = None, extends: str | None = None, facts: dict | None = None,
        copies: str | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``layer/table``; returns the version name (see :meth:`write` and :meth:`commit`)."""
        version = self.write(layer, table, df, run_id, copies)
        self.commit(layer, table, version, extends, facts)
        return version

    def write(self, layer: str, table: str, df: DataFrame, run_id: str | None = None, copies: str | None = None) -> str:
        """Write the rows of a new version, which readers do not see before :meth:`commit`.

        With ``copies``, each row is stored as often as its column of that name says, without that column.
        """
        version = new_version(run_id)
        path, seen = self._folder(layer, table, version), Observation()
        counted = df.observe(seen, (F.sum(copies) if copies else F.count(F.lit(1))).alias("rows"))
        write_csv(counted, path, copies, **PACKED, **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
        self._rows[version] = seen.get.get("rows") or 0
        return version

    def commit(self, layer: str, table: str, version: str, extends: str | None = None, facts: dict | None = None) -> None:
        """Mark a written version complete.

        With ``extends``, the rows of that complete version belong to this one too. ``facts`` are
        kept in the manifest for whoever builds the next version.
        """
        base = self.manifest(layer, table, extends) if extends else {"rows": 0, "parts": []}
        rows = self._rows[version] if version in self._rows else self._count(self._folder(layer, table, version))
        held = {"rows": base["rows"] + rows, "parts": [*base["parts"], version], "facts": facts or {}}
        self.files.put(f"{self._folder(layer, table, version)}/{SUCCESS}", json.dumps(held))

    def manifest(self, layer: str, table: str, version: str) -> dict:
        """``rows``, ``parts`` and ``facts`` of a complete version; one without a manifest is counted."""
        folder = self._folder(layer, table, version)
        text = self.files.text(f"{folder}/{SUCCESS}")
        return json.loads(text) if text else {"rows": self._count(folder), "parts": [version], "facts": {}}

    def _folder(self, layer: str, table: str, version: str) -> str:
        return f"{self.table_path(layer, table)}/v={version}"

    def restore(self, layer: str, table: str, version: str | None, facts: dict | None = None) -> str:
        """Make an earlier complete version the current one again; returns the new version's name.

        The new version is made up of the same folders, so no row is read or written. With ``None``,
        readers find no such table any more, as before its first version.
        """
        held = self.manifest(layer, table, version) if version else {"rows": 0, "parts": [], "facts": {}}
        restored = new_version("restored")
        text = json.dumps(held | {"facts": held["facts"] | (facts or {})})
        self.files.put(f"{self._folder(layer, table, restored)}/{SUCCESS}", text)
        return restored

    def read(self, layer: str, table: str, schema: StructType, version: str | None = None) -> DataFrame:
        """The rows of a table's newest complete version, or of the complete ``version`` named."""
        found = [version] if version else self.versions(layer, table)
        parts = self.manifest(layer, table, found[-1])["parts"] if found else []
        if not parts:
            raise FileNotFoundError(f"no complete version of {layer}/{table} under {self.root}")
        return read_csv(self.spark, [self._folder(layer, table, p) for p in parts], schema)

    def ever_stored(self) -> list[tuple[str, str]]:
        """``(layer, table)`` for every table that has or had a complete version."""
        out = []
        for layer in LAYERS:
            for name, is_dir in self.files.children(f"{self.root}/{layer}"):
                if is_dir and not name.startswith(("_", ".")) and self.versions(layer, name):
                    out.append((layer, name))
        return out

    def tables(self) -> list[tuple[str, str]]:
        """``(layer, table)`` for every table that readers find."""
        return [(layer, t) for layer, t in self.ever_stored() if self.manifest(layer, t, self.versions(layer, t)[-1])["parts"]]

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """``(layer, table_name, row_count)`` of stored tables, from their manifests."""
        found = [(layer, table, self.manifest(layer, table, self.versions(layer, table)[-1])["rows"]) for layer, table in tables]
        return self.spark.createDataFrame(found, "layer string, table_name string, row_count long")

    def _count(self, path: str) -> int:
        return self.spark.read.options(header="true", multiLine="true", quote='"', escape='"').csv(path).count()

    def version_listing(self) -> DataFrame:
        """Every stored version of every table: its number in order of writing, rows, and whether it is complete.

        ``current`` marks the version that readers get.
        """
        found = []
        for layer in LAYERS:
            for table, _ in self.files.children(f"{self.root}/{layer}"):
                base = self.table_path(layer, table)
                complete = self.versions(layer, table)
                stored = [n[2:] for n, is_dir in self.files.children(base) if is_dir and n.startswith("v=")]
                for number, version in enumerate(stored, 1):
                    done = version in complete
                    rows = self.manifest(layer, table, version)["rows"] if done else self._count(f"{base}/v={version}")
                    found.append((layer, table, number, rows, done, version in complete[-1:]))
        return self.spark.createDataFrame(found, "layer string, table_name string, version int, row_count long, committed boolean, current boolean")

    def inventory(self) -> DataFrame:
        """One row per stored table with its row count; an empty layer gives no row. No table data is read."""
        return self.row_counts(self.tables())
