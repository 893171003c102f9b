"""Listing and probing folders through the cluster's Hadoop file system client."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Thin access to ``org.apache.hadoop.fs.FileSystem`` for the paths a job writes."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[tuple[str, bool]]:
        """``(name, is_directory)`` of the entries of a folder; empty if it does not exist."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted((s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p))

    def qualified(self, path: str) -> str:
        """The full address of a path, with its file system."""
        p, fs = self._fs(path)
        return str(fs.makeQualified(p).toString())

    def put(self, path: str, text: str) -> None:
        """Create a small text file."""
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def text(self, path: str) -> str:
        """The content of a small text file."""
        p, fs = self._fs(path)
        held = fs.open(p)
        try:
            return bytes(held.readAllBytes()).decode()
        finally:
            held.close()

    def mark(self, path: str) -> None:
        """Create an empty file."""
        p, fs = self._fs(path)
        fs.create(p, True).close()
