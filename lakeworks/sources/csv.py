"""Headered UTF-8 CSV tables that round-trip every value.

Writing keeps text byte for byte: surrounding spaces and tabs are not trimmed (Spark trims
them by default when writing), quotes are doubled as RFC 4180 asks, a NULL is an empty field
and an empty text is ``""``. Reading with a declared schema then gives the same rows back:
an unquoted empty field reads as NULL and a quoted one as an empty text. A text that begins with a
backslash gets one more in the file, so that no text can equal the reader's token for NULL.

A file whose texts may hold line breaks cannot be split when it is read. Part files therefore end
after a number of rows, and a large table is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.sources.files import Files

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""', "maxRecordsPerFile": "500000"}
# Unquoted empty fields come back as NULL without a null token; "\N" never matches a field the
# writer produced, so a quoted empty field stays an empty text.
READ_OPTIONS = {**_COMMON, "nullValue": "\\N", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

# Rows that a part file takes before they are repeated; a power of two, see _repeated_lines.
REPEATED = 1 << 17


def write_csv(df: DataFrame, path: str, copies: str | None = None, **options: str) -> None:
    """Store ``df`` as a folder of headered CSV part files at a new ``path``; ``options`` go to the writer.

    With ``copies``, the column of that name is not stored but tells how often its row is.
    """
    guarded = {
        f.name: F.when(F.col(f"`{f.name}`").startswith("\\"), F.concat(F.lit("\\"), f"`{f.name}`")).otherwise(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    rows, options = df.withColumns(guarded), WRITE_OPTIONS | options
    if copies is None:
        rows.write.mode("errorifexists").options(**options).csv(path)
    else:
        lines = _repeated_lines(rows, copies, options)
        lines.write.mode("errorifexists").options(**options | {"maxRecordsPerFile": str(REPEATED)}).text(path)


def _repeated_lines(rows: DataFrame, copies: str, options: dict[str, str]) -> DataFrame:
    """The CSV text of each row, made once and repeated as text, with a header where a part file begins.

    A file begins with every ``REPEATED``-th row of a task. Ids count the rows of a task, from a multiple of 2^33.
    """
    names = [c for c in rows.columns if c != copies]
    line = F.to_csv(F.struct(*names), options)
    header = F.to_csv(F.struct(*[F.lit(c).alias(c) for c in names]), options)
    text = F.concat(F.repeat(F.concat(line, F.lit("\n")), (F.col(copies) - 1).cast("int")), line)
    begins = F.monotonically_increasing_id() % REPEATED == 0
    return rows.select(F.concat(F.when(begins, F.concat(header, F.lit("\n"))).otherwise(""), text).alias("value"))


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, **options: str) -> DataFrame:
    """Read one or more folders written by :func:`write_csv` with their declared schema; ``options`` go to the reader."""
    df = spark.read.schema(schema).options(**READ_OPTIONS | options).csv(path)
    plain = {
        f.name: F.when(F.col(f"`{f.name}`").startswith("\\"), F.substring(f"`{f.name}`", 2, 2**31 - 1)).otherwise(F.col(f"`{f.name}`"))
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(plain)


def read_by_name(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the loads below ``root`` as one table, whatever columns each has and in whatever order.

    Each folder of ``root`` is one load, whose files share a header; a file with another header than its
    load fails the read. Columns are matched by name: one that a load lacks is NULL in its rows, and one
    that ``schema`` lacks is left out. Loads with equal headers are read together, so the plan grows with
    the number of layouts, not of loads.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for name, is_dir in Files(spark).children(root):
        if is_dir and not name.startswith(("_", ".")):
            path = f"{root.rstrip('/')}/{name}"
            layouts.setdefault(tuple(spark.read.options(**READ_OPTIONS).csv(path).columns), []).append(path)
    known = {f.name: f for f in schema.fields}
    table = spark.createDataFrame([], schema)
    for header, paths in sorted(layouts.items()):
        if header:  # a load without any file has none
            own = StructType([known.get(c, StructField(c, StringType())) for c in header])
            rows = read_csv(spark, paths, own, enforceSchema="false")
            table = table.unionByName(rows.select(*[c for c in header if c in known]), allowMissingColumns=True)
    return table


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at a new ``path`` and read it back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
