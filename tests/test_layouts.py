"""CSV loads whose columns differ, read as one table."""

import tempfile

import pytest

from lakeworks.schemas import RAW_WEATHER
from lakeworks.sources import csv
from lakeworks.sources.files import Files

SCHEMA = "k long, name string, size double"


def test_columns_are_matched_by_name(spark):
    root = tempfile.mkdtemp(prefix="layouts-")
    loads = [
        ([(1, " a ", 1.5), (2, None, None)], SCHEMA),
        ([("x", 2.5, 'b,"\n', 3), (None, None, "", 4)], "note string, size double, name string, k long"),
        ([(5, "\\N")], "k long, name string"),
        ([(6, "e", 6.5)], SCHEMA),
    ]
    for n, (rows, layout) in enumerate(loads):
        csv.write_csv(spark.createDataFrame(rows, layout).repartition(2), f"{root}/load-{n}")
    wanted = spark.createDataFrame([], SCHEMA).schema
    got = csv.read_by_name(spark, root, wanted)
    assert got.schema.names == wanted.names
    assert sorted(map(tuple, got.collect())) == [
        (1, " a ", 1.5), (2, None, None), (3, 'b,"\n', 2.5), (4, "", None), (5, "\\N", None), (6, "e", 6.5)]
    assert sorted(r.k for r in got.select("k").collect()) == [1, 2, 3, 4, 5, 6]


def test_a_file_with_another_header_than_its_load_fails(spark):
    root = tempfile.mkdtemp(prefix="layouts-")
    Files(spark).put(f"{root}/load/a.csv", "k,name,size\n1,a,1.0\n")
    Files(spark).put(f"{root}/load/b.csv", "name,k,size\n2,3,1.0\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_by_name(spark, root, spark.createDataFrame([], SCHEMA).schema).collect()


def test_no_loads_give_an_empty_table(spark):
    assert csv.read_by_name(spark, tempfile.mkdtemp(prefix="layouts-"), RAW_WEATHER).count() == 0
