"""Spark jobs against their DuckDB statements over the sample tables."""

import pytest

import compare
from lakeworks import jobs, oracles

NAMES = sorted(oracles.oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_at_sf001(spark, sf001, name):
    ok, msg = compare.same_rows(getattr(jobs, name)(spark, sf001), sf001, oracles.oracle_queries()[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["clean_traffic", "clean_weather", "combined_analysis"])
def test_matches_duckdb_on_odd_tables(spark, odd, name):
    ok, msg = compare.same_rows(getattr(jobs, name)(spark, odd), odd, oracles.oracle_queries()[name])
    assert ok, msg
