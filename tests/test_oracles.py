"""Every job with a DuckDB statement of its result returns exactly that result."""

from __future__ import annotations

import pytest

from santelake import jobs
from santelake.plans.oracle import oracle_queries
from tests.compare import diff, duckdb_rows, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, medium, name):
    columns, actual = spark_rows(getattr(jobs, name)(spark, medium))
    oracle_columns, expected = duckdb_rows(medium, ORACLES[name])
    assert len(columns) == len(oracle_columns)
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle_on_odd_rows(spark, odd, name):
    _, actual = spark_rows(getattr(jobs, name)(spark, odd))
    _, expected = duckdb_rows(odd, ORACLES[name])
    assert actual == expected, diff(expected, actual)

