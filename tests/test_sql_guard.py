"""The read-only SQL entry point accepts single queries and refuses everything else."""

from __future__ import annotations

import pytest

from santelake.plans.sql_access import NotReadOnly, check_read_only, read_only_sql
from santelake.sources.extracts import read_extracts

ACCEPTED = [
    "SELECT * FROM patient",
    "   select id from patient;",
    "SeLeCt 1",
    "WITH p AS (SELECT id FROM patient) SELECT * FROM p",
    "-- leading comment\nSELECT id FROM patient",
    "/* block */ SELECT 'a;b' AS text",
    "SELECT id FROM patient p JOIN cercle_de_soin c ON c.patient_id = p.id",
    "SELECT collect_set(id) FROM patient",
    "SELECT count(*) AS load FROM patient",
    "WITH p AS (SELECT 1 AS use) SELECT use AS show FROM p",
]
REFUSED = [
    "",
    "   ",
    "DROP TABLE patient",
    "CREATE TABLE x AS SELECT 1",
    "INSERT INTO patient SELECT * FROM patient",
    "SELECT 1; SELECT 2",
    "WITH p AS (SELECT 1) INSERT INTO patient SELECT * FROM p",
    "WITH p AS (SELECT 1 AS id) FROM p INSERT INTO patient SELECT id",
    "SELECT reflect('java.lang.System', 'exit', '0')",
    "SELECT java_method('java.lang.Math', 'abs', -1)",
    "SELECT TRANSFORM(id) USING 'cat' FROM patient",
    "SELECT * FROM parquet.`/etc/passwd`",
    "SELECT * FROM IDENTIFIER('patient')",
    "SET spark.sql.ansi.enabled = false",
    "UPDATE patient SET nom = 'x'",
]


@pytest.mark.parametrize("text", ACCEPTED)
def test_accepts(text):
    check_read_only(text)


@pytest.mark.parametrize("text", REFUSED)
def test_refuses(text):
    with pytest.raises(NotReadOnly):
        check_read_only(text)


def test_drops_final_semicolon_before_a_comment():
    assert check_read_only("SELECT 1; -- done; ok") == "SELECT 1"


@pytest.mark.parametrize("text", [
    "WITH p AS (SELECT 1 AS id) DELETE FROM patient",
    "WITH p AS (SELECT 1 AS id) FROM p INSERT INTO patient SELECT id",
    "(SELECT 1) DROP TABLE patient",
])
def test_parser_refuses_statements_that_write(spark, small, text):
    with pytest.raises(NotReadOnly):
        read_only_sql(spark, read_extracts(spark, small), text)


def test_alias_may_be_a_statement_word(spark, small):
    df = read_only_sql(spark, read_extracts(spark, small), "SELECT count(*) AS load FROM patient")
    assert df.columns == ["load"]


def test_runs_over_views(spark, small):
    df = read_only_sql(spark, read_extracts(spark, small),
                       "SELECT count(*) AS n FROM v_analyse_resultat;")
    assert df.collect()[0]["n"] > 0


def test_refuses_with_insert_through_parser(spark, small):
    with pytest.raises(NotReadOnly):
        read_only_sql(spark, read_extracts(spark, small),
                      "WITH p AS (SELECT 1 AS id) INSERT INTO patient SELECT * FROM p")
