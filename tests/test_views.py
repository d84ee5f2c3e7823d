"""The enriched views over small made-up rows, with the expected rows written out."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from santelake import jobs
from santelake.catalog import EXTRACT_SCHEMAS
from santelake.plans.views import all_views

START, END = datetime(2024, 5, 1, 8), datetime(2024, 5, 1, 9)

# All rows are made up for the test.
ROWS = {
    "nomenclature": [
        ("tre_profession", "MED", "Doctor"), ("tre_profession", "MED", "Doctor"), ("tre_diplome", "D1", "Diploma"),
        ("tre_mode_exercice", "LIB", "Independent"), ("tre_type_rdv", "CONS", "Visit"), ("tre_type_rdv", "EXMN", None),
        ("tre_type_doc", "CR", "Report"), ("tre_type_analyse", "NFS", "Blood count")],
    "etablissement": [(1, "Lab", "T", "1", None, None, None, None)],
    "professionnel": [(10, "123", "Roux", "Ana", "MED", "D1"), (11, "124", "Bon", "Luc", "med", "D1")],
    "patient": [(20, None, "Petit", "Zoe", None)],
    "situation_exercice": [(30, 10, 1, "LIB", date(2020, 1, 1), None), (31, 99, 1, "LIB", date(2020, 1, 1), None)],
    "rendez_vous": [(40, 1, "CONS", START, END, None, None, [], []), (41, 5, "EXMN", START, END, None, None, [], []),
                    (42, None, "????", START, END, None, None, [], [])],
    "document_sante": [(50, 20, None, 1, "CR", "u", None, START), (51, 20, 10, None, "XX", "u", None, START)],
    "analyse_resultat": [(60, 20, 10, 1, "NFS", None, date(2024, 1, 2), None, None),
                         (61, 77, 10, 1, "NFS", None, date(2024, 1, 2), None, None)],
}

EXPECTED = {
    "v_professionnel": {(10, "Doctor", "Diploma")},
    "v_situation_exercice": {(30, "Roux", "Ana", "Lab", "Independent")},
    "v_rendez_vous": {(40, "Lab", "Visit"), (41, None, None)},
    "v_document": {(50, "Report", None, None, "Lab")},
    "v_analyse_resultat": {(60, "Blood count", "Petit", "Zoe", "Roux", "Ana", "Lab")},
}


@pytest.fixture(scope="module")
def views(spark):
    return all_views({name: spark.createDataFrame(rows, EXTRACT_SCHEMAS[name]) for name, rows in ROWS.items()})


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_view_rows(views, name):
    width = len(next(iter(EXPECTED[name]))) - 1
    rows = [(row[0], *row[-width:]) for row in views[name].collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED[name], key=str)


def test_codes_without_a_label_keep_their_rows(spark, odd):
    view = jobs.v_rendez_vous(spark, odd)
    known = (spark.read.parquet(f"{odd}/nomenclature.parquet").filter("liste = 'tre_type_rdv'")
             .selectExpr("code AS type_rdv_code"))
    base = spark.read.parquet(f"{odd}/rendez_vous.parquet").join(known, "type_rdv_code", "left_semi")
    assert view.count() == base.count()
    assert spark.sql("SELECT count(*) FROM v_rendez_vous").first()[0] == view.count()


@pytest.mark.parametrize("lookup,view,first,last", [
    ("patient_documents", "v_document", "2024-01-01", "2025-01-01"),
    ("patient_results", "v_analyse_resultat", "2023-01-01", "2024-01-01")])
def test_cohort_lookups_are_view_rows_in_range(spark, medium, lookup, view, first, last):
    column = "created_at" if view == "v_document" else "date_resultat"
    born = spark.read.parquet(f"{medium}/patient.parquet").filter("year(date_naissance) = 1950")
    want = (getattr(jobs, view)(spark, medium).filter(f"{column} >= '{first}' AND {column} < '{last}'")
            .join(born.selectExpr("id AS patient_id"), "patient_id", "left_semi"))
    got = getattr(jobs, lookup)(spark, medium)
    assert {r["id"] for r in got.select("id").collect()} == {r["id"] for r in want.select("id").collect()}
