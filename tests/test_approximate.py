"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import math

import duckdb
import pytest

from santelake import jobs


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_distinct_patients_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(((lab, str(month)), n) for lab, month, n in duckdb.sql(f"""
        SELECT laboratoire_id, date_trunc('month', date_resultat)::DATE, count(DISTINCT patient_id)
        FROM read_parquet('{root}/analyse_resultat.parquet')
        WHERE laboratoire_id IS NOT NULL AND date_resultat IS NOT NULL GROUP BY ALL""").fetchall())
    got = {(r["laboratoire_id"], str(r["month"])): r["n_patients"]
           for r in jobs.approx_distinct_patients_per_lab_month(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_turnaround_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duckdb.sql(f"""
        SELECT DISTINCT id, type_analyse_code, date_resultat - date_prelevement AS d
        FROM read_parquet('{root}/analyse_resultat.parquet')
        WHERE date_prelevement IS NOT NULL AND date_resultat IS NOT NULL""").fetchall()
    by_code: dict[str, list[int]] = {}
    for _, code, days in rows:
        by_code.setdefault(code, []).append(days)
    got = {r["type_analyse_code"]: r for r in jobs.approx_turnaround_quantiles(spark, root).collect()}
    assert set(got) == set(by_code)
    for code, values in by_code.items():
        values.sort()
        n = len(values)
        assert got[code]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            value = got[code][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_patient_preview_takes_five_stored_rows(spark, medium):
    rows = jobs.patient_preview(spark, medium).collect()
    stored = {tuple(r) for r in jobs._db(spark, medium)["patient"]
              .select("id", "nom", "prenom").collect()}
    assert len(rows) == 5 and len({r["id"] for r in rows}) == 5
    assert all(tuple(r) in stored for r in rows)
