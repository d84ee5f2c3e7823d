"""Reports and defaults checked against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from santelake import jobs
from santelake.functions.json_payload import inspect_payload


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_double_bookings(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_pro = defaultdict(list)
    for r in pq.read_table(f"{root}/rendez_vous.parquet").to_pylist():
        if r["date_heure_fin"] > r["date_heure_debut"]:
            for pro in {p for p in r["professionnel_ids"] if p is not None}:
                by_pro[pro].append((r["id"], r["date_heure_debut"], r["date_heure_fin"]))
    want = sorted((pro, min(a[0], b[0]), max(a[0], b[0])) for pro, slots in by_pro.items()
                  for a, b in combinations(slots, 2) if a[1] < b[2] and b[1] < a[2])
    got = jobs.double_bookings(spark, root).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == want
    assert all(r.overlap_start < r.overlap_end for r in got)


def test_latest_alert_per_patient(spark, medium):
    latest = {}
    for r in pq.read_table(f"{medium}/alerte.parquet").to_pylist():
        plain = inspect_payload(r["payload_json"])[2]
        doc = json.loads(plain) if plain else None
        if isinstance(doc, dict) and type(doc.get("patient_id")) is int:
            key = doc["patient_id"]
            latest[key] = max(latest.get(key, (r["created_at"], -1)), (r["created_at"], r["id"]))
    got = jobs.care_teams_with_latest_alert(spark, medium).collect()
    assert got and all(r.alert_id == latest.get(r.patient_id, (None, None))[1] for r in got)
    assert any(r.seuils for r in got)


def test_only_omitted_columns_get_defaults(spark, medium):
    now = datetime(2026, 6, 1, 8)
    entered = {("alerte", r["id"]): r for r in pq.read_table(f"{medium}/alerte_saisie.parquet").to_pylist()}
    rows = jobs.apply_defaults(spark, medium).collect()
    assert len(rows) == len(entered) + pq.read_metadata(f"{medium}/destinataire_saisie.parquet").num_rows
    for row in rows:
        if row.table_name == "alerte":
            source = entered["alerte", row.id]
            given = source["colonnes"]
            assert row.lu == (source["lu"] if "lu" in given else False)
            assert (row.created_at is None) == ("created_at" in given and source["created_at"] is None)
            assert "created_at" in given or row.created_at == now


def test_loader_stores_what_it_rejects(spark, odd):
    """Accepted and quarantined facilities together are all facilities."""
    loaded = jobs.load_facilities(spark, odd)
    folder = loaded.inputFiles()[0].removeprefix("file://").split("/structure/")[0]
    quarantined = spark.read.parquet(f"{folder}/_quarantine/*")
    assert loaded.count() + quarantined.count() == spark.read.parquet(f"{odd}/etablissement.parquet").count()
    assert quarantined.filter("reason IS NULL").isEmpty()
