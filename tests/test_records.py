"""Patient histories and research extracts on written-out rows."""

from __future__ import annotations

import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from santelake.operators.ids import number_within
from santelake.plans.records import export_patient_records, patient_timeline
from santelake.plans.research import research_export
from santelake.sources.store import TableStore
from tests.extracts import DAY, NOON, made_up_extracts, message, patient


def test_one_large_group_is_numbered_in_many_ranges(spark, scratch):
    rows = (spark.range(20_000).withColumn("person", F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 50))
            .withColumn("at", F.when(F.col("id") % 3 > 0, F.hash("id") % 100)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore(spark, scratch)
        numbered = number_within(rows, "person", [F.col("at").asc_nulls_last(), F.col("id")], store).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = spark.read.parquet(f"{scratch}/_ranges/*").groupBy("_range").count().toPandas()
    assert len(ranges) == 8 and ranges["count"].max() < 5_000
    expected = numbered.sort_values(["person", "at", "id"], na_position="last").groupby("person").cumcount() + 1
    assert len(numbered) == 20_000 and (numbered["position"] == expected.sort_index()).all()


def test_timeline_counts_a_repeated_event_once(spark, scratch):
    to_self = [(1, "patient", None, 1, None), (2, "patient", None, 1, None), (3, "patient", None, 9, None)]
    db = made_up_extracts(
        spark, patient=[patient(1), patient(2)],
        rendez_vous=[(5, None, "C", NOON, NOON, None, None, [1, 1, 9], [])],
        msg_message=[message(6, to_self), message(6, to_self), message(7, None)],
        analyse_resultat=[(8, 1, None, None, "C", None, None, None, None), (9, 1, None, None, "C", None, DAY, None, None)])
    rows = patient_timeline(db, TableStore(spark, scratch)).orderBy("patient_id", "position").collect()
    assert [(r.patient_id, r.kind, r.event_id, r.position) for r in rows] == [
        (1, "result", 9, 1), (1, "appointment", 5, 2), (1, "message_received", 6, 3), (1, "result", 8, 4)]
    assert rows[-1].event_at is None


@pytest.fixture()
def model(spark):
    """A made-up model with one patient who has a result and a care link, and one who has nothing."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    codes = "code string, libelle string"
    return {
        "patient": table([(1, "i1", "Nom", "Prenom", DAY), (2, None, "Nom", "Prenom", None)],
                         "id long, ins string, nom string, prenom string, date_naissance date"),
        "professionnel": table([(1, "Pro", "P")], "id long, nom string, prenom string"),
        "pathologie": table([(4, "A00")], "id long, code string"),
        "structure": table([], "id long, nom string"),
        "cercle_de_soin": table(
            [(3, 1, 1, 4, "R", DAY, None)],
            "id long, patient_id long, professionnel_id long, pathologie_id long, role_code string, date_debut date, date_fin date"),
        "rdv_patient": table([(5, 1)], "rdv_id long, patient_id long"),
        "rendez_vous": table([(5, None, "C", NOON, NOON)], "id long, structure_id long, type_rdv_code string, "
                             "date_heure_debut timestamp, date_heure_fin timestamp"),
        "document": table([], "id long, patient_id long, type_document_code string, created_at timestamp, titre string, uri string"),
        "analyse_resultat": table(
            [(7, 1, 1, None, "C", DAY, "text"), (6, 1, None, None, "C", DAY, None)],
            "id long, patient_id long, prescripteur_id long, laboratoire_id long, type_analyse_code string, "
            "date_resultat date, resume_texte string"),
        **{name: table([("C", "Label")], codes) for name in ("tre_role_cercle", "tre_type_rdv", "tre_type_doc", "tre_type_analyse")},
    }


def test_records_are_written_as_json_with_null_fields(spark, scratch, model):
    records = export_patient_records(model, TableStore(spark, f"{scratch}/store"), f"{scratch}/json")
    assert records.count() == 2
    files = [name for name in os.listdir(f"{scratch}/json") if name.startswith("part-")]
    assert files and all(name.endswith(".gz") for name in files)
    written = {r["patient_id"]: r for r in (json.loads(line.value) for line in spark.read.text(f"{scratch}/json").collect())}
    assert written[2] == {"patient_id": 2, "ins": None, "nom": "Nom", "prenom": "Prenom", "date_naissance": None,
                          "care_team": [], "appointments": [], "documents": [], "results": []}
    assert written[1]["care_team"] == [{"id": 3, "pro_nom": "Pro", "pro_prenom": "P", "role_libelle": None,
                                        "pathologie_code": "A00", "date_debut": "2025-01-01", "date_fin": None}]
    assert [r["id"] for r in written[1]["results"]] == [6, 7]
    assert written[1]["appointments"][0]["date_heure_debut"] == "2025-01-01T12:00:00.000000Z"


def test_research_keys_need_the_secret(spark, scratch, model):
    secret = "made up for this test"
    store = TableStore(spark, scratch)
    results = research_export(model, store, secret)

    def key(person):
        return hmac.new(secret.encode(), person.encode(), hashlib.sha256).hexdigest()

    assert {tuple(r) for r in results.collect()} == {
        (key("patient:1"), key("professionnel:1"), 2025, "C", DAY), (key("patient:1"), None, 2025, "C", DAY)}
    links = store.read("research_care_links").collect()
    assert [tuple(r) for r in links] == [(key("patient:1"), key("professionnel:1"), "R", "A00", DAY, None)]
    with pytest.raises(ValueError, match="16 characters"):
        research_export(model, store, "short")
