"""Jobs that write: bulk load, store, exports, ids and deletes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from santelake import jobs
from santelake.operators.ids import assign_ids
from santelake.plans import deletes as D
from santelake.plans.bulk_load import bulk_load_model
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore

LOADED_BY = {
    "entite_juridique": "load_legal_entities", "structure": "load_facilities",
    "professionnel": "load_practitioners", "patient": "load_patients",
    "situation_exercice": "load_practice_periods", "cercle_de_soin": "load_care_teams",
    "rendez_vous": "load_appointments", "document": "load_documents",
    "msg_thread": "load_threads", "message": "load_messages",
    "message_destinataire": "load_recipients", "analyse_resultat": "load_lab_results",
    "alerte": "load_alerts",
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bulk_load_equals_each_loader_and_is_idempotent(spark, small, scratch):
    counts = {r["table_name"]: r["rows_loaded"]
              for r in bulk_load_model(spark, small, scratch).collect()}
    assert len(counts) == 26
    store = TableStore(spark, scratch)
    for table, job in LOADED_BY.items():
        assert _rows(store.read(table)) == _rows(getattr(jobs, job)(spark, small)), table
    parts = jobs.load_appointment_participants(spark, small)
    assert counts["rdv_patient"] == parts.filter(F.col("kind") == "patient").count()
    first_paths = store.current_paths()
    again = {r["table_name"]: r["rows_loaded"]
             for r in bulk_load_model(spark, small, scratch).collect()}
    assert again == counts and store.current_paths() == first_paths
    quarantine = store.read("_quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    db = read_extracts(spark, small)
    for table, extract in (("patient", "patient"), ("professionnel", "professionnel"),
                           ("document", "document_sante"), ("alerte", "alerte")):
        rejected = quarantine.filter(F.col("table_name") == table).count()
        assert rejected == db[extract].count() - counts[table], table


def test_bulk_load_reruns_after_a_stop_without_duplicates(spark, small, scratch):
    store = TableStore(spark, scratch)
    # A stopped run: some tables written, no completion marker.
    store.write("patient", read_extracts(spark, small)["patient"], "initial")
    assert not store.is_committed("initial")
    counts = {r["table_name"]: r["rows_loaded"]
              for r in bulk_load_model(spark, small, scratch).collect()}
    assert counts["patient"] == jobs.load_patients(spark, small).count()
    assert store.read("patient").count() == counts["patient"]


def test_store_replace_and_read_back(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace_table("t", spark.range(3))
    store.replace_table("t", spark.range(5))
    assert store.read("t").count() == 5


def test_export_view_json_round_trip(spark, medium):
    view = jobs.v_analyse_resultat(spark, medium)
    exported = jobs.export_view_json(spark, medium)
    lines = [json.loads(r["json"]) for r in exported.collect()]
    assert len(lines) == view.count()
    assert all(list(line) == view.columns for line in lines)
    nulls = sum(1 for line in lines if line["labo_nom"] is None)
    assert nulls == view.filter(F.col("labo_nom").isNull()).count() > 0
    assert all(isinstance(line["id"], int) for line in lines)


def test_assign_ids_consecutive_after_mark(spark):
    df = spark.range(0, 1000, 7).select(F.col("id").alias("k"))
    out = assign_ids(df, ["k"], after=41, buckets=5).orderBy("k").collect()
    assert [r["new_id"] for r in out] == list(range(42, 42 + len(out)))


def test_assign_ids_job_records_high_water(spark, small):
    out = jobs.assign_ids(spark, small)
    ids = sorted(r["new_id"] for r in out.collect())
    mark = 1_000_000_000_000_000
    assert ids == list(range(mark + 1, mark + 1 + len(ids)))


@pytest.mark.parametrize("table,cohort", [
    ("patient", lambda db: D.patients_born_before(db["patient"], "1950-01-01")),
    ("professionnel", lambda db: D.practitioners_with_profession(db["professionnel"], "PODO")),
    ("structure", lambda db: D.facilities_without_entity(db["etablissement"])),
])
def test_delete_leaves_no_orphans(spark, odd, scratch, table, cohort):
    db = read_extracts(spark, odd)
    store = TableStore(spark, scratch)
    report = D.delete_cascade(db, table, cohort(db), store, "t")
    assert report.count() > 0
    dead = {r["id"] for r in cohort(db).collect()}
    refs = {"patient": [("cercle_de_soin", "patient_id"), ("rdv_patient", "patient_id"),
                        ("document", "patient_id"), ("message_destinataire", "patient_id"),
                        ("analyse_resultat", "patient_id"), ("message", "sender_patient_id")],
            "professionnel": [("situation_exercice", "professionnel_id"),
                              ("cercle_de_soin", "professionnel_id"),
                              ("rdv_professionnel", "professionnel_id"),
                              ("message_destinataire", "pro_id"), ("alerte", "cible_pro_id"),
                              ("document", "auteur_prof_id"), ("message", "sender_pro_id"),
                              ("analyse_resultat", "prescripteur_id")],
            "structure": [("situation_exercice", "structure_id"), ("alerte", "cible_struct_id"),
                          ("rendez_vous", "structure_id"), ("document", "auteur_struct_id"),
                          ("analyse_resultat", "laboratoire_id")]}[table]
    for child, column in refs:
        left = store.read(child).filter(F.col(column).isin(list(dead))).count()
        assert left == 0, (child, column)
    assert store.read(table).filter(F.col("id").isin(list(dead))).count() == 0
    kept_ids = {r["id"] for r in store.read(table).collect()}
    all_ids = {r["id"] for r in D.model_frames(db)[table].collect()}
    assert kept_ids == all_ids - dead


def test_delete_set_null_keeps_rows(spark, odd, scratch):
    db = read_extracts(spark, odd)
    store = TableStore(spark, scratch)
    cohort = D.practitioners_with_profession(db["professionnel"], "PODO")
    D.delete_cascade(db, "professionnel", cohort, store, "t")
    assert store.read("document").count() == db["document_sante"].count()
    assert store.read("analyse_resultat").count() == db["analyse_resultat"].count()


def test_delete_threads_two_levels(spark, medium, scratch):
    db = read_extracts(spark, medium)
    store = TableStore(spark, scratch)
    cohort = D.threads_created_before(db["msg_message"], F.lit("2020-01-01").cast("timestamp"))
    D.delete_cascade(db, "msg_thread", cohort, store, "t")
    dead = {r["id"] for r in cohort.collect()}
    assert dead
    assert store.read("message").filter(F.col("thread_id").isin(list(dead))).count() == 0
    kept_messages = store.read("message").select("id")
    orphans = store.read("message_destinataire").join(
        kept_messages, F.col("message_id") == kept_messages["id"], "left_anti")
    assert orphans.count() == 0


def test_integrity_audit_is_union_of_audits(spark, odd):
    from santelake.plans import audits as A
    db = read_extracts(spark, odd)
    parts = set()
    for audit in A.AUDITS:
        parts |= {tuple(r) for r in audit(db).collect()}
    assert {tuple(r) for r in jobs.integrity_audit(spark, odd).collect()} == parts


def test_quarantine_summary_counts_every_rejected_row(spark, odd):
    summary = {}
    for row in jobs.quarantine_summary(spark, odd).collect():
        assert row["reason"] and row["n_rows"] > 0
        summary[row["table_name"]] = summary.get(row["table_name"], 0) + row["n_rows"]
    db = read_extracts(spark, odd)
    for table, extract, job in (("patient", "patient", "load_patients"),
                                ("professionnel", "professionnel", "load_practitioners"),
                                ("cercle_de_soin", "cercle_de_soin", "load_care_teams"),
                                ("alerte", "alerte", "load_alerts")):
        expected = db[extract].count() - getattr(jobs, job)(spark, odd).count()
        assert summary.get(table, 0) == expected, table
