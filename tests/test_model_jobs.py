"""Jobs over the stored model and over staged text, on written-out rows and against DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from santelake import jobs
from santelake.plans import deletes as D
from santelake.plans.audits import audit_foreign_keys
from santelake.plans.merging import merge_patients
from santelake.plans.sql_access import NotReadOnly, read_only_model_sql
from santelake.plans.staging import convert_staged
from santelake.sources.store import TableStore
from tests.extracts import DAY, NOON, made_up_extracts, message, patient


def test_model_tables_answer_sql_even_if_never_written(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace_table("structure", spark.createDataFrame([(1, "A")], "id long, nom string"))
    asked = "SELECT s.nom, p.libelle FROM structure s LEFT JOIN tre_profession p ON p.code = s.nom"
    assert [tuple(r) for r in read_only_model_sql(store, asked).collect()] == [("A", None)]
    assert read_only_model_sql(store, "SELECT * FROM message_destinataire").collect() == []
    with pytest.raises(NotReadOnly):
        read_only_model_sql(store, "DROP TABLE structure")


def test_a_value_set_code_outside_its_list_is_reported(spark):
    db = made_up_extracts(spark, nomenclature=[
        ("tre_profession", "C", "label"), ("jdv_profession_autorisee", "C", None), ("jdv_profession_autorisee", "X", None),
        ("jdv_profession_autorisee", "Y", None)])
    assert [tuple(r) for r in audit_foreign_keys(db).collect()] == [("nomenclature", "foreign_key", "code", None)]


# Made-up values, each beside whether it converts.
VALUES = {
    "id": [("1", True), ("-0012", True), ("9223372036854775807", True), ("9223372036854775808", False),
           (" 1", False), ("1\n", False), ("+1", False), ("1.0", False), ("", False), ("٣", False)],
    "created_at": [("2024-02-29 23:59:59.1Z", True), ("2024-02-29 23:59:59Z", True), ("2024", False),
                   ("2023-02-29 00:00:00Z", False), ("2024-01-01 24:00:00Z", False), ("2024-01-01 00:00:00", False),
                   ("2024-01-01T00:00:00Z", False), ("0000-01-01 00:00:00Z", False), ("2024-01-01 00:00:00.1234567Z", False)],
    "lu": [("true", True), ("false", True), ("True", False), ("1", False), ("", False)],
    "payload_json": [(' {"a": 1e999, "a": 12345678901234567890123} ', True), ("[" * 5000 + "]" * 5000, True),
                     ("null", True), ('{"a":1} x', False), ("", False), ("{'a':1}", False)],
}


def test_only_exact_values_convert(spark, scratch):
    rows, bad = [], set()
    for column, cases in VALUES.items():
        for value, good in cases:
            line = {"ligne": len(rows), "extrait": "alerte", "type_code": "any text", column: value}
            rows.append(line)
            if not good:
                bad.add(("alerte", line["ligne"], column, value))
    columns = ["ligne", "extrait", "type_code", *VALUES, "ins"]
    rows.append({"ligne": 100, "extrait": "alerte", "id": "x", "lu": "y"})
    bad |= {("alerte", 100, "id", "x"), ("alerte", 100, "lu", "y")}
    rows += [{"ligne": 101, "extrait": "unknown", "id": "1"}, {"ligne": 102, "extrait": "patient", "id": "7", "ins": ""}]
    staged = spark.createDataFrame([[r.get(c) for c in columns] for r in rows],
                                   "ligne long, " + ", ".join(f"{c} string" for c in columns[1:]))
    store = TableStore(spark, scratch)
    assert {tuple(r) for r in convert_staged(staged, store).collect()} == bad
    assert {r.ligne for r in store.read("_quarantine").collect()} == {line for _, line, _, _ in bad} | {101}
    alerts = store.read("alerte")
    assert dict(alerts.dtypes)["created_at"] == "timestamp" and dict(alerts.dtypes)["lu"] == "boolean"
    assert alerts.count() == sum(good for cases in VALUES.values() for _, good in cases)
    assert alerts.filter(F.col("payload_json").contains("12345678901234567890123")).count() == 1
    assert [tuple(r) for r in store.read("patient").select("id", "ins").collect()] == [(7, "")]


def test_merge_leaves_no_reference_behind(spark, scratch):
    slot = (None, "C", NOON, NOON, None, None)
    to_patient = [(n, "patient", None, n % 4 + 1, None) for n in range(10, 14)]
    db = made_up_extracts(
        spark, patient=[patient(1, "1 23"), patient(2, "123"), patient(3, "12 3 "), patient(4, " "), patient(5, " ")],
        cercle_de_soin=[(1, 2, 1, None, "C", DAY, None), (2, 4, 1, None, "C", DAY, None)],
        rendez_vous=[(1, *slot, [2, 1, 3, 4], [2]), (2, *slot, [4, 4], []), (3, *slot, [], [3])],
        msg_message=[message(1, to_patient), message(1, to_patient), message(2, [])])
    store = TableStore(spark, scratch)
    done = sorted(tuple(r) for r in merge_patients(db, store).collect())
    assert done == sorted([
        ("patient", 2, 2, 1, "merge"), ("patient", 3, 3, 1, "merge"), ("cercle_de_soin", 1, 2, 1, "repoint"),
        ("rdv_patient", 1, 2, 1, "repoint"), ("rdv_patient", 1, 3, 1, "repoint"),
        ("message_destinataire", 13, 2, 1, "repoint"), ("message_destinataire", 10, 3, 1, "repoint")])
    assert {r.id for r in store.read("patient").collect()} == {1, 4, 5}
    assert {r.id: (r.patient_ids, r.professionnel_ids) for r in store.read("rendez_vous").collect()} == {
        1: ([1, 4], [2]), 2: ([4, 4], []), 3: ([], [3])}
    feed = [[(e.id, e.patient_id) for e in r.destinataires] for r in store.read("msg_message").orderBy("id").collect()]
    assert feed == [[(10, 1), (11, 4), (12, 1), (13, 1)]] * 2 + [[]]


EXPECTED_DELETES = """
WITH pat AS (SELECT id FROM patient WHERE date_naissance < DATE '1940-01-01'),
pro AS (SELECT id FROM professionnel WHERE profession_code = 'PODO'),
fac AS (SELECT id FROM structure WHERE entite_juridique_id IS NULL)
SELECT 'patient', id, NULL, 'delete' FROM pat
UNION ALL SELECT 'professionnel', id, NULL, 'delete' FROM pro
UNION ALL SELECT 'structure', id, NULL, 'delete' FROM fac
UNION ALL SELECT 'situation_exercice', id, NULL, 'delete' FROM situation_exercice
  WHERE professionnel_id IN (FROM pro) OR structure_id IN (FROM fac)
UNION ALL SELECT 'cercle_de_soin', id, NULL, 'delete' FROM cercle_de_soin
  WHERE professionnel_id IN (FROM pro) OR patient_id IN (FROM pat)
UNION ALL SELECT 'rdv_patient', rdv_id, patient_id, 'delete' FROM rdv_patient WHERE patient_id IN (FROM pat)
UNION ALL SELECT 'rdv_professionnel', rdv_id, professionnel_id, 'delete' FROM rdv_professionnel
  WHERE professionnel_id IN (FROM pro)
UNION ALL SELECT 'message_destinataire', id, NULL, 'delete' FROM message_destinataire
  WHERE pro_id IN (FROM pro) OR patient_id IN (FROM pat)
UNION ALL SELECT 'alerte', id, NULL, 'delete' FROM alerte WHERE cible_pro_id IN (FROM pro) OR cible_struct_id IN (FROM fac)
UNION ALL SELECT 'document', id, NULL, CASE WHEN patient_id IN (FROM pat) THEN 'delete' ELSE 'set_null' END FROM document
  WHERE patient_id IN (FROM pat) OR auteur_prof_id IN (FROM pro) OR auteur_struct_id IN (FROM fac)
UNION ALL SELECT 'analyse_resultat', id, NULL, CASE WHEN patient_id IN (FROM pat) THEN 'delete' ELSE 'set_null' END
  FROM analyse_resultat
  WHERE patient_id IN (FROM pat) OR prescripteur_id IN (FROM pro) OR laboratoire_id IN (FROM fac)
UNION ALL SELECT 'message', id, NULL, 'set_null' FROM message
  WHERE sender_pro_id IN (FROM pro) OR sender_patient_id IN (FROM pat)
UNION ALL SELECT 'rendez_vous', id, NULL, 'set_null' FROM rendez_vous WHERE structure_id IN (FROM fac)
"""


def test_delete_from_model_matches_duckdb(spark, small, monkeypatch):
    seen = {}

    def recorded(store, cohorts, delete=D.delete_from_store):
        seen["store"], seen["before"] = store, store.current_paths()
        return delete(store, cohorts)

    monkeypatch.setattr(D, "delete_from_store", recorded)
    report = {tuple(r) for r in jobs.delete_from_model(spark, small).collect()}
    con = duckdb.connect()

    def register(paths):
        for table, parts in paths.items():
            files = [f"{part.removeprefix('file:')}/*.parquet" for part in parts]
            con.read_parquet(files).create_view(table, replace=True)

    register(seen["before"])
    assert report == set(con.execute(EXPECTED_DELETES).fetchall())
    assert {action for *_, action in report} == {"delete", "set_null"}

    def size(table):
        return con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]

    sizes = {table: size(table) for table in seen["before"]}
    after = seen["store"].current_paths()
    register(after)
    deleted = [table for table, *_, action in report if action == "delete"]
    for table in seen["before"]:
        assert size(table) == sizes[table] - deleted.count(table), table
    # With the cohorts gone, a second deletion finds no reference to them.
    gone = {(table, row) for table, row, _, action in report if action == "delete"}
    for table, column, parent in (("document", "auteur_prof_id", "professionnel"), ("alerte", "cible_struct_id", "structure"),
                                  ("message", "sender_patient_id", "patient"), ("rdv_patient", "patient_id", "patient")):
        left = con.execute(f"SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL").fetchall()
        assert not {(parent, row) for (row,) in left} & gone
    assert len({path.split("/")[-1].rsplit("-", 1)[0] for table in after for path in after[table]}) == 2
