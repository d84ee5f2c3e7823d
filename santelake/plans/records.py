"""Whole patient histories: events in time order, and care records for another system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.functions.time import utc_midnight
from santelake.operators.ids import number_within
from santelake.operators.integrity import union_all
from santelake.operators.lookup import by_keys
from santelake.sources.export import export_json_lines
from santelake.sources.store import TableStore


def patient_events(db: Mapping[str, DataFrame]) -> DataFrame:
    """(patient_id, kind, event_id, event_at) of all that happened to each known patient, once each.

    A date counts as midnight UTC; an event without a date has a NULL event_at.
    """
    def events(table: str, kind: str, at: Column, patient: Column = F.col("patient_id")) -> DataFrame:
        return db[table].select(patient.alias("patient_id"), F.lit(kind).alias("kind"),
                                F.col("id").alias("event_id"), at.alias("event_at"))

    def party(kind: str, patient: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), patient.alias("patient_id"))

    received = F.transform(F.array_distinct("destinataires.patient_id"), lambda p: party("message_received", p))
    parties = F.concat(F.array(party("message_sent", F.col("sender_patient_id"))),
                       F.coalesce(received, F.array().cast("array<struct<kind:string,patient_id:bigint>>")))
    messages = (db["msg_message"].select("id", "created_at", F.explode(parties).alias("party"))
                .select("party.patient_id", "party.kind", F.col("id").alias("event_id"),
                        F.col("created_at").alias("event_at")))
    every = union_all([
        events("cercle_de_soin", "care_link", utc_midnight("date_debut")),
        events("rendez_vous", "appointment", F.col("date_heure_debut"), F.explode(F.array_distinct("patient_ids"))),
        events("document_sante", "document", F.col("created_at")),
        messages,
        events("analyse_resultat", "result", utc_midnight("date_resultat"))])
    return by_keys(every, "patient_id", db["patient"]).dropDuplicates(["patient_id", "kind", "event_id"])


def patient_timeline(db: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Each patient's events numbered in time order; undated ones last, ties by kind, then id."""
    order = [F.col("event_at").asc_nulls_last(), F.col("kind"), F.col("event_id")]
    return number_within(patient_events(db), "patient_id", order, store)


def _named(rows: DataFrame, column: str, parent: DataFrame, key: str, **names: str) -> DataFrame:
    """``rows`` with columns of the parent row that ``column`` points at, NULL if there is none."""
    wanted = parent.select(F.col(key).alias("_key"), *[F.col(c).alias(name) for name, c in names.items()])
    return rows.join(wanted, F.col(column) == F.col("_key"), "left").drop("_key")


# What a care record lists, and the fields of each entry in order.
RECORD_LISTS = {
    "care_team": ("id", "pro_nom", "pro_prenom", "role_libelle", "pathologie_code", "date_debut", "date_fin"),
    "appointments": ("id", "date_heure_debut", "date_heure_fin", "type_rdv_libelle", "structure_nom"),
    "documents": ("id", "created_at", "type_doc_libelle", "titre", "uri"),
    "results": ("id", "date_resultat", "type_analyse_libelle", "labo_nom", "resume_texte"),
}


def patient_records(model: Mapping[str, DataFrame]) -> DataFrame:
    """One row per patient of the model with the lists of ``RECORD_LISTS``, each in order of id.

    All entries and the patients' own rows go through one shuffle together.
    """
    links = _named(model["cercle_de_soin"], "professionnel_id", model["professionnel"], "id",
                   pro_nom="nom", pro_prenom="prenom")
    links = _named(links, "role_code", model["tre_role_cercle"], "code", role_libelle="libelle")
    visits = (model["rdv_patient"].distinct()
              .join(model["rendez_vous"], F.col("rdv_id") == F.col("id")))
    visits = _named(visits, "type_rdv_code", model["tre_type_rdv"], "code", type_rdv_libelle="libelle")
    results = _named(model["analyse_resultat"], "type_analyse_code", model["tre_type_analyse"], "code",
                     type_analyse_libelle="libelle")
    entries = {
        "care_team": _named(links, "pathologie_id", model["pathologie"], "id", pathologie_code="code"),
        "appointments": _named(visits, "structure_id", model["structure"], "id", structure_nom="nom"),
        "documents": _named(model["document"], "type_document_code", model["tre_type_doc"], "code",
                            type_doc_libelle="libelle"),
        "results": _named(results, "laboratoire_id", model["structure"], "id", labo_nom="nom"),
    }
    person = ("ins", "nom", "prenom", "date_naissance")
    parts = [model["patient"].select(F.col("id").alias("patient_id"), F.struct(*person).alias("person"))]
    parts += [rows.select("patient_id", F.struct(*RECORD_LISTS[name]).alias(name)) for name, rows in entries.items()]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return (together.groupBy("patient_id")
            .agg(F.any_value("person", True).alias("person"),
                 *[F.array_sort(F.collect_list(name)).alias(name) for name in RECORD_LISTS])
            .filter(F.col("person").isNotNull())
            .select("patient_id", *[f"person.{c}" for c in person], *RECORD_LISTS))


def export_patient_records(model: Mapping[str, DataFrame], store: TableStore, folder: str) -> DataFrame:
    """Write each care record as one JSON object per line to ``folder``, gzipped; returns the stored records."""
    path, records = store.write_read("patient_records", patient_records(model), "export")
    export_json_lines(records, folder, "gzip")
    store.commit("export", {"patient_records": path})
    return records
