"""Deletes over the model, with the model's delete actions.

The extracts are first shaped as the model's tables (bridges and recipients
become rows of their own), then a cohort is deleted through
``operators.delete``.  The report is written first and every new table
version is derived from the written report, so the propagation runs once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.catalog import CODE_LISTS, MODEL_TABLES, VALUE_SET, VALUE_SET_OF
from santelake.operators.delete import apply_deletes, propagate, report
from santelake.operators.integrity import union_all
from santelake.plans.audits import recipient_elements
from santelake.plans.loaders import MESSAGE_COLUMNS, RDV_COLUMNS
from santelake.sources.store import TableStore


def model_frames(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The model's tables shaped from the extracts, without validation."""
    etab, rdv, feed = db["etablissement"], db["rendez_vous"], db["msg_message"]
    entities = (etab.filter(F.col("entite_juridique_id").isNotNull())
                .groupBy("entite_juridique_id")
                .agg(F.min(F.struct("id", "ej_siret", "ej_raison_sociale", "ej_type_code"))
                     .alias("f"))
                .select(F.col("entite_juridique_id").alias("id"),
                        F.col("f.ej_siret").alias("siret"),
                        F.col("f.ej_raison_sociale").alias("raison_sociale"),
                        F.col("f.ej_type_code").alias("type_code")))
    threads = (feed.groupBy("thread_id")
               .agg(F.min(F.struct("id", "thread_sujet", "thread_created_at")).alias("f"))
               .select(F.col("thread_id").alias("id"), F.col("f.thread_sujet").alias("sujet"),
                       F.col("f.thread_created_at").alias("created_at")))
    return {
        "entite_juridique": entities,
        "structure": etab,
        "professionnel": db["professionnel"],
        "patient": db["patient"],
        "pathologie": db["pathologie"],
        "situation_exercice": db["situation_exercice"],
        "cercle_de_soin": db["cercle_de_soin"],
        "rendez_vous": rdv.select(*RDV_COLUMNS),
        "rdv_patient": rdv.select(F.col("id").alias("rdv_id"),
                                  F.explode(F.array_distinct("patient_ids")).alias("patient_id")),
        "rdv_professionnel": rdv.select(
            F.col("id").alias("rdv_id"),
            F.explode(F.array_distinct("professionnel_ids")).alias("professionnel_id")),
        "document": db["document_sante"],
        "msg_thread": threads,
        "message": feed.select(*MESSAGE_COLUMNS),
        "message_destinataire": recipient_elements(feed).select(
            "id", "message_id", "role", "pro_id", "patient_id", "lu"),
        "analyse_resultat": db["analyse_resultat"],
        "alerte": db["alerte"],
    }


def _deleted(store: TableStore, frames: Mapping[str, DataFrame], cohorts: Mapping[str, DataFrame],
             batch_id: str) -> tuple[DataFrame, dict[str, str]]:
    """The rows affected by deleting ``cohorts``, and the new version of each table touched.

    The affected rows are stored by table, so that a join with few of them is seen to be small.
    """
    found = union_all([propagate(frames, table, ids) for table, ids in cohorts.items()])
    path = store.write("_delete_affected", found, batch_id, ("action", "table_name"))
    affected = store.spark.read.schema(found.schema).parquet(path)
    parts = affected.select("action", "table_name").distinct().collect()
    removed = {row["table_name"]: store.spark.read.parquet(f"{path}/action=delete/table_name={row['table_name']}")
               for row in parts if row["action"] == "delete"}
    new = apply_deletes(frames, {row["table_name"] for row in parts}, removed)
    return affected, {name: store.write(name, df, batch_id) for name, df in new.items()}


def delete_cascade(db: Mapping[str, DataFrame], table: str, cohort: DataFrame,
                   store: TableStore, batch_id: str = "delete") -> DataFrame:
    """Delete ``cohort`` (ids) from ``table``; write the new table versions.

    Returns the report read back from the store.
    """
    affected, paths = _deleted(store, model_frames(db), {table: cohort}, batch_id)
    paths["_delete_report"] = store.write("_delete_report", report(affected), batch_id)
    store.commit(batch_id, paths)
    return store.spark.read.parquet(paths["_delete_report"])


def delete_from_store(store: TableStore, cohorts: Mapping[str, DataFrame], batch_id: str = "delete"
                      ) -> DataFrame:
    """Delete rows (ids by table) from the stored model, with all that depends on them.

    New versions of every table touched are committed at once, so readers see all of
    the deletion or none.  Returns one row (table_name, row_id, participant_id, action) per
    affected row; one that is to be deleted and to lose a reference is deleted.
    """
    frames = store.snapshot([name for name in MODEL_TABLES if name not in (*CODE_LISTS, VALUE_SET)])
    affected, paths = _deleted(store, frames, cohorts, batch_id)
    paths["_delete_report"] = store.write("_delete_report", affected.groupBy(
        "table_name", "row_id", "participant_id").agg(F.min("action").alias("action")), batch_id)
    store.commit(batch_id, paths)
    return store.read("_delete_report")


# --- cohorts ---------------------------------------------------------------

def patients_born_before(patient: DataFrame, day: str) -> DataFrame:
    return patient.filter(F.col("date_naissance") < F.lit(day).cast("date")).select("id")


def practitioners_with_profession(professionnel: DataFrame, code: str) -> DataFrame:
    return professionnel.filter(F.col("profession_code") == code).select("id")


def facilities_without_entity(etablissement: DataFrame) -> DataFrame:
    return etablissement.filter(F.col("entite_juridique_id").isNull()).select("id")


def threads_created_before(feed: DataFrame, instant: Column) -> DataFrame:
    return (feed.filter(F.col("thread_created_at") < instant)
            .select(F.col("thread_id").alias("id")).distinct())


def conditions_with_prefix(pathologie: DataFrame, prefix: str) -> DataFrame:
    return pathologie.filter(F.col("code").startswith(prefix)).select("id")


def entities_of_type(etablissement: DataFrame, type_code: str) -> DataFrame:
    return (etablissement.filter((F.col("ej_type_code") == type_code)
                                 & F.col("entite_juridique_id").isNotNull())
            .select(F.col("entite_juridique_id").alias("id")).distinct())


# --- codes still in use ----------------------------------------------------

def delete_blockers(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per code of each code list, the rows that use it and so block its deletion."""
    uses = {
        "etablissement": [("type_identifiant_code", "tre_type_identifiant_structure"),
                          ("ej_type_code", "tre_type_entite_juridique")],
        "professionnel": [("profession_code", "tre_profession"),
                          ("diplome_code", "tre_diplome")],
        "situation_exercice": [("mode_exercice_code", "tre_mode_exercice")],
        "cercle_de_soin": [("role_code", "tre_role_cercle")],
        "rendez_vous": [("type_rdv_code", "tre_type_rdv")],
        "document_sante": [("type_document_code", "tre_type_doc")],
        "analyse_resultat": [("type_analyse_code", "tre_type_analyse")],
    }
    codes = db["nomenclature"]
    frames = [codes.filter(F.col("liste") == VALUE_SET)
              .select(F.lit(VALUE_SET_OF).alias("liste"), "code")]
    for table, columns in uses.items():
        for column, liste in columns:
            frames.append(db[table].filter(F.col(column).isNotNull())
                          .select(F.lit(liste).alias("liste"), F.col(column).alias("code")))
    refs = frames[0]
    for frame in frames[1:]:
        refs = refs.unionByName(frame)
    counts = refs.groupBy("liste", "code").agg(F.count(F.lit(1)).alias("n"))
    listed = codes.filter(F.col("liste") != VALUE_SET).select("liste", "code")
    return (listed.join(counts, ["liste", "code"], "left")
            .select("liste", "code", F.coalesce("n", F.lit(0)).cast("long").alias("blocking_rows"))
            .withColumn("blocked", F.col("blocking_rows") > 0))
