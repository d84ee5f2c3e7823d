"""A second try for rejected rows whose codes or roles are only misspelt.

A value that matches one allowed value but for case and outer spaces becomes
that value.  The rejected rows and lists then are one more delivery to the
stored model, so they load by the usual rules and stored rows never change.
Rows that had waited for a repaired one load with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.catalog import (ALERT_TYPES, CODE_LISTS, CODE_REFS, MODEL_SCHEMAS, MODEL_TABLES,
                               RECIPIENT_ROLES, SENDER_ROLES, VALUE_SET, row_key)
from santelake.operators.integrity import union_all
from santelake.plans import loaders as L
from santelake.plans.bulk_load import write_delivery
from santelake.sources.store import TableStore

# The extract that each model table's rows come from, where the names differ.
EXTRACT_OF = {"entite_juridique": "etablissement", "structure": "etablissement",
              "rdv_patient": "rendez_vous", "rdv_professionnel": "rendez_vous",
              "document": "document_sante", "message": "msg_message",
              "message_destinataire": "msg_message"}
PARTICIPANTS = ("rdv_patient", "rdv_professionnel")
# What tells rows apart in the quarantine: a list element also by its member, the participant or the message.
ROW = ("table_name", "row_id", "member")


def repair_rejects(db: Mapping[str, DataFrame], store: TableStore, batch_id: str = "repair") -> DataFrame:
    """Repair and load what earlier deliveries of the extracts ``db`` left in quarantine.

    The rows that still fail make up the new quarantine.  Returns
    (table_name, row_id, participant_id) of each row added to the model;
    repeating the batch adds nothing.
    """
    if not store.is_committed(batch_id):
        before = _with_member(store.read("_quarantine"))
        paths = write_delivery(_rejected(respelt(db), before), store, batch_id)
        again = _with_member(store.spark.read.parquet(paths["_quarantine"]))
        settled = _added(store, paths).unionByName(again.select(*ROW)).distinct()
        theirs = [settled[c].alias(f"_{c}") for c in ROW]
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW])
        waiting = before.join(settled.select(*theirs), same, "left_anti")
        paths["_quarantine"] = store.write("_quarantine", again.unionByName(waiting).drop("member"), batch_id)
        store.commit(batch_id, paths, appended=[name for name in paths if name != "_quarantine"])
    paths = {row["table_name"]: row["path"] for row in store.batch(batch_id).collect()}
    return _added(store, paths).select("table_name", "row_id", F.when(
        F.col("table_name").isin(*PARTICIPANTS), F.col("member")).alias("participant_id"))


def _folded(value: Column) -> Column:
    """The value without outer spaces, its ASCII letters in lower case."""
    return F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)


def _one_of(value: Column, allowed: Sequence[str]) -> Column:
    """The allowed word that the value spells, else the value; the words differ by more than case."""
    return F.coalesce(*[F.when(_folded(value) == word.lower(), F.lit(word)) for word in allowed], value)


def _with_code(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Codes in ``column`` that spell exactly one known code become that code."""
    spelt = (codes.groupBy(_folded(F.col("id")).alias("_spelling"))
             .agg(F.min("id").alias("_code"), F.count(F.lit(1)).alias("_n")).filter("_n = 1"))
    return (df.join(spelt, _folded(F.col(column)) == F.col("_spelling"), "left")
            .withColumn(column, F.coalesce("_code", column)).select(*df.columns))


def respelt(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The extracts with misspelt codes, roles and alert types repaired."""
    out = dict(db)
    codes = L.known_codes(db["nomenclature"])
    for table, column, liste in CODE_REFS:
        out[table] = _with_code(out[table], column, L.code_keys(codes, liste))
    out["msg_message"] = out["msg_message"].withColumns({
        "sender_role": _one_of(F.col("sender_role"), SENDER_ROLES),
        "destinataires": F.transform("destinataires", lambda e: e.withField(
            "role", _one_of(e["role"], RECIPIENT_ROLES)))})
    out["alerte"] = out["alerte"].withColumn("type_code", _one_of(F.col("type_code"), ALERT_TYPES))
    return out


def _with_member(quarantined: DataFrame) -> DataFrame:
    """The quarantine with ``member`` for rejected list elements."""
    field = F.when(F.col("table_name").isin(*PARTICIPANTS), F.get_json_object("record", "$.participant_id"))
    field = field.when(F.col("table_name") == "message_destinataire", F.get_json_object("record", "$.message_id"))
    return quarantined.withColumn("member", field.cast("long"))


def _rejected(db: Mapping[str, DataFrame], quarantined: DataFrame) -> dict[str, DataFrame]:
    """The extract rows that were rejected, whole or in part, and the code lists."""
    out = {"nomenclature": db["nomenclature"]}
    for name in db:
        if name == "nomenclature":
            continue
        tables = [t for t in MODEL_TABLES if EXTRACT_OF.get(t, t) == name and t != "entite_juridique"]
        of_element = F.col("table_name") == "message_destinataire"
        ids = (quarantined.filter(F.col("table_name").isin(*tables))
               .select(F.when(of_element, F.col("member")).otherwise(F.col("row_id")).alias("_id")))
        if name == "etablissement":
            # A rejected legal entity is described by all of its facilities.
            entities = quarantined.filter("table_name = 'entite_juridique'").select("row_id")
            ids = ids.union(db[name].join(entities, F.col("entite_juridique_id") == F.col("row_id"), "left_semi")
                            .select("id"))
        out[name] = db[name].join(ids.distinct(), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return out


def _added(store: TableStore, paths: Mapping[str, str]) -> DataFrame:
    """The written rows of all model tables but the code lists, named as in the quarantine."""
    frames = []
    for table in MODEL_TABLES:
        if table in (*CODE_LISTS, VALUE_SET) or table not in paths:
            continue
        member = "message_id" if table == "message_destinataire" else (*row_key(table), None)[1]
        rows = store.spark.read.schema(MODEL_SCHEMAS[table]).parquet(paths[table])
        frames.append(rows.select(F.lit(table).alias("table_name"), F.col(row_key(table)[0]).alias("row_id"),
                                  (F.col(member) if member else F.lit(None).cast("long")).alias("member")))
    return union_all(frames)
