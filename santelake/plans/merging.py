"""Merging patient rows that stand for one person."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.operators.integrity import union_all
from santelake.sources.store import TableStore


def same_person(patient: DataFrame) -> DataFrame:
    """(old_id, new_id) of each patient row to merge: new_id is the smallest id of the person.

    Rows are one person if their identity numbers are equal without spaces; an
    absent or blank number matches nothing.
    """
    number = F.replace("ins", F.lit(" "), F.lit(""))
    known = patient.select("id", number.alias("number")).filter(F.col("number") != "")
    first = (known.groupBy("number").agg(F.min("id").alias("new_id"), F.max("id").alias("last"))
             .filter("new_id < last").drop("last"))
    return (known.join(first, "number").filter("id > new_id")
            .select(F.col("id").alias("old_id"), "new_id").distinct())


def repoint(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with merged ids in ``column`` replaced, and ``_old``, the id that stood there."""
    return (df.join(merged, F.col(column) == F.col("old_id"), "left")
            .withColumns({column: F.coalesce("new_id", column), "_old": F.col("old_id"), "_new": F.col("new_id")})
            .select(*df.columns, "_old", "_new"))


def repoint_list(df: DataFrame, column: str, merged: DataFrame, ids: Column,
                 replace: Callable[[Column, Column], Column]) -> DataFrame:
    """``df`` with merged ids inside the list ``column`` replaced, and ``_merged``, a map of them.

    ``ids`` gives the ids in the list, and ``replace`` the element for (element, map).
    Only lists that name a merged patient are looked at again; rows are told
    apart by their content, so neither a missing nor a repeated id matters.
    """
    keyed = df.withColumn("_row", F.xxhash64("id", column))
    hits = (keyed.select("_row", F.explode(F.array_distinct(ids)).alias("old_id")).join(merged, "old_id")
            .groupBy("_row").agg(F.map_from_entries(F.collect_set(F.struct("old_id", "new_id"))).alias("_merged")))
    changed = F.transform(column, lambda e: replace(e, F.col("_merged")))
    return (keyed.join(hits, "_row", "left")
            .withColumn(column, F.when(F.col("_merged").isNull(), F.col(column)).otherwise(changed))
            .select(*df.columns, "_merged"))


def _survivor(old: Column, merged: Column) -> Column:
    return F.coalesce(F.try_element_at(merged, F.coalesce(old, F.lit(-1))), old)


def merge_patients(db: Mapping[str, DataFrame], store: TableStore, batch_id: str = "merge") -> DataFrame:
    """Merge patient rows of one person and repoint every row that refers to them.

    Writes new versions of the six extracts that hold patients, all committed at
    once.  Returns (table_name, row_id, old_id, new_id, action): a 'merge' for each
    merged row and a 'repoint' for each reference to it.  Alert payloads stay.
    """
    _, merged = store.write_read("_merged", same_person(db["patient"]), batch_id)
    paths = {"patient": store.write("patient", db["patient"].join(
        merged, F.col("id") == F.col("old_id"), "left_anti"), batch_id)}
    done = [merged.select(F.lit("patient").alias("table_name"), F.col("old_id").alias("row_id"),
                          "old_id", "new_id", F.lit("merge").alias("action"))]

    def put(name: str, df: DataFrame) -> DataFrame:
        """Write the repointed rows with their old ids once, then the table from that copy."""
        _, marked = store.write_read(f"_repointed_{name}", df, batch_id)
        paths[name] = store.write(name, marked.select(*db[name].columns), batch_id)
        return marked

    def report(table: str, rows: DataFrame, row_id: str = "id") -> None:
        done.append(rows.filter(F.col("_old").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"),
            F.col("_old").alias("old_id"), F.col("_new").alias("new_id"), F.lit("repoint").alias("action")))

    def entries(rows: DataFrame, *columns: str | Column) -> DataFrame:
        return rows.select(*columns, F.explode("_merged").alias("_old", "_new"))

    for name, table in (("cercle_de_soin", "cercle_de_soin"), ("document_sante", "document"),
                        ("analyse_resultat", "analyse_resultat")):
        report(table, put(name, repoint(db[name], "patient_id", merged)))
    appointments = repoint_list(db["rendez_vous"], "patient_ids", merged, F.col("patient_ids"), _survivor)
    once = F.when(F.col("_merged").isNull(), F.col("patient_ids")).otherwise(F.array_distinct("patient_ids"))
    report("rdv_patient", entries(put("rendez_vous", appointments.withColumn("patient_ids", once)), "id"))

    sent = repoint(db["msg_message"], "sender_patient_id", merged)
    before = F.transform("destinataires", lambda e: F.struct(e["id"].alias("id"), e["patient_id"].alias("patient_id")))
    feed = put("msg_message", repoint_list(
        sent.withColumn("_before", before), "destinataires", merged, F.transform(
            "destinataires", lambda e: e["patient_id"]),
        lambda e, ids: e.withField("patient_id", _survivor(e["patient_id"], ids))))
    report("message", feed)
    named = (feed.filter(F.col("_merged").isNotNull()).select(F.explode("_before").alias("e"), "_merged")
             .select("e.id", F.col("e.patient_id").alias("_old"),
                     F.try_element_at("_merged", F.coalesce("e.patient_id", F.lit(-1))).alias("_new")))
    report("message_destinataire", named.filter(F.col("_new").isNotNull()))
    paths["_merge_report"] = store.write("_merge_report", union_all(done).distinct(), batch_id)
    store.commit(batch_id, paths)
    return store.read("_merge_report")
