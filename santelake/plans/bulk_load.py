"""Loading extracts into the 26 model tables, in one delivery or several.

Tables are written parents first, each child checked against the parents
read back from the store, so lineage stays short and nothing is computed
twice.  Rejected rows and elements go to a quarantine table with their
reason.  One ledger entry written after the last table commits the delivery
and marks it complete: loading the same delivery again does nothing, and a
load stopped before the marker reruns from scratch into fresh folders, so no
row is duplicated.

A later delivery only adds rows.  Whatever is stored stays: a new row with
the id or the business key of a stored one is skipped, a reference may name
a row of any delivery, and the lists of messages and appointments that are
already stored are tried again.

Whole rows are moved as little as can be.  The ids that rows name but no parent
has, and those that stand twice in a feed, are found on ids alone; they are few,
and each table is then checked where it is read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from santelake.catalog import CODE_LISTS, MODEL_SCHEMAS, MODEL_TABLES, VALUE_SET
from santelake.operators.integrity import union_all
from santelake.operators.validate import (QUARANTINE_COLUMNS, REASON, AllBut, Loaded, quarantine,
                                          repeated_ids, unknown_ids)
from santelake.plans import loaders as L
from santelake.plans.audits import references_to
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore, batch_of


def bulk_load_model(spark: SparkSession, extracts_root: str, store_root: str,
                    batch_id: str = "initial") -> DataFrame:
    """Load the model once; returns (table_name, rows_loaded) of the 26 tables."""
    return load_delivery(read_extracts(spark, extracts_root), TableStore(spark, store_root),
                         batch_id)


def load_delivery(db: Mapping[str, DataFrame], store: TableStore, batch_id: str) -> DataFrame:
    """Add a delivery of extracts to the model tables of ``store``, unless it is there.

    A delivery has the code lists and any of the other extracts.
    Returns (table_name, rows_loaded): the rows that the delivery added to each table.
    """
    if not store.is_committed(batch_id):
        paths = write_delivery(db, store, batch_id)
        store.commit(batch_id, paths, appended=list(paths))
    return (store.batch(batch_id).filter(F.col("table_name").isin(*MODEL_TABLES))
            .select("table_name", "rows_loaded"))


def write_delivery(db: Mapping[str, DataFrame], store: TableStore, batch_id: str
                    ) -> dict[str, str]:
    """Write what the delivery adds to each table, and its quarantine; returns the folders."""
    stored = store.snapshot(MODEL_TABLES)
    paths: dict[str, str] = {}
    rejected: list[DataFrame] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        paths[name], written = store.write_read(name, df, batch_id)
        return written

    def stage(name: str, df: DataFrame) -> DataFrame:
        return store.write_read(name, df, batch_id)[1]

    def reject(rows: DataFrame, loaded: Loaded, table: str, id_column: str | None = "id") -> None:
        """Rows that are stored already are no rejects, they were only delivered again."""
        again = "stored:" + ",".join(loaded.identity)
        record = [c for c in rows.columns if not c.startswith("_")]
        rejected.append(quarantine(rows.filter(F.col(REASON) != again), table, record, id_column))

    def with_stored(name: str, new: DataFrame) -> DataFrame:
        return stored[name].unionByName(new) if name in stored else new

    def load(name: str, loaded: Loaded, before: DataFrame | None = None) -> DataFrame:
        """Write the checked rows once, then the table and its rejects from that copy.

        Returns the whole table, earlier deliveries included.
        """
        loaded = loaded.beside(stored.get(name) if before is None else before)
        staged = loaded.staged(lambda df: stage(f"_checked_{name}", df))
        checked[name] = staged.checked
        table = put(name, staged.rows)
        reject(staged.rejected_beside(table), loaded, name)
        return with_stored(name, table)

    checked: dict[str, DataFrame] = {}
    codes_loaded = L.load_code_lists(db["nomenclature"])
    reject(codes_loaded.rejected, codes_loaded, "nomenclature", None)
    listed = stage("_code_lists", codes_loaded.rows)
    codes = L.known_codes(db["nomenclature"])
    for liste in (*CODE_LISTS, VALUE_SET):
        new = listed.filter(F.col("liste") == liste).select(
            "code", *([] if liste == VALUE_SET else ["libelle"]))
        if liste in stored:
            new = new.join(stored[liste].select("code"), "code", "left_anti")
            codes = codes.unionByName(stored[liste].select(F.lit(liste).alias("liste"), "code"),
                                      allowMissingColumns=True)
        put(liste, new)
    codes = codes.dropDuplicates(["liste", "code"])

    def whole(name: str) -> DataFrame:
        """A parent table as of now; one that was never written is empty."""
        if name not in loaded:
            loaded[name] = (stored[name] if name in stored
                            else store.spark.createDataFrame([], MODEL_SCHEMAS[name]))
        return loaded[name]

    def parent(name: str, extract: str) -> L.Parent:
        """A parent table for the checks of the rows that refer to it."""
        named = references_to(db, extract)
        if named is None:
            return whole(name)
        return AllBut(stage(f"_unknown_{name}", unknown_ids(named.select(F.col("ref").alias("id")),
                                                            whole(name))))

    def repeated(extract: str) -> DataFrame:
        return stage(f"_repeated_{extract}", repeated_ids(db[extract]))

    loaded: dict[str, DataFrame] = {}
    if "etablissement" in db:
        etab = db["etablissement"]
        entities = load("entite_juridique", L.load_legal_entities(etab, codes))
        loaded["structure"] = load("structure", L.load_facilities(etab, codes, entities))
    if "professionnel" in db:
        loaded["professionnel"] = load("professionnel",
                                       L.load_practitioners(db["professionnel"], codes))
    if "patient" in db:
        loaded["patient"] = load("patient", L.load_patients(db["patient"]))
    if "pathologie" in db:
        loaded["pathologie"] = load("pathologie", L.load_conditions(db["pathologie"]))
    facilities, practitioners, patients, conditions = (
        parent("structure", "etablissement"), parent("professionnel", "professionnel"),
        parent("patient", "patient"), parent("pathologie", "pathologie"))
    if "situation_exercice" in db:
        load("situation_exercice", L.load_practice_periods(
            db["situation_exercice"], codes, practitioners, facilities))
    if "cercle_de_soin" in db:
        load("cercle_de_soin", L.load_care_teams(
            db["cercle_de_soin"], codes, patients, practitioners, conditions))
    if "rendez_vous" in db:
        appointments = load("rendez_vous", L.load_appointments(
            db["rendez_vous"], codes, facilities))
        participants = L.load_appointment_participants(
            checked["rendez_vous"], appointments, patients, practitioners)
        if "rdv_patient" in stored:
            participants = participants.beside(
                stored["rdv_patient"].select("rdv_id", F.lit("patient").alias("kind"),
                                             F.col("patient_id").alias("participant_id"))
                .union(stored["rdv_professionnel"].select("rdv_id", F.lit("professionnel"),
                                                          "professionnel_id")))
        participants = participants.staged(lambda df: stage("_checked_participants", df))
        for kind in ("patient", "professionnel"):
            reject(participants.rejected.filter(F.col("kind") == kind), participants,
                   f"rdv_{kind}", "rdv_id")
            put(f"rdv_{kind}", participants.rows.filter(F.col("kind") == kind).select(
                "rdv_id", F.col("participant_id").alias(f"{kind}_id")))
    if "document_sante" in db:
        load("document", L.load_documents(db["document_sante"], codes, patients, practitioners,
                                          facilities))
    if "msg_message" in db:
        # The wide feed is read once: threads and recipients come from its checked copy.
        messages = load("message", L.load_messages(
            db["msg_message"], practitioners, patients, repeated("msg_message")))
        feed = checked["message"]
        feed = (feed.join(messages.select("id"), "id", "left_semi") if "message" in stored
                else feed.filter(F.col(REASON).isNull()))
        load("msg_thread", L.threads_of(feed))
        known = stored.get("message_destinataire")
        load("message_destinataire", L.check_recipients(feed, practitioners, patients),
             None if known is None else known.withColumn("_target", L.recipient_target()))
    if "analyse_resultat" in db:
        load("analyse_resultat", L.load_lab_results(
            db["analyse_resultat"], codes, patients, practitioners, facilities,
            repeated("analyse_resultat")))
    if "alerte" in db:
        load("alerte", L.load_alerts(db["alerte"], practitioners, facilities))

    all_rejected = rejected[0]
    for frame in rejected[1:]:
        all_rejected = all_rejected.unionByName(frame)
    paths["_quarantine"] = store.write("_quarantine", all_rejected.select(
        *QUARANTINE_COLUMNS, F.lit(batch_id).alias("batch_id")), batch_id)
    return paths


def rows_by_delivery(store: TableStore) -> DataFrame:
    """(table_name, row_id, batch_id) of every row in the model tables that have an id."""
    with_id = [name for name in MODEL_TABLES
               if name not in (*CODE_LISTS, VALUE_SET, "rdv_patient", "rdv_professionnel")]
    return union_all([
        store.spark.read.schema("id bigint").parquet(path).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit(batch_of(path)).alias("batch_id"))
        for name, paths in store.current_paths(with_id).items() for path in paths])


def quarantine_summary(spark: SparkSession, store_root: str, batch_id: str = "initial"
                       ) -> DataFrame:
    """Rejected rows of a committed bulk load, counted by model table and reason.

    Reasons are the first rule a row broke, such as ``not_null:nom``,
    ``foreign_key:patient_id`` or ``duplicate:rpps``.
    """
    store = TableStore(spark, store_root)
    path = store.batch(batch_id).filter(F.col("table_name") == "_quarantine").first()["path"]
    return (spark.read.parquet(path).groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))
