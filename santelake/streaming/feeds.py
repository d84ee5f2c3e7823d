"""Structured Streaming jobs over the extracts read as file streams.

Progress lives in a checkpoint folder, and every micro-batch writes its
output to the versioned store and commits it under the batch's id.  A batch
replayed after a stop finds its commit and does nothing, so restarts never
lose or double-count rows.  Late rows are never dropped: no watermark
bounds the state, which is why new streams keep it in the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from santelake.catalog import ALERT_TYPES, EXTRACT_SCHEMAS, MODEL_SCHEMAS
from santelake.functions.json_payload import json_object
from santelake.operators.ids import assign_ids
from santelake.operators.validate import REASON, quarantine
from santelake.operators.writes import apply_defaults
from santelake.plans import loaders as L
from santelake.plans.analytics import results_named
from santelake.plans.model import ModelChain
from santelake.session import DEFAULT_CONF
from santelake.sources.store import TableStore

# What one micro-batch reads at most, unless a single file is larger.
BATCH_BYTES = 512 * 1024 ** 2


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_extract(spark: SparkSession, root: str, name: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """An extract read as a stream of its files, in file order.

    Every batch has a fixed cost, so a batch takes as many files as fit in
    ``BATCH_BYTES``, or ``files_per_batch`` files if given.  An extract stored
    as one file is streamed from its folder, filtered to that file's name.
    """
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None
             else ("maxFilesPerTrigger", files_per_batch))
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name]).option(*limit)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session is set to."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(query_df: DataFrame, store: TableStore, write_batch, output_mode: str) -> None:
    """Run to the end of the input; appended batches add to their tables, others replace them."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:012d}"
        if store.is_committed(tag):
            return
        paths = write_batch(batch, tag)
        store.commit(tag, paths, appended=list(paths) if output_mode == "append" else ())

    with _state_on_disk(store.spark):
        query = (query_df.writeStream.outputMode(output_mode)
                 .option("checkpointLocation", f"{store.root}/_checkpoint")
                 .foreachBatch(on_batch)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Running counts
# ---------------------------------------------------------------------------

def unread_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per targeted practitioner: distinct alerts and those unread (omitted = unread)."""
    unread = (~F.coalesce(F.col("lu"), F.lit(False))).cast("long")
    return (alerts.filter(F.col("cible_pro_id").isNotNull())
            .dropDuplicates(["id"])
            .groupBy("cible_pro_id")
            .agg(F.sum(unread).alias("n_unread"), F.count(F.lit(1)).alias("n_total")))


def lab_results_per_lab_day(results: DataFrame) -> DataFrame:
    """Distinct result ids per laboratory and result day."""
    return (results.filter(F.col("laboratoire_id").isNotNull()
                           & F.col("date_resultat").isNotNull())
            .dropDuplicates(["id"])
            .groupBy("laboratoire_id", "date_resultat")
            .agg(F.count(F.lit(1)).alias("n_results")))


def run_running_count(stream: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Run a streaming aggregate to the end of its input; returns the latest result.

    Each micro-batch emits the complete result, committed as a new version.
    """
    def write(batch: DataFrame, tag: str) -> dict[str, str]:
        return {name: store.write(name, batch, tag)}

    _run(stream, store, write, "complete")
    return store.read(name)


def stream_unread_alerts(spark: SparkSession, root: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, work)
    stream = unread_alert_counts(stream_extract(spark, root, "alerte", files_per_batch))
    return run_running_count(stream, store, "unread_alerts")


def stream_lab_results_per_lab_day(spark: SparkSession, root: str, work: str,
                                   files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, work)
    stream = lab_results_per_lab_day(stream_extract(spark, root, "analyse_resultat", files_per_batch))
    return run_running_count(stream, store, "lab_results_per_lab_day")


# ---------------------------------------------------------------------------
# Continuous loading of the message feed
# ---------------------------------------------------------------------------

def stream_load_messages(spark: SparkSession, root: str, work: str,
                         practitioners: DataFrame, patients: DataFrame,
                         files_per_batch: int | None = None) -> DataFrame:
    """Load the message feed continuously into message, thread and recipient tables.

    ``practitioners`` and ``patients`` are the loaded parents; they are
    written once to the store so every batch checks against the same rows.
    The stream drops repeated message ids with Spark's checkpointed
    deduplication state, so a re-delivery never creates a second row
    whichever batch it falls in, and each batch only sees new ids.

    Messages are appended batch by batch.  Which message describes a thread and
    which recipient row wins can change with every later message, so those two
    tables are replaced at the end of each run.
    """
    store = TableStore(spark, work)
    if not store.is_committed("parents"):
        store.commit("parents", {"professionnel": store.write("professionnel", practitioners),
                                 "patient": store.write("patient", patients)})
    pros, pats = store.read("professionnel"), store.read("patient")

    def write(batch: DataFrame, tag: str) -> dict[str, str]:
        checked = L.load_messages(batch, pros, pats).staged(
            lambda df: store.write_read("_checked_message", df, tag)[1])
        loaded = checked.checked.filter(F.col(REASON).isNull()).drop(REASON)
        return {"message": store.write("message", checked.rows, tag),
                "_loaded_feed": store.write("_loaded_feed", loaded, tag),
                "_rejected_messages": store.write("_rejected_messages", quarantine(
                    checked.rejected, "message", batch.columns), tag)}

    feed = stream_extract(spark, root, "msg_message", files_per_batch).dropDuplicates(["id"])
    _run(feed, store, write, "append")
    _write_message_parts(store, pros, pats)
    return store.read("message")


def _write_message_parts(store: TableStore, practitioners: DataFrame, patients: DataFrame) -> None:
    """Replace the thread and recipient tables by those of all messages loaded so far."""
    feed = store.read("_loaded_feed")
    recipients = L.check_recipients(feed, practitioners, patients).staged(
        lambda df: store.write_read("_checked_recipients", df)[1])
    path, rows = store.write_read("message_destinataire", recipients.rows)
    rejected = quarantine(recipients.rejected_beside(rows), "message_destinataire",
                          L.RECIPIENT_COLUMNS)
    store.commit("message-parts", {
        "msg_thread": store.write("msg_thread", L.threads_of(feed).rows),
        "message_destinataire": path,
        "_quarantine": store.write("_quarantine",
                                   store.read("_rejected_messages").unionByName(rejected))})


# ---------------------------------------------------------------------------
# Alerts about lab results
# ---------------------------------------------------------------------------

RESULT_ALERT = "resultat_id long, cible_pro_id long, patient string, analyse string, id long"


def stream_result_alerts(spark: SparkSession, root: str, work: str, model: ModelChain,
                         files_per_batch: int | None = None) -> DataFrame:
    """Alert the prescriber of each lab result that no stored alert names, as results arrive.

    The loaded parents and alerts of ``model`` are written once to the store.
    New alerts are appended to its ``alerte`` table, unread and with the next
    free ids; a result delivered again raises none.  Returns (resultat_id,
    cible_pro_id, patient, analyse) of the alerts raised so far.
    """
    store = TableStore(spark, work)
    if not store.is_committed("model"):
        path, alerts = store.write_read("alerte", model.alerts.rows)
        store.commit("model", {
            "alerte": path, "_named": store.write("_named", results_named(alerts)),
            "result_alert": store.write("result_alert", spark.createDataFrame([], RESULT_ALERT)),
            **{name: store.write(name, rows) for name, rows in (
                ("codes", model.known_codes), ("patient", model.patients.rows),
                ("professionnel", model.practitioners.rows), ("structure", model.facilities.rows))}})
    parents = [store.read(name) for name in ("codes", "patient", "professionnel", "structure")]
    patients, named = parents[1], store.read("_named")

    def write(batch: DataFrame, tag: str) -> dict[str, str]:
        results = L.load_lab_results(batch, *parents).rows.filter("prescripteur_id IS NOT NULL")
        missing = (results.join(named, F.col("id") == F.col("resultat_id"), "left_anti")
                   .select(F.col("id").alias("resultat_id"), F.col("prescripteur_id").alias("cible_pro_id"),
                           "patient_id", F.col("type_analyse_code").alias("analyse"))
                   .join(patients.select(F.col("id").alias("patient_id"), F.col("nom").alias("patient")),
                         "patient_id")
                   .select("resultat_id", "cible_pro_id", "patient", "analyse"))
        _, missing = store.write_read("_missing_alerts", missing, tag)
        last = store.read("alerte").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        path, raised = store.write_read("result_alert", assign_ids(missing, ["resultat_id"], last, "id"), tag)
        alerts = raised.select("id", F.lit(ALERT_TYPES[0]).alias("type_code"), "cible_pro_id", json_object(
            patient=F.col("patient"), analyse=F.col("analyse"), resultat_id=F.col("resultat_id"))
            .alias("payload_json"))
        now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        return {"result_alert": path, "alerte": store.write(
            "alerte", apply_defaults(alerts, "alerte", now, MODEL_SCHEMAS["alerte"]), tag)}

    _run(stream_extract(spark, root, "analyse_resultat", files_per_batch).dropDuplicates(["id"]),
         store, write, "append")
    return store.read("result_alert").drop("id")
