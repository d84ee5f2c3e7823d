"""Streams restart after a stop without losing or double counting rows."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from santelake import jobs
from santelake.plans.model import ModelChain
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore
from santelake.streaming import feeds as ST


def _split(src_root: str, name: str, dst: str, parts: int, written: int | None = None):
    """Copy an extract into ``parts`` files named in arrival order.

    Only the first ``written`` files are written now; the returned function
    writes the rest, as files that arrive later.
    """
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)

    def write(first: int, last: int) -> None:
        for i in range(first, last):
            pq.write_table(table.slice(i * size, size),
                           os.path.join(folder, f"part-{i:03d}.parquet"))

    now = parts if written is None else written
    write(0, now)
    return lambda: write(now, parts)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unread_alerts_restart(spark, medium, scratch):
    source = os.path.join(scratch, "source")
    arrive_later = _split(medium, "alerte", source, 3, written=2)
    work = os.path.join(scratch, "work")
    ST.stream_unread_alerts(spark, source, work, files_per_batch=1)
    arrive_later()
    final = ST.stream_unread_alerts(spark, source, work, files_per_batch=1)
    expected = jobs.stream_unread_alerts(spark, medium)
    assert _rows(final) == _rows(expected)


def test_lab_results_redeliveries_counted_once(spark, odd, scratch):
    source = os.path.join(scratch, "source")
    _split(odd, "analyse_resultat", source, 4)
    final = ST.stream_lab_results_per_lab_day(spark, source, os.path.join(scratch, "work"), files_per_batch=1)
    expected = (read_extracts(spark, odd)["analyse_resultat"]
                .filter(F.col("laboratoire_id").isNotNull() & F.col("date_resultat").isNotNull())
                .groupBy("laboratoire_id", "date_resultat")
                .agg(F.count_distinct("id").alias("n_results")))
    assert _rows(final) == _rows(expected)


def _batches(spark, work: str) -> int:
    return TableStore(spark, work).ledger().filter("batch_id LIKE 'stream-%'").select("batch_id").distinct().count()


def test_small_files_of_results_are_counted_in_one_batch(spark, odd, scratch):
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    _split(odd, "analyse_resultat", source, 4)
    ST.stream_lab_results_per_lab_day(spark, source, work)
    assert _batches(spark, work) == 1


def test_stream_load_messages_equals_batch_load(spark, odd, scratch):
    source = os.path.join(scratch, "source")
    arrive_later = _split(odd, "msg_message", source, 4, written=3)
    chain = ModelChain(read_extracts(spark, odd))
    work = os.path.join(scratch, "work")
    ST.stream_load_messages(spark, source, work, chain.practitioners.rows, chain.patients.rows,
                            files_per_batch=1)
    arrive_later()
    messages = ST.stream_load_messages(spark, source, work, chain.practitioners.rows,
                                       chain.patients.rows, files_per_batch=1)
    store = TableStore(spark, work)
    assert _rows(messages) == _rows(chain.messages.rows)
    assert _rows(store.read("msg_thread")) == _rows(chain.threads.rows)
    assert _rows(store.read("message_destinataire")) == _rows(chain.recipients.rows)


def _named_result(payload: str) -> int | None:
    value = json.loads(payload)
    named = value.get("resultat_id") if isinstance(value, dict) else None
    return named if type(named) is int else None


def test_result_alerts_are_raised_once_for_each_unnamed_result(spark, odd, scratch):
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    arrive_later = _split(odd, "analyse_resultat", source, 4, written=2)
    model = ModelChain(read_extracts(spark, odd))
    ST.stream_result_alerts(spark, source, work, model, files_per_batch=1)
    arrive_later()
    raised = ST.stream_result_alerts(spark, source, work, model, files_per_batch=1).collect()
    known = model.alerts.rows.collect()
    named = {_named_result(a.payload_json) for a in known}
    names = {p.id: p.nom for p in model.patients.rows.collect()}
    expected = {(r.id, r.prescripteur_id, names[r.patient_id], r.type_analyse_code)
                for r in model.lab_results.rows.collect() if r.prescripteur_id is not None and r.id not in named}
    assert set(map(tuple, raised)) == expected and len(raised) == len(expected)

    alerts = TableStore(spark, work).read("alerte").collect()
    assert len({a.id for a in alerts}) == len(alerts) == len(known) + len(raised)
    old = {a.id for a in known}
    written = {(p["resultat_id"], a.cible_pro_id, p["patient"], p["analyse"]) for a in alerts if a.id not in old
               for p in [json.loads(a.payload_json)] if a.type_code == "ANALYSE_RESULTAT" and a.lu is False}
    assert written == expected
