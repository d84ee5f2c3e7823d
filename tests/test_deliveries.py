"""Loading in several deliveries, and which recipients load, on written-out rows."""

from __future__ import annotations

import pytest

from santelake.operators.validate import REASON
from santelake.plans.bulk_load import load_delivery, rows_by_delivery
from santelake.plans.model import ModelChain
from santelake.sources.store import TableStore
from tests.extracts import DAY, NOON, made_up_extracts, message, patient, practitioner, to_practitioner


def _recipients(spark, messages):
    db = made_up_extracts(spark, msg_message=messages, professionnel=[practitioner(n) for n in range(1, 5)])
    loaded = ModelChain(db).recipients
    kept = {(r.id, r.message_id, r.pro_id) for r in loaded.rows.collect()}
    lost = sorted((r.id, r.message_id, r.pro_id, r[REASON]) for r in loaded.rejected.collect())
    return kept, lost


def test_an_id_is_settled_before_its_target(spark):
    # Recipient 10 stays with message 1, so 11 is the only one left for its target in message 2.
    kept, lost = _recipients(spark, [message(1, [to_practitioner(10, 1)]),
                                     message(2, [to_practitioner(10, 2), to_practitioner(11, 2)])])
    assert kept == {(10, 1, 1), (11, 2, 2)}
    assert lost == [(10, 2, 2, "duplicate:id")]


def test_the_first_in_the_list_wins_within_a_message(spark):
    kept, lost = _recipients(spark, [message(1, [to_practitioner(10, 3), to_practitioner(10, 1),
                                                 to_practitioner(12, 4), to_practitioner(11, 4)])])
    assert kept == {(10, 1, 3), (11, 1, 4)}
    assert lost == [(10, 1, 1, "duplicate:id"), (12, 1, 4, "duplicate:message_id,role,_target")]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def deliveries(spark):
    """Two made-up deliveries; the second repeats the first and adds rows and parents."""
    meeting = (1, None, "C", NOON, NOON.replace(hour=13), None, None)
    link = (5, 2, 1, 7, "C", DAY, None)
    first = made_up_extracts(
        spark, professionnel=[practitioner(1)], patient=[patient(8, "ins"), patient(9, name=None)], pathologie=[(7, "P", "label")],
        cercle_de_soin=[link], rendez_vous=[(*meeting, [2, 8], [1])],
        msg_message=[message(4, [to_practitioner(10, 1), to_practitioner(11, 2)])])
    second = made_up_extracts(
        spark, professionnel=[practitioner(1, "changed"), practitioner(2), practitioner(3, "r1")],
        patient=[patient(2), patient(3, "ins"), patient(8, "other"), patient(9)], pathologie=[(7, "P", "label")],
        cercle_de_soin=[link, (4, *link[1:])], rendez_vous=[(*meeting, [2, 8], [1])],
        msg_message=[message(3, [to_practitioner(11, 1)]),
                     message(4, [to_practitioner(10, 1), to_practitioner(11, 2), to_practitioner(12, 1)])])
    return first, second


def test_a_second_delivery_adds_only_what_is_new(spark, scratch, deliveries):
    store = TableStore(spark, scratch)
    first, second = deliveries
    load_delivery(first, store, "first")
    store.write("patient", second["patient"], "second")  # a load that stopped before its marker
    load_delivery(second, store, "second")
    found = {}
    for table, row, batch in rows_by_delivery(store).collect():
        found.setdefault((table, batch), []).append(row)
    assert {key: sorted(rows) for key, rows in found.items()} == {
        ("professionnel", "first"): [1],
        ("professionnel", "second"): [2],  # 3 has the number of a stored row
        ("patient", "first"): [8], ("pathologie", "first"): [7],
        ("patient", "second"): [2, 9],  # 9 had no name at first; 3 has the identity number of 8
        ("cercle_de_soin", "second"): [4],  # its patient came late; then the smallest id wins
        ("rendez_vous", "first"): [1],
        ("msg_thread", "first"): [1],
        ("message", "first"): [4], ("message", "second"): [3],
        ("message_destinataire", "first"): [10],
        ("message_destinataire", "second"): [11],  # under message 3; 12 has the target of 10
    }
    assert "regexp" not in rows_by_delivery(store)._jdf.queryExecution().toString()  # told by folder, not row by row
    assert [r.rpps for r in store.read("professionnel").filter("id = 1").collect()] == ["r1"]
    assert _rows(store.read("rdv_patient")) == [(1, 2), (1, 8)]  # 2 was unknown at first
    rejects = {(r.batch_id, r.table_name, r.row_id, r.reason) for r in store.read("_quarantine").collect()}
    assert {("first", "patient", 9, "not_null:nom"), ("first", "rdv_patient", 1, "foreign_key:participant_id"),
            ("second", "patient", 3, "stored:ins"), ("second", "professionnel", 3, "stored:rpps"),
            ("second", "message_destinataire", 12, "stored:message_id,role,_target")} <= rejects
    assert not [r for r in rejects if r[3].startswith("stored:id")]


def test_sending_a_delivery_again_adds_nothing(spark, scratch, deliveries):
    store = TableStore(spark, scratch)
    for batch, delivery in zip(("first", "second"), deliveries):
        load_delivery(delivery, store, batch)
    before, paths = _rows(rows_by_delivery(store)), store.current_paths()
    load_delivery(deliveries[1], store, "second")
    assert store.current_paths() == paths
    added = load_delivery(deliveries[1], store, "under another name")
    assert {r.rows_loaded for r in added.collect()} == {0}
    assert _rows(rows_by_delivery(store)) == before
