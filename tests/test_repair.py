"""Rejected rows with misspelt codes and roles load after repair, on written-out rows."""

from __future__ import annotations

from santelake.plans.bulk_load import load_delivery, rows_by_delivery
from santelake.plans.repair import repair_rejects, respelt
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore
from tests.extracts import DAY, NOON, made_up_extracts, message, patient, practitioner, to_practitioner


def test_repaired_rows_load_with_all_that_waited_for_them(spark, scratch):
    def coded(number: int, code: str, rpps: str | None = None) -> tuple:
        return (*practitioner(number, rpps)[:4], code, "C")

    one_o_clock = NOON.replace(hour=13)
    db = made_up_extracts(
        spark, patient=[patient(8)], pathologie=[(7, "P", "label")],
        professionnel=[practitioner(9), coded(2, "c "), coded(3, " c", "r9"), coded(4, "X"), coded(5, "\tC")],
        cercle_de_soin=[(5, 8, 2, 7, "C", DAY, None)],
        rendez_vous=[(1, None, "C", NOON, one_o_clock, None, None, [8], [9, 2]),
                     (2, None, " c", NOON, one_o_clock, None, None, [8], [4])],
        msg_message=[message(4, [to_practitioner(10, 9), (11, "Professionnel ", 2, None, None),
                                 (12, "doctor", 9, None, None)]),
                     (*message(6, [to_practitioner(13, 9)], thread=2)[:4], " SECRETAIRE",
                      *message(6, [to_practitioner(13, 9)])[5:])],
        alerte=[(1, "analyse_resultat", 2, None, "{}", NOON, None)])
    store = TableStore(spark, scratch)
    load_delivery(db, store, "first")
    added = {tuple(row) for row in repair_rejects(db, store).collect()}
    assert added == {
        ("professionnel", 2, None), ("cercle_de_soin", 5, None),
        ("rendez_vous", 2, None), ("rdv_patient", 2, 8), ("rdv_professionnel", 1, 2),
        ("msg_thread", 2, None), ("message", 6, None),
        ("message_destinataire", 11, None), ("message_destinataire", 13, None), ("alerte", 1, None)}
    waiting = {(r.table_name, r.row_id, r.reason) for r in store.read("_quarantine").collect()}
    assert waiting == {
        ("professionnel", 3, "stored:rpps"),  # 9 was there first, though its id is larger
        ("professionnel", 4, "unknown_code:profession_code"),
        ("professionnel", 5, "unknown_code:profession_code"),  # only blanks are ignored, no tabs
        ("rdv_professionnel", 2, "foreign_key:participant_id"),
        ("message_destinataire", 12, "one_target")}
    assert {tuple(row) for row in repair_rejects(db, store).collect()} == added
    assert store.read("professionnel").count() == 2


def test_rejects_alone_give_the_result_of_a_whole_delivery(spark, odd, scratch):
    db = read_extracts(spark, odd)
    found = []
    for name in ("rejects", "whole"):
        store = TableStore(spark, f"{scratch}/{name}")
        load_delivery(db, store, "first")
        if name == "rejects":
            repair_rejects(db, store, "second")
        else:
            load_delivery(respelt(db), store, "second")
        found.append((sorted(map(tuple, rows_by_delivery(store).collect())),
                      [sorted(map(tuple, store.read(t).collect())) for t in ("rdv_patient", "rdv_professionnel")]))
    assert found[0] == found[1]
    assert any(batch == "second" for _, _, batch in found[0][0])
