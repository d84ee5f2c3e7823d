"""Whole rows stay where they are read when only few ids decide about them."""

from __future__ import annotations

import pytest

from santelake.plans.bulk_load import load_delivery
from santelake.plans.deletes import delete_from_store
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore
from tests.extracts import DAY, made_up_extracts, message, patient, practitioner


@pytest.fixture()
def merge_joins(monkeypatch):
    """The tables written so far whose plan sorts and merges both sides of a join."""
    found = set()

    def recorded(store, name, df, *args, write=TableStore.write, **kwargs):
        if "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString():
            found.add(name)
        return write(store, name, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", recorded)
    return found


@pytest.fixture()
def broadcast_small_tables_only(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_load_and_delete_move_no_whole_rows(spark, scratch, merge_joins, broadcast_small_tables_only):
    result = (None, None, "C", DAY, DAY, None, "text")
    made_up = made_up_extracts(
        spark, patient=[patient(n) for n in range(1, 20001)], professionnel=[practitioner(1), practitioner(2)],
        analyse_resultat=[(1, 5, *result), (1, 5, *result), (2, 20001, *result), (3, 7, 1, *result[1:])],
        msg_message=[message(1, []), message(1, []), message(2, [])])
    for name, df in made_up.items():
        df.write.parquet(f"{scratch}/extracts/{name}.parquet")
    store = TableStore(spark, f"{scratch}/store")
    load_delivery(read_extracts(spark, f"{scratch}/extracts"), store, "first")
    assert "_unknown_patient" in merge_joins  # the patients are too many to be sent to every task
    assert not merge_joins & {"_checked_analyse_resultat", "_checked_message"}
    assert sorted(r.id for r in store.read("analyse_resultat").collect()) == [1, 3]
    assert sorted(r.id for r in store.read("message").collect()) == [1, 2]
    rejects = {(r.table_name, r.row_id, r.reason) for r in store.read("_quarantine").collect()}
    assert rejects == {("analyse_resultat", 2, "foreign_key:patient_id")}

    merge_joins.clear()
    delete_from_store(store, {"professionnel": store.read("professionnel").filter("id = 1").select("id")})
    assert "analyse_resultat" not in merge_joins
    assert {(r.id, r.prescripteur_id) for r in store.read("analyse_resultat").collect()} == {(1, None), (3, None)}
