"""An audit updated after a delivery equals a full one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from santelake.plans.audit_updates import VIOLATIONS, audit_delivery, violation_changes
from santelake.plans.audits import integrity_audit
from santelake.sources.extracts import read_extracts
from santelake.sources.store import TableStore
from tests.extracts import DAY, made_up_extracts, patient, practitioner


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("late", [("msg_message", "alerte", "rendez_vous"),
                                  ("etablissement", "situation_exercice", "pathologie", "nomenclature")])
def test_an_updated_audit_equals_a_full_one(spark, odd, scratch, late):
    db = read_extracts(spark, odd)
    is_late = {name: F.coalesce(F.crc32(F.col("code" if name == "nomenclature" else "id").cast("string")) % 3 == 0,
                                F.lit(True)) for name in late}
    new = {name: db[name].filter(is_late[name]) for name in late}
    stored = {**db, **{name: db[name].filter(~is_late[name]) for name in late}}
    store = TableStore(spark, scratch)
    store.replace_table(VIOLATIONS, integrity_audit(stored))
    audit_delivery(store, stored, new, "late")
    assert _rows(store.read(VIOLATIONS)) == _rows(integrity_audit(db))


def test_changes_of_written_out_rows(spark, scratch):
    def link(number: int, patient_id: int) -> tuple:
        return (number, patient_id, 1, None, "C", DAY, None)

    stored = made_up_extracts(spark, professionnel=[practitioner(1)], patient=[patient(1, "ins")],
                              cercle_de_soin=[link(1, 2), link(2, 3)])
    new = {"patient": made_up_extracts(spark, patient=[patient(2, "ins")])["patient"]}
    store = TableStore(spark, scratch)
    store.replace_table(VIOLATIONS, integrity_audit(stored))
    assert _rows(audit_delivery(store, stored, new, "late")) == [
        ("cercle_de_soin", "foreign_key", "patient_id", 1, "resolved"),
        ("cercle_de_soin", "foreign_key", "patient_id", 2, "remaining"),
        ("patient", "unique", "ins", 1, "new"),
        ("patient", "unique", "ins", 2, "new")]


def test_violations_are_not_merged_into_one_task(spark):
    # They compress to next to nothing, so Spark would put many millions into one partition.
    before = spark.range(1000).selectExpr("'patient' AS table_name", "'not_null' AS rule", "'nom' AS column_name", "id AS row_id")
    changes = violation_changes(before, before.filter("row_id > 9"))
    assert changes.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.change: r["count"] for r in changes.groupBy("change").count().collect()} == {"resolved": 10, "remaining": 990}
