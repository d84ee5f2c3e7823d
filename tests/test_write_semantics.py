"""Defaults, insert-ignore, load-once and strict coercion on made-up staging rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from santelake.functions.coerce import coerce_types
from santelake.operators.writes import apply_defaults, insert_ignore
from santelake.sources.store import TableStore

RECIPIENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("message_id", T.LongType()),
    T.StructField("role", T.StringType()), T.StructField("pro_id", T.LongType()),
    T.StructField("patient_id", T.LongType()), T.StructField("lu", T.BooleanType())])


def test_omitted_flag_becomes_false_but_explicit_null_stays(spark):
    omitted = spark.createDataFrame([(1, 10, "patient", None, 5)],
                                    "id long, message_id long, role string, pro_id long, "
                                    "patient_id long")
    explicit = omitted.withColumn("lu", F.lit(None).cast("boolean"))
    assert apply_defaults(omitted, "message_destinataire", "2026-06-01T08:00:00Z",
                          RECIPIENT_SCHEMA).collect()[0]["lu"] is False
    assert apply_defaults(explicit, "message_destinataire", "2026-06-01T08:00:00Z",
                          RECIPIENT_SCHEMA).collect()[0]["lu"] is None


def test_created_at_is_the_batch_time(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    out = apply_defaults(rows, "message", "2026-06-01T08:00:00Z").collect()
    expected = dt.datetime(2026, 6, 1, 8, 0, tzinfo=dt.timezone.utc)
    assert {r["created_at"].replace(tzinfo=dt.timezone.utc) for r in out} == {expected}


def test_insert_ignore_skips_stored_and_earlier_rows(spark):
    stored = spark.createDataFrame([(1, "A"), (2, None)], "id long, ins string")
    # Made-up new patients: one repeats a stored INS, two share a new INS, two have none.
    new = spark.createDataFrame([(10, "A"), (11, "B"), (12, "B"), (13, None), (14, None)],
                                "id long, ins string")
    got = sorted(r["id"] for r in insert_ignore(stored, new, ["ins"]).collect())
    assert got == [11, 13, 14]


def test_load_once_writes_a_batch_once(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.load_once("b1", {"parent": spark.range(2), "child": spark.range(3)})
    again = store.load_once("b1", {"parent": spark.range(5), "child": spark.range(9)})
    assert {r["table_name"]: r["rows_loaded"] for r in again.collect()} == \
        {r["table_name"]: r["rows_loaded"] for r in first.collect()} == {"parent": 2, "child": 3}
    assert store.read("child").count() == 3


def test_coerce_types_is_strict(spark):
    # Made-up staged text, including impossible and padded dates.
    staged = spark.createDataFrame(
        [("1", "2024-02-29"), ("2", "2023-02-29"), ("3", "2024-01-01 junk"), ("4", None),
         ("x", "2024")],
        "id string, date_naissance string")
    typed, ok = coerce_types(staged, "patient")
    got = {r["id"]: (r["date_naissance"], r["_converted"]) for r in
           typed.select("id", "date_naissance", ok.alias("_converted")).collect()}
    assert got[1] == (dt.date(2024, 2, 29), True)
    assert got[2] == (None, False) and got[3] == (None, False)
    assert got[4] == (None, True)
    assert got[None] == (None, False)
