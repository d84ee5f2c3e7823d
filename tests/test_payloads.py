"""Alert payloads: strict JSON validity, repeated keys and field extraction."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from santelake import jobs
from santelake.functions.json_payload import INVALID, REPEATED, inspect_payload
from santelake.plans.analytics import alert_payload_fields

# Made-up payload texts for the test, including deliberately broken ones.
CASES = [
    ('{"a": 1}', None),
    ('{"a": 1, "a": 2}', REPEATED),
    ('{"n": {"b": 1, "b": 2}}', REPEATED),
    ('[{"k": 1, "k": 1}]', REPEATED),
    ('{"a": 1} junk', INVALID),
    ('{"a":', INVALID),
    ('{"a": NaN}', INVALID),
    ("{'a': 1}", INVALID),
    ('', INVALID),
    ('  {"é": "ü"}  ', None),
    ('[1, 2]', None),
    ('"text"', None),
    ('{"n": 1e400}', None),
    ('[0.12345678901234567890]', None),
    ("9" * 5000, None),
    ("[" * 20000 + "]" * 20000, None),
    ("[" * 20000 + "]" * 19999, INVALID),
    ('[1,]', INVALID),
    ('{"a":1,}', INVALID),
    ('[01]', INVALID),
    ('"a\tb"', INVALID),
    ('\u00a0{}', INVALID),
]


@pytest.mark.parametrize("text,status", CASES)
def test_inspect_payload(text, status):
    assert inspect_payload(text)[0] == status


def test_repeated_key_keeps_last_value():
    _, normalized, _ = inspect_payload('{"analyse": "A", "analyse": "B", "x": {"y": 1, "y": 2}}')
    assert json.loads(normalized) == {"analyse": "B", "x": {"y": 2}}


def test_valid_text_is_kept_as_it_stands():
    text = '{"a": 1e400, "b": 0.12345678901234567890}'
    assert inspect_payload(text) == (None, text, '{"a": 0.5, "b": 0.5}')


def test_fields_beside_a_huge_number_are_found(spark):
    rows = spark.createDataFrame([(1, '{"patient_id": 7, "x": 1e400, "y": ' + "[" * 2000 + "]" * 2000 + '}')],
                                 "id long, payload_json string")
    assert alert_payload_fields(rows).first()["patient_id"] == 7


def _brute_force_violations(root):
    rows = pq.read_table(f"{root}/alerte.parquet", columns=["id", "payload_json"]).to_pylist()
    out = set()
    for row in rows:
        if row["payload_json"] is None:
            continue
        status, *_ = inspect_payload(row["payload_json"])
        if status:
            out.add(("alerte", status, "payload_json", row["id"]))
    return out


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_validate_alert_payloads_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {tuple(r) for r in jobs.validate_alert_payloads(spark, root).collect()}
    assert got == _brute_force_violations(root)
    assert any(r[1] == REPEATED for r in got) and any(r[1] == INVALID for r in got)


def test_alert_payload_fields_matches_python(spark, odd):
    rows = pq.read_table(f"{odd}/alerte.parquet", columns=["id", "payload_json"]).to_pylist()
    expected = set()
    for row in rows:
        status, normalized, _ = inspect_payload(row["payload_json"])
        if normalized is None:
            continue
        doc = json.loads(normalized)
        if not isinstance(doc, dict):
            continue
        pid = doc.get("patient_id")
        pid = pid if isinstance(pid, int) and not isinstance(pid, bool) \
            and -2**63 <= pid < 2**63 else None
        analyse = doc.get("analyse") if isinstance(doc.get("analyse"), str) else None
        niveau = doc.get("niveau")
        code = niveau.get("code") if isinstance(niveau, dict) else None
        expected.add((row["id"], pid, analyse, code if isinstance(code, str) else None))
    got = {tuple(r) for r in jobs.alert_payload_fields(spark, odd).collect()}
    assert got == expected


def test_alert_payload_fields_types(spark):
    # Made-up payloads covering wrong types and repeated keys.
    df = spark.createDataFrame([
        (1, '{"patient_id": 7, "analyse": "X", "analyse": "Y", "niveau": {"code": "H"}}'),
        (2, '{"patient_id": 7.5, "analyse": 3, "niveau": ["code"]}'),
        (3, '{"patient_id": "7"}'),
        (4, '[1]'),
        (5, '{"patient_id": 99999999999999999999}'),
        (6, 'not json'),
    ], "id long, payload_json string")
    got = {r["id"]: tuple(r)[1:] for r in alert_payload_fields(df).collect()}
    assert got == {1: (7, "Y", "H"), 2: (None, None, None), 3: (None, None, None),
                   5: (None, None, None)}


def test_loaded_alert_payload_is_last_value(spark, odd):
    loaded = jobs.load_alerts(spark, odd).select("id", "payload_json")
    raw = {r["id"]: r["payload_json"] for r in
           pq.read_table(f"{odd}/alerte.parquet", columns=["id", "payload_json"]).to_pylist()}
    for row in loaded.collect():
        assert json.loads(row["payload_json"]) == json.loads(raw[row["id"]])
    assert loaded.filter(F.col("payload_json").isNull()).count() == 0
