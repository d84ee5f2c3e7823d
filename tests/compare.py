"""Comparing a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

from santelake.catalog import EXTRACTS

JSON_COLUMNS = {"payload_json", "json"}


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*EXTRACTS, "extrait_texte"):
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).df()
    return list(frame.columns), _rows(frame)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    frame = df.toPandas()
    return list(frame.columns), _rows(frame)


def _value(v, column: str):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_value(x, column) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x, column)) for k, x in v.items()))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts.hour == ts.minute == ts.second == ts.microsecond == 0 and ts.nanosecond == 0:
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        # Nullable integer columns arrive as floats from pandas; compare by value.
        return int(v) if float(v).is_integer() else round(float(v), 9)
    if isinstance(v, str) and column in JSON_COLUMNS:
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    columns = list(frame.columns)
    out = []
    for record in frame.itertuples(index=False, name=None):
        out.append(tuple(_value(v, c) for v, c in zip(record, columns)))
    return sorted(out, key=repr)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{len(expected)} expected, {len(actual)} actual; missing {missing}; extra {extra}"
