"""Tables laid out by the key or day they are looked up by.

Rows are divided into parts by a hash of the key, or by month, each part in
folders of its own, and sorted by key within a file.  A lookup opens only the
parts that its keys fall in, and Parquet statistics skip most of the rest.  A
part with very many rows is written by several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.functions.time import month_start, utc_date
from santelake.operators.lookup import by_keys, in_range
from santelake.sources.store import TableStore

PART = "_part"
LAYOUT = "_layout"
MOST_PARTS = 4096


def _part_of(column: str, parts: int | Column) -> Column:
    return F.pmod(F.xxhash64(column), parts).cast("int")


def _written(store: TableStore, name: str, rows: DataFrame, column: str, batch_id: str) -> str:
    return store.write(name, rows.hint("rebalance", PART).sortWithinPartitions(PART, column), batch_id, [PART])


def store_by_key(store: TableStore, tables: Mapping[str, tuple[DataFrame, str]], batch_id: str,
                 rows_per_part: int = 1_000_000) -> None:
    """Store each table by its key column, in as many parts as its size asks for, in one commit."""
    paths, layout = {}, []
    for name, (df, column) in tables.items():
        parts = min(MOST_PARTS, df.count() // rows_per_part + 1)
        layout.append((name, column, parts))
        paths[name] = _written(store, name, df.withColumn(PART, _part_of(column, F.lit(parts))), column, batch_id)
    described = store.spark.createDataFrame(layout, "name string, key string, parts long")
    paths[LAYOUT] = store.write(LAYOUT, described.coalesce(1), batch_id)
    store.commit(batch_id, paths, appended=[LAYOUT])


def rows_of(store: TableStore, name: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a table stored by key whose key is among ``keys[key]``.

    Only the numbers of the parts to open, at most ``MOST_PARTS``, come to the driver.
    """
    column, parts = (store.read(LAYOUT).filter(F.col("name") == name).select("key", "parts").tail(1))[0]
    wanted = keys.filter(F.col(key).isNotNull()).select(_part_of(key, F.lit(parts)).alias(PART)).distinct()
    opened = store.read(name).filter(F.col(PART).isin([row[PART] for row in wanted.collect()]))
    return by_keys(opened.drop(PART), column, keys, key)


def store_by_month(store: TableStore, name: str, df: DataFrame, column: str, batch_id: str) -> None:
    """Store a table by the UTC month of the instant in ``column``."""
    rows = df.withColumn(PART, month_start(utc_date(column)))
    store.commit(batch_id, {name: _written(store, name, rows, column, batch_id)})


def rows_between(store: TableStore, name: str, column: str, lo: Column, hi: Column) -> DataFrame:
    """The rows of a table stored by month with ``lo <= column < hi``."""
    months = F.col(PART).between(month_start(utc_date(lo)), month_start(utc_date(hi)))
    return store.read(name).filter(months & in_range(column, lo, hi)).drop(PART)
