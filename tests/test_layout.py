"""Tables stored by lookup key give the same rows as a plain lookup, from fewer parts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from santelake.operators.lookup import by_keys
from santelake.sources.layout import PART, rows_of, store_by_key
from santelake.sources.store import TableStore


def _opened(df) -> str:
    """The partition filters of the scan of ``df``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return " ".join(re.findall(r"PartitionFilters: .*", plan))


def test_few_keys_open_few_parts(spark, scratch):
    store = TableStore(spark, scratch)
    # Half of all rows have one key, and some have none.
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 9 > 0, F.col("id") % 101).alias("k"), "id")
    small = spark.range(3).withColumnRenamed("id", "k")
    store_by_key(store, {"facts": (rows, "k"), "small": (small, "k")}, "first", rows_per_part=100)
    keys = spark.createDataFrame([(7,), (7,), (12,), (5000,), (None,)], "p long")
    found = rows_of(store, "facts", keys, "p")
    assert found.columns == ["k", "id"]
    assert sorted(found.collect()) == sorted(by_keys(rows, "k", keys, "p").collect())
    assert store.read("facts").select(PART).distinct().count() > 30
    assert PART in _opened(found)
    read = spark.read.parquet(*store.current_paths(["facts"])["facts"])
    assert read.count() == 4000
    assert rows_of(store, "small", keys, "p").collect() == []
    assert rows_of(store, "facts", keys.limit(0), "p").collect() == []
