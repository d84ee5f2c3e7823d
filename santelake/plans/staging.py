"""Extracts delivered as text: one table of lines for all of them, every value a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from santelake.catalog import EXTRACT_SCHEMAS
from santelake.functions.coerce import bad_values, strict_value
from santelake.sources.store import TableStore


def convert_staged(staged: DataFrame, store: TableStore, batch_id: str = "convert") -> DataFrame:
    """Convert lines (ligne, extrait, text columns) to typed tables; returns the bad values.

    A line whose values all convert goes to the table of its extract, with the
    declared types; JSON stays text, so its numbers keep all digits.  Every other
    line goes to ``_quarantine`` as staged, lines of unknown extracts too.  The
    result has a row (table_name, ligne, column_name, value) for each bad value.
    """
    clean = (F.size("_bad") == 0) & F.col("extrait").isin(*EXTRACT_SCHEMAS)
    # Parted by extract, the copy is read once in all by the writes that follow.
    marked = bad_values(staged, "extrait").withColumns({
        "_clean": F.coalesce(clean, F.lit(False)).cast("int"), "_extract": F.col("extrait")})
    checked = store.spark.read.parquet(
        store.write("_staged", marked, batch_id, partition_by=("_clean", "_extract")))
    good, bad = checked.filter("_clean = 1"), checked.filter("_clean = 0")
    paths = {"_quarantine": store.write("_quarantine", bad.select(*staged.columns), batch_id)}
    for row in good.select("_extract").distinct().collect():
        table = row["_extract"]
        fields = [f for f in EXTRACT_SCHEMAS[table].fields if f.name in staged.columns]
        paths[table] = store.write(table, good.filter(F.col("_extract") == table).select(
            *[strict_value(F.col(f.name), f.dataType).alias(f.name) for f in fields]), batch_id)
    store.commit(batch_id, paths)
    return (bad.select(F.col("extrait").alias("table_name"), "ligne", F.explode("_bad").alias("b"))
            .select("table_name", "ligne", "b.column_name", "b.value"))
