"""A versioned Parquet table store with a commit ledger.

Every write goes to a new folder that no reader sees until a ledger entry
names it.  A batch of tables is committed by one ledger entry written after
the last table, which is also the batch's completion marker: a run stopped
before it leaves only unreferenced folders, and rerunning the batch writes
fresh ones, so no row is ever duplicated.  Nothing is ever deleted or
overwritten in place.  Assumes a single writer per store.

A batch either replaces its tables or appends to them.  A table then is its
latest replacement and all that was appended since.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("appends", T.BooleanType()),
])


def batch_of(path: str) -> str:
    """The batch that wrote a version folder of a store."""
    return path.rsplit("/", 1)[1].rsplit("-", 1)[0]


class TableStore:
    """Tables under ``root``: ``root/<table>/<attempt>/`` plus ``root/_ledger/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing ----------------------------------------------------------

    def write(self, name: str, df: DataFrame, batch_id: str = "adhoc",
              partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new, unreferenced version folder; returns its path."""
        path = f"{self.root}/{name}/{batch_id}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def write_read(self, name: str, df: DataFrame, batch_id: str = "adhoc"
                   ) -> tuple[str, DataFrame]:
        """Write ``df`` to a new version folder and read it back with its known schema."""
        path = self.write(name, df, batch_id)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch_id: str, paths: dict[str, str], appended: Sequence[str] = ()
               ) -> DataFrame:
        """Record the written versions of a batch; this entry marks it complete.

        The tables named in ``appended`` keep their earlier rows.  Readers see
        all tables of the batch change at once.
        """
        now = datetime.now(timezone.utc)
        counts: dict[str, int] = {}
        if paths:
            # One job over the written files, reading footers only, counts all tables.
            written = [self.spark.read.schema(T.StructType([])).parquet(path)
                       .select(F.lit(name).alias("name")) for name, path in paths.items()]
            found = reduce(DataFrame.union, written).groupBy("name").count().collect()
            counts = dict.fromkeys(paths, 0) | {row["name"]: row["count"] for row in found}
        rows = [(batch_id, name, path, counts[name], now, name in appended)
                for name, path in paths.items()]
        entry = self.spark.createDataFrame(rows, LEDGER_SCHEMA)
        ledger_path = f"{self.root}/_ledger/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        entry.coalesce(1).write.mode("errorifexists").parquet(ledger_path)
        return self.spark.read.parquet(ledger_path)

    def load_once(self, batch_id: str, frames: dict[str, DataFrame]) -> DataFrame:
        """Write a batch of tables, in the given (parents first) order, unless it is done.

        Returns the batch's ledger entries.  A batch whose marker exists is not
        written again; one stopped before its marker is written afresh.
        """
        if not self.is_committed(batch_id):
            paths = {name: self.write(name, df, batch_id) for name, df in frames.items()}
            self.commit(batch_id, paths)
        return self.batch(batch_id)

    def replace_table(self, name: str, df: DataFrame, batch_id: str = "replace") -> str:
        """Give a table new content as a new committed version."""
        path = self.write(name, df, batch_id)
        self.commit(batch_id, {name: path})
        return path

    # -- reading ----------------------------------------------------------

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/_ledger/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # only a store never written has no ledger
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def is_committed(self, batch_id: str) -> bool:
        return not self.ledger().filter(F.col("batch_id") == batch_id).isEmpty()

    def batch(self, batch_id: str) -> DataFrame:
        """The ledger entries of one batch: (table_name, rows_loaded, path)."""
        return self.ledger().filter(F.col("batch_id") == batch_id)

    def current_paths(self, names: Sequence[str] | None = None) -> dict[str, list[str]]:
        """The committed folders that make up each table (ledger metadata only)."""
        ledger = self.ledger()
        if names is not None:
            ledger = ledger.filter(F.col("table_name").isin(*names))
        latest = F.array_max(F.transform(F.filter("entries", lambda e: ~e["appends"]),
                                         lambda e: e["committed_at"]))
        current = (ledger.groupBy("table_name")
                   .agg(F.sort_array(F.collect_list(F.struct("committed_at", "path", "appends")))
                        .alias("entries"))
                   .withColumn("since", latest)
                   .select("table_name", F.filter("entries", lambda e: F.col("since").isNull() | (
                       e["committed_at"] >= F.col("since"))).alias("entries")))
        return {row["table_name"]: [entry["path"] for entry in row["entries"]]
                for row in current.collect()}

    def read(self, name: str) -> DataFrame:
        """The table's rows as of now; later commits don't change the returned frame."""
        paths = self.current_paths([name]).get(name)
        if not paths:
            raise KeyError(f"table {name} has no committed version in {self.root}")
        return self.spark.read.parquet(*paths)

    def snapshot(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Those of the named tables that were ever committed, all as of one moment."""
        return {name: self.spark.read.parquet(*paths)
                for name, paths in self.current_paths(names).items()}
