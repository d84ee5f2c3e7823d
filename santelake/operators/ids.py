"""Consecutive numbers at scale, over a table or within groups, without a single-partition sort.

A global ``row_number()`` runs in one task.  Instead rows are cut into
buckets at approximate quantiles of the leading sort column, numbered inside
each bucket in parallel, and shifted by the running count of the buckets
before them.  Only the per-bucket counts (one number per bucket) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from santelake.sources.store import TableStore


def _bucketed(df: DataFrame, column: str, bounds: list[float]) -> DataFrame:
    """Add ``_bucket``, found by binary search over the sorted bounds (JVM side)."""
    splits = [float("-inf"), *bounds, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_lead", outputCol="_b",
                            handleInvalid="keep")
    staged = df.withColumn("_lead", F.col(column).cast("double"))
    return (bucketizer.transform(staged).withColumn("_bucket", F.col("_b").cast("int"))
            .drop("_lead", "_b"))


def assign_ids(df: DataFrame, order_by: Sequence[str], after: int, name: str = "new_id",
               buckets: int | None = None) -> DataFrame:
    """Add ``name``: after + 1, after + 2, ... in the order of ``order_by``.

    ``order_by`` must identify rows uniquely, and its first column must be
    numeric (it sets the bucket bounds).  Equal leading values always share a
    bucket, so the numbering is exactly the global order.
    """
    spark = df.sparkSession
    n = buckets or max(2, spark.sparkContext.defaultParallelism * 2)
    lead = order_by[0]
    probes = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(lead, probes, 0.001))) or [0.0]  # no quantiles without rows
    bucketed = _bucketed(df, lead, bounds)
    ordered = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first()
                                                     for c in order_by])
    numbered = bucketed.withColumn("_local", F.row_number().over(ordered))
    counts = sorted((row["_bucket"], row["count"]) for row in
                    bucketed.groupBy("_bucket").count().collect())
    offsets, running = [], after
    for bucket, count in counts:
        offsets.append((bucket, running))
        running += count
    offset_frame = spark.createDataFrame(offsets or [(0, after)], "_bucket int, _offset long")
    return (numbered.join(F.broadcast(offset_frame), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def number_within(df: DataFrame, group: str, order_by: Sequence[Column], store: TableStore,
                  name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in the order of ``order_by``, which must leave no ties.

    Rows are cut into key ranges of like size and stored, so a group of any size
    is numbered by many tasks.  Only the groups that go on from an earlier range
    need an offset, and each range begins with at most one of them.
    """
    ranged = (df.repartitionByRange(F.col(group), *order_by)
              .withColumn("_range", F.spark_partition_id()))
    _, rows = store.write_read("_ranges", ranged)
    sizes = rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_before", F.sum("_size").over(earlier))
               .filter("_before IS NOT NULL").drop("_size"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order_by))
    return (rows.withColumn("_place", place).join(F.broadcast(offsets), [group, "_range"], "left")
            .withColumn(name, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int"))
            .select(*df.columns, name))
