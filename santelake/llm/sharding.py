"""A full random shuffle of a table in two passes, dealt into even shards.

The first pass scatters records over buckets by a seeded hash; a bucket is
sized to fit in one task's memory.  The second pass shuffles each bucket
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and lays the buckets end to end.  The
places are then dealt out in turn, so shard sizes differ by one record at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from santelake.llm.storage import broadcast_if_small, saved


def shuffled_shards(docs: DataFrame, shards: int, *, seed: int = 0, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Every record of ``docs`` with its ``shard`` and ``slot`` (from 0, without gaps).

    Null and empty texts count as records like any other, and repeated rows
    stay.  Rows are scattered by doc_id, text and their place in the input, so
    rows without an id or with a repeated one fill all buckets evenly too.  Every
    run deals out all records evenly; the order may differ between runs that
    partition the data differently.  Input columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    record = F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("order"), F.struct(*docs.columns).alias("row"))
    scattered = F.xxhash64(F.lit(seed + 1), "doc_id", "text", F.monotonically_increasing_id())
    gathered = (docs.select(F.pmod(scattered, F.lit(buckets)).alias("bucket"), record.alias("record")).groupBy("bucket")
                .agg(F.sort_array(F.collect_list("record")).alias("records")))
    mixed = saved(gathered.select("bucket", F.posexplode(F.shuffle("records", F.lit(seed)))
                                  .alias("at", "record")).select("bucket", "at", "record.row"),
                  "shuffled")
    # One row per bucket: where it starts in the whole order.
    starts = (mixed.groupBy("bucket").agg(F.count("*").alias("rows"))
              .select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("start")))
    place = F.col("start") + F.col("at")
    return mixed.join(broadcast_if_small(saved(starts, "bucket-starts")), "bucket").select(
        "row.*", (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str, *, files: int) -> None:
    """Write one folder per shard, its files in slot order, with about ``files`` files in all."""
    (sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
