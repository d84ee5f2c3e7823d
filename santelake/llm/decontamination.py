"""Benchmark decontamination: short test items inside long documents.

What counts is containment, the share of an item's five-word shingles that a
document holds.  Each item is searched by its smallest shingle hashes.  Items are
partitioned by size, and each partition's sketch is one hash longer than the
number of shingles that an item of that size may miss: a document that holds
enough of an item therefore holds at least one of its sketched shingles.
Documents found this way are then compared shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from santelake.llm.columns import normal_words, windows_hashed
from santelake.llm.storage import broadcast_if_small, saved


def _shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """One row per key with its distinct shingle hashes."""
    words = texts.select(key, normal_words(F.col("text")).alias("words"))
    return words.select(key, F.array_distinct(windows_hashed(F.col("words"), width)).alias("shingles"))


def item_sketches(items: DataFrame, least: float) -> DataFrame:
    """The smallest hashes of each item (item_id, shingles), as rows (shingle, item_id).

    An item of n shingles lies in the partition of sizes up to the next power of
    two, which sets the length of its sketch.
    """
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    length = (F.floor(upper * (1 - least) + 1e-9) + 1).cast("int")
    return items.where(F.size("shingles") > 0).select("item_id", F.explode(
        F.slice(F.sort_array("shingles"), F.lit(1), length)).alias("shingle"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, least: float = 0.8,
                       fewest_words: int = 1) -> DataFrame:
    """Pairs (doc_id, item_id, containment) where a document holds at least ``least`` of an item.

    Case and punctuation don't count.  An item with fewer than ``width`` words is one
    shingle of its own length; items with fewer than ``fewest_words``, null and empty ones
    included, match nothing.  Repeated rows of either table give one pair.
    ``benchmark`` has the columns item_id and text.
    """
    words = F.least(F.size(normal_words(F.col("text"))), F.lit(width))
    items = saved(benchmark.where("item_id IS NOT NULL").select("item_id", "text", words.alias("width"))
                  .where(F.col("width") >= max(1, fewest_words)), "benchmark-items")
    widths = sorted(row.width for row in items.select("width").distinct().collect()) or [width]
    return reduce(DataFrame.union, [
        _find_shingled(docs, items.where(F.col("width") == w), w, least) for w in widths]).groupBy(
            "doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _find_shingled(docs: DataFrame, benchmark: DataFrame, width: int, least: float) -> DataFrame:
    items = saved(_shingles(benchmark, "item_id", width), "benchmark-shingles")
    sketches = saved(item_sketches(items, least).select("shingle").distinct(), "benchmark-sketches")
    searched = _shingles(docs, "doc_id", width).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    found = saved(searched.join(broadcast_if_small(sketches), "shingle", "left_semi")
                  .select("doc_id").distinct(), "contamination-candidates")
    held = _shingles(docs.join(broadcast_if_small(found), "doc_id", "left_semi"), "doc_id", width)
    wanted = items.select("item_id", F.size("shingles").alias("size"), F.explode_outer("shingles").alias("shingle")).distinct()
    return (held.select("doc_id", F.explode_outer("shingles").alias("shingle")).distinct()
            .join(broadcast_if_small(saved(wanted, "benchmark-rows")), "shingle")
            .groupBy("doc_id", "item_id", "size").count()
            .withColumn("containment", F.col("count") / F.col("size"))
            .where(F.col("containment") >= least).select("doc_id", "item_id", "containment"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, least: float = 0.8,
                        fewest_words: int = 3) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null doc_id stay.

    Items of one or two words stand in many documents by chance, so they remove none by default.
    """
    bad = saved(find_contamination(docs, benchmark, width=width, least=least, fewest_words=fewest_words).select("doc_id").distinct(),
                "contaminated")
    return docs.join(broadcast_if_small(bad), "doc_id", "left_anti").select(*docs.columns)
