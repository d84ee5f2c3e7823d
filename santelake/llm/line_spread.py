"""Removal of boilerplate lines: lines that appear on many distinct sites.

Sites are counted per line with HyperLogLog sketches, which merge by
aggregation, so a line found on every page costs as little as any other.  Where
the estimate is too near the threshold to decide, the sites are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from santelake.llm.columns import NOT_BLANK
from santelake.llm.storage import broadcast_if_small, saved

#: A sketch has 2 ** SKETCH_BITS registers; its relative error is about 1.04 / sqrt(registers).
SKETCH_BITS = 10


def _lines(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per line with a word: its hash beside ``columns``."""
    lines = docs.select(*columns, F.posexplode_outer(F.split("text", "\n")).alias("at", "text"))
    return lines.where(F.col("text").rlike(NOT_BLANK)).select(
        *[c for c in lines.columns if c != "text"], F.xxhash64(F.btrim("text")).alias("line"))


def widespread_lines(docs: DataFrame, min_sites: int, *, site: str = "source") -> DataFrame:
    """Hashes of the lines that occur on ``min_sites`` (2 or more) distinct sites.

    Lines are compared without the spaces around them.  A null site counts as
    no site.  Most lines occur on one site only: a first pass with plain minima
    and maxima sets them aside, so sketches are built for shared lines alone.
    """
    sited = docs.where(F.col(site).isNotNull()).select(F.xxhash64(site).alias("site"), "text")
    lines = _lines(sited, "site")
    shared = (lines.groupBy("line").agg(F.min("site").alias("least"), F.max("site").alias("most"))
              .where("least <> most").select("line"))
    shared = saved(shared, "shared-lines")
    found = saved(lines.select("line", "site").join(broadcast_if_small(shared), "line", "left_semi"), "sited-lines")
    margin = 3 * 1.04 / math.sqrt(2 ** SKETCH_BITS)
    spread = saved(found.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "line-spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + margin)).select("line")
    near = spread.where(F.col("sites").between(
        math.floor(min_sites * (1 - margin)), min_sites * (1 + margin))).select("line")
    exact = (found.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def remove_widespread_lines(docs: DataFrame, min_sites: int, *, site: str = "source") -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` sites, and ``removed_lines``, their number.

    Every document stays, with its other lines unchanged and in order; a text of
    boilerplate alone becomes empty and a null text stays null.  Rows without an id
    or with a repeated one are treated each by its own text; an input column named
    removed_lines is replaced.
    """
    docs = docs.drop("removed_lines")
    row_key = F.xxhash64("doc_id", "text").alias("_row")
    boilerplate = saved(widespread_lines(docs, min_sites, site=site), "boilerplate")
    places = (_lines(docs.select(row_key, "text"), "_row").join(broadcast_if_small(boilerplate), "line", "left_semi")
              .groupBy("_row").agg(F.sort_array(F.collect_set("at")).alias("_removed")))
    marked = docs.withColumn("_row", row_key).join(broadcast_if_small(saved(places, "line-places")), "_row", "left").withColumn(
        "_lines", F.when(F.col("_removed").isNotNull(), F.split("text", "\n")))
    # The kept lines lie between neighbouring removed ones.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_removed"))
    marked = marked.withColumn("_bounds", bounds)
    kept = F.flatten(F.transform("_bounds", lambda at, i: F.slice(
        F.col("_lines"), at + 2,
        F.coalesce(F.get(F.col("_bounds"), i + 1), F.size("_lines")) - at - 1)))
    return marked.select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))
