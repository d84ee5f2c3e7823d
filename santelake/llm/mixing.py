"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from santelake.llm.columns import packed, word_count
from santelake.llm.storage import saved


def source_targets(sizes: DataFrame, weights: Sequence[float], *, share: float, most: float) -> DataFrame:
    """Words to take from each source, given one row (source, source_size) per source.

    The sources, by code point with null last, weigh ``weights`` in turn,
    repeating.  Together they get ``share`` times all words, by weight, but none
    more than ``most`` times its own; what a full source leaves goes to the
    others by weight.  With sources ordered by the level at which they fill up,
    that level follows from running sums, without repeated rounds.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"),
        F.element_at(cycle, (F.row_number().over(everything) - 1) % len(weights) + 1).alias("weight"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = (F.lit(float(share)) * F.sum("source_size").over(whole)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Up to the first source that does not fill, left / open_weight is at or
    # above the source's own level; its value there is the common level.
    levels = weighed.withColumns({"level": left / open_weight, "rank": F.row_number().over(by_level)})
    common = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                          F.struct("rank", "level"))).over(whole)["level"]
    return levels.select("source", "source_size", F.when(
        common.isNull(), F.col("cap")).otherwise(F.least("cap", common * F.col("weight"))).alias("target"))


def copies(doc_id: Column, rate: Column, seed: int) -> Column:
    """floor(rate), plus one with the probability of the rest, drawn from a hash of the id."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float], *, share: float = 1.5, most: float = 2.0,
             seed: int = 0) -> DataFrame:
    """Add size (words), source_size, target and copies to every document; input columns so named are replaced.

    A null or wordless text has size 0.  The draw depends on doc_id and seed
    alone, so reruns agree, and rows with one id are repeated alike.  Sources are
    counted with map-side sums, so a dominant source costs no more than others.
    """
    sized = docs.drop("source_size", "target", "copies", "_source").withColumn("size", word_count(F.col("text")))
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sources, weights, share=share, most=most).select(
        F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (sized.join(F.broadcast(targets) if sources.count() <= 100_000 else targets,
                       F.col("source").eqNullSafe(F.col("_source")), "left")
            .drop("_source").withColumn("copies", copies(F.col("doc_id"), rate, seed)))


def mix(docs: DataFrame, weights: Sequence[float], *, share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it was drawn, with the columns of ``docs``."""
    planned = plan_mix(packed(docs, "doc_id", "text", "source"), weights, share=share, most=most, seed=seed)
    return (planned.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
