"""Empirical-Bayes rates of nested groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def level_rates(counts: DataFrame, key: str, above: DataFrame | None, above_key: str | None, mean: float) -> DataFrame:
    """Posterior mean and weight of each ``key``, shrunk towards the level above.

    The prior's weight comes from how far the rates of this level spread
    around their parents beyond what binomial noise explains.  The top level
    has no level above and shrinks towards ``mean``.
    """
    keys = [key] if above_key is None else [key, above_key]
    groups = counts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    groups = (groups.withColumn("parent_mean", F.lit(mean)) if above is None
              else groups.join(above, above_key, "left"))
    noise = F.col("parent_mean") * (1 - F.col("parent_mean"))
    moments = groups.where("labelled > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("labelled") * F.col("parent_mean"), 2)
              - F.col("labelled") * noise).alias("excess"),
        F.sum(F.col("labelled") * (F.col("labelled") - 1) * noise).alias("scale")).first()
    # Overdispersion of a beta-binomial: 1 / (weight + 1), kept inside (0, 1).
    spread = (moments.excess or 0.0) / moments.scale if moments.scale else 0.0
    weight = 1 / min(max(spread, 1e-4), 0.5) - 1
    alpha = F.col("bad") + weight * F.col("parent_mean")
    total = F.col("labelled") + F.lit(weight)
    return groups.select(*keys, "labelled", (alpha / total).alias("mean"), total.alias("weight"))
