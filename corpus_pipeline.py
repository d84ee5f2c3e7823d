"""Prepares a folder's documents for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder) and returns the documents for the next
one; ``run`` applies them all and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from santelake.llm import decontamination, mixing, near_duplicates, sharding, site_quality
from santelake.llm.storage import saved

MIX_WEIGHTS = (5, 2, 1)
SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return site_quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near and exact copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights."""
    return mixing.mix(docs, MIX_WEIGHTS)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in random order, with the shard and slot of each."""
    return sharding.shuffled_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
