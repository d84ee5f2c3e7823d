"""The text operators applied to a folder of tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from santelake.llm import (
    decontamination, exact_copies as exact_copy_model, line_spread, mixing, near_duplicates as near_duplicate_model,
    personal_data, ranked_search, rule_cascade, sharding, site_quality, toxicity as toxicity_model,
    url_reputation)
from santelake.llm.url_reputation import UrlRule

URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]

# A page that names one of these trades, in its text or its links, counts as a bad outcome for its host.
UNWANTED_TRADES = ("casino", "poker", "betting", "pills", "viagra", "adult", "porn", "escort")
TOLERATED_BAD_PAGES = 0.25

MIX_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page url.

    A page's outcome is bad when its markup holds mostly noise or names an
    unwanted trade, and unknown when there is no markup.
    """
    pages = _table(spark, folder, "pages")
    words = F.regexp_count("html", F.lit(" "))
    noise = F.regexp_count("html", F.lit(r"(?:[#*$%&|]{3}|!!)(?=\s|<)"))
    unwanted = F.col("html").rlike(rf"(?i)\b(?:{'|'.join(UNWANTED_TRADES)})\b")
    outcomes = pages.select(url_reputation.url_host(F.col("url")).alias("host"),
                            F.when(words > 0, (noise > 0.3 * words) | unwanted).alias("bad"))
    return url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes), URL_RULES,
                                     tolerated=TOLERATED_BAD_PAGES)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    measured = rule_cascade.text_measures(_table(spark, folder, "documents"))
    judged = rule_cascade.apply_rules(measured, rule_cascade.prose_rules())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from every document."""
    planned = mixing.plan_mix(_table(spark, folder, "documents"), MIX_WEIGHTS)
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in sixteen evenly filled shards."""
    sharded = sharding.shuffled_shards(_table(spark, folder, "documents").select("doc_id", "text"), 16)
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur in ten sources or more."""
    return line_spread.remove_widespread_lines(_table(spark, folder, "documents"), 10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids, by checksum, is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity_model.train(docs.where(~held_out), labels.where("toxic = 1"), prior)
    score = docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_model.toxicity_score(F.col("text"), model).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = _table(spark, folder, "documents")
    scored = site_quality.score_documents(docs, site_quality.train(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "source", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near and exact copies of every document."""
    return near_duplicate_model.near_duplicate_classes(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the pattern matches, and all spans."""
    found = _table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data_spans(F.col("text")).alias("found"))
    sure = F.filter("found", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copy_model.exact_copies(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents most like each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
