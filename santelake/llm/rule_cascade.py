"""Quality rules in a cascade that stops at the first failure.

Each rule is a condition that is true for a text to reject.  A rule's cost and
the share of texts it rejects are measured on a small sample; the rules then
run in the order of rejections per second, so that most rejected texts never
reach the slow rules.  The order changes the time only: a text is kept when no
rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from santelake.llm.columns import NOT_BLANK, blank_separated_words, windows_hashed

#: Characters that prose rarely holds.
SYMBOLS = r"[#*$%&|<>]"


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each whole text (all long).

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside a
    run of three words that the text holds twice or more, the first included).
    A null or empty text has zeros throughout.  Columns of ``docs`` other than
    doc_id and text are dropped.
    """
    split = docs.select("doc_id", "text", blank_separated_words(F.col("text")).alias("words"))
    runs = split.withColumn("runs", windows_hashed(F.col("words"), 3))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_BLANK))
    lines = F.coalesce(lines, F.array().cast("array<string>"))
    counted = runs.select(
        "doc_id", "text", "runs",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    # Only texts that repeat a run need the run's places: sort runs with their
    # positions, keep those equal to a neighbour, and count the words they cover.
    placed = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)
    repeated = counted.select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        placed.alias("placed"))
    again = F.filter("placed", lambda x, i: (
        F.coalesce(x["run"] == F.get("placed", i + 1)["run"], F.lit(False))
        | F.coalesce((i > 0) & (x["run"] == F.get("placed", i - 1)["run"]), F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return repeated.withColumn(
        "n_repeat_words", F.when(F.col("placed").isNull(), 0).otherwise(F.size(covered)).cast("long")
    ).drop("placed")


def order_by_yield(docs: DataFrame, rules: Mapping[str, Column], *, sample_rows: int = 500) -> list[str]:
    """Names of the rules, most rejections per second first.

    Measured on the first ``sample_rows`` rows, which only steer the order.
    On an empty table the given order stays.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        rows = sample.count()
        gain = {}
        for name, rejects in rules.items():
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            gain[name] = rejected / max(rows, 1) / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def first_rejection(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row, later ones not being run; null if none does.

    A rule that yields null (a null text, say) does not reject.
    """
    cascade = F.when(rules[order[0]], order[0])
    for name in order[1:]:
        cascade = cascade.when(rules[name], name)
    return cascade


def prose_rules() -> dict[str, Column]:
    """Rejects symbol noise and tables, shouting, and repeated lines; reads ``text`` and the measures."""
    text = F.col("text")
    return {
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * F.col("word_chars"),
        "symbols": F.col("n_symbols") > 0.3 * F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") > 0.7 * F.size(F.split(text, "\n")),
    }


def apply_rules(measured: DataFrame, rules: Mapping[str, Column], *, sample_rows: int = 500) -> DataFrame:
    """Add ``rejected_by``: the rule that rejects each row, or null."""
    return measured.withColumn("rejected_by", first_rejection(
        rules, order_by_yield(measured, rules, sample_rows=sample_rows)))
