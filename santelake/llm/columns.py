"""Column expressions over texts, all from built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: The blanks that part words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` beside ``row``, a struct of all its columns.

    Working columns can then have any name; ``select("row.*")`` brings the rows back.
    """
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def blank_separated_words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    return F.size(blank_separated_words(text)).cast("long")


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def windows_hashed(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` neighbouring words, in order.

    Texts with fewer words have none.
    """
    def runs(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda word, i: F.xxhash64(
            word, *[F.get(words, i + step) for step in range(1, width)]))

    # Bound as a lambda's argument, the words are computed once for all runs,
    # wherever the planner moves this expression.
    return F.get(F.transform(F.array(words), runs), F.lit(0))
