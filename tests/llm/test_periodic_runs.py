"""Runs compared with a search over all periods and starts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from santelake.llm.periodic_runs import find_runs, runs_of, text_runs


def _all_runs(words, least):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start:start + length]
            if (end > start and length >= max(least, 2 * period)
                    and not any(part[q:] == part[:-q] for q in range(1, period))):
                found.add((start, period, length))
            start = end + 1
    return sorted(found)


def _made_up_words(rng):
    words = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(60))]
    if len(words) > 4 and rng.random() < 0.5:
        period = rng.randrange(1, len(words) // 2)
        for i in range(rng.randrange(len(words) - period) + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_match_all_periods():
    rng = random.Random(3)
    for _ in range(500):
        words, least = _made_up_words(rng), rng.choice((2, 5, 12))
        assert list(map(tuple, runs_of(np.array(words, np.int64), least).tolist())) == _all_runs(words, least)


def test_runs_of_many_texts_at_once():
    rng = random.Random(4)
    texts = [_made_up_words(rng) for _ in range(500)]
    found = text_runs(pa.array([" ".join(f"w{x}" for x in words) for words in texts]), 12)
    assert [list(map(tuple, r.tolist())) for r in found] == [_all_runs(words, 12) for words in texts]


def test_odd_texts(spark):
    long = " ".join(f"u{i}" for i in range(40_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "a b c " * 4), (6, "a b c " * 4), (7, long + " end" * 20)]
    found = {r.id: r.f for r in spark.createDataFrame(rows, "id int, text string").select(
        "id", find_runs(F.col("text")).alias("f")).collect()}
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (1, 2, 3))
    assert found[4].collapsed == "one"
    assert found[5] == found[6] and found[5].collapsed == "a b c"
    assert [tuple(r) for r in found[5].runs] == [(0, 12, 3)]
    assert [tuple(r) for r in found[7].runs] == [(40_000, 20, 1)] and found[7].collapsed == long + " end"
    assert spark.createDataFrame([], "text string").select(find_runs(F.col("text"))).count() == 0
