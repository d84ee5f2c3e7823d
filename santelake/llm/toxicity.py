"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so a classifier must not take it for
clean.  The non-negative positive-unlabelled risk corrects for that: with the
share of toxic documents known, the loss on clean text is the loss on all
unlabelled text less that of its toxic part, and never below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from santelake.llm.storage import saved
from santelake.llm.tokens import hashed_words, text_groups

#: Word beginnings, in bytes, that are features beside whole words.
PREFIXES = (4, 5)


class ToxicityModel(NamedTuple):
    """A logistic model over the presence of ``features`` (sorted hashes)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _text_features(texts: pa.Array):
    """(first row, number of texts, text index, feature) of each group of texts, repeats included."""
    for first, offsets, data in text_groups(pc.utf8_lower(texts)):
        words = hashed_words(offsets, data)
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
        yield first, len(offsets) - 1, np.tile(of, 1 + len(PREFIXES)), np.concatenate(
            [words.hashes, *[words.prefixes(n) + np.uint64(n) for n in PREFIXES]]).view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_features(texts: pa.Array) -> pa.Array:
    found = []
    for _, size, of, features in _text_features(texts):
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(size + 1))
        found += [np.unique(features[order[a:b]]) for a, b in zip(bounds, bounds[1:])]
    return pa.array(found, pa.list_(pa.int64()))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 400,
        rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam on full batches.

    Rows of both matrices are texts, columns features.  While the corrected loss
    on clean text is negative, its gradient is followed upwards instead, which
    keeps the model from fitting the toxic part of the unlabelled text.
    """
    def with_bias(x):
        return np.hstack([x, np.ones((len(x), 1))])

    positive, unlabelled = with_bias(positive), with_bias(unlabelled)
    w = np.zeros(positive.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = positive @ w, unlabelled @ w
        as_clean_p, as_clean_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_loss = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean = unlabelled.T @ as_clean_u / len(zu) - prior * (positive.T @ as_clean_p) / len(zp)
        gradient = (prior * (positive.T @ (as_clean_p - 1)) / len(zp) + clean) if clean_loss >= 0 else -clean
        gradient[:-1] += penalty * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, toxic: DataFrame, prior: float, *, positives: int = 4000, unlabelled: int = 8000,
          features: int = 1000, seed: int = 0) -> ToxicityModel:
    """Learn from the documents named in ``toxic`` (doc_id) and from unlabelled ones.

    At most ``positives`` and ``unlabelled`` documents, picked by a hash of their
    ids, and the ``features`` most over-represented in toxic text are used;
    these bound what reaches the driver.  A feature must make toxicity likelier
    than not, chance in small counts allowed for.  Without toxic documents every text
    scores ``prior``, which is kept inside (0.001, 0.499).
    """
    prior = min(max(prior, 0.001), 0.499)

    def picked(ids: DataFrame, size: int, positive: bool) -> DataFrame:
        return ids.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(size).withColumn(
            "positive", F.lit(positive))

    chosen = picked(toxic.select("doc_id").distinct(), positives, True).unionByName(
        picked(docs.select("doc_id").distinct(), unlabelled, False))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(saved(chosen, "toxicity-ids")), "doc_id")
                   .select("positive", _distinct_features("text").alias("features")), "toxicity-sample")
    sizes = {row.positive: row["count"] for row in sample.groupBy("positive").count().collect()}
    n_pos, n_all = sizes.get(True, 0), sizes.get(False, 0)
    empty = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not n_pos or not n_all:
        return empty
    pos, rest = F.count_if("positive"), F.count_if(~F.col("positive"))
    pooled = (pos + rest) / (n_pos + n_all)
    # A feature of every text says nothing: its spread is 0.
    excess = F.try_divide(pos / n_pos - rest / n_all, F.sqrt(pooled * (1 - pooled) * (1 / n_pos + 1 / n_all)))
    telling = (sample.select("positive", F.explode("features").alias("feature")).groupBy("feature")
               .agg(excess.alias("excess"), ((pos - F.sqrt(pos)) / n_pos
                                                    / ((rest + 1) / n_all)).alias("ratio"))
               .where((F.col("excess") > 4) & (F.col("ratio") * prior > 0.5)).orderBy(F.desc("excess"), "feature").limit(features))
    names = np.sort(np.array([row.feature for row in telling.collect()], np.int64))
    if not len(names):
        return empty
    rows = sample.select("positive", F.array_intersect(
        "features", F.lit(names.tolist()).cast("array<bigint>")).alias("features")).toPandas()
    matrix = np.zeros((len(rows), len(names)), np.float32)
    for i, held in enumerate(rows.features):
        matrix[i, np.searchsorted(names, np.asarray(held, np.int64))] = 1
    is_positive = rows.positive.to_numpy(bool)
    weights, bias = fit(matrix[is_positive], matrix[~is_positive], prior)
    return ToxicityModel(names, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts score by the bias alone."""
    features, weights, bias = model
    near = np.zeros(1 << 16, bool)  # most words are ruled out by their low bits
    near[features & 0xFFFF] = True

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        total = np.full(len(texts), bias)
        if len(features):
            for first, _, of, found in _text_features(texts):
                likely = np.flatnonzero(near[found & 0xFFFF])
                at = np.minimum(np.searchsorted(features, found[likely]), len(features) - 1)
                hit = features[at] == found[likely]
                pairs = np.unique(of[likely[hit]] * len(features) + at[hit])
                np.add.at(total, first + pairs // len(features), weights[pairs % len(features)])
        return pa.array(1 / (1 + np.exp(-total)))

    return score(text)
