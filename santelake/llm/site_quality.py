"""Document quality from the text and from the site it comes from.

A logistic model judges each text by a few measures.  Its probabilities are
summed per site and per path, and each path's share of good documents is shrunk
towards its site's, and the site's towards the whole corpus.  That share is the
prior odds of a document; the text's own evidence multiplies them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from santelake.llm.shrinkage import level_rates
from santelake.llm.storage import broadcast_if_small, saved
from santelake.llm.tokens import hashed_words, text_groups

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>!{}=_^~", np.uint8))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_ASCII_LETTERS = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))


class QualityModel(NamedTuple):
    """Weights of the measures (the last is the bias) and the share of good texts learned from."""

    weights: np.ndarray
    good_share: float


def _measures(texts: pa.Array) -> np.ndarray:
    """Per text: symbols, immediate word repeats and capitals as shares, and whether it has words."""
    out = np.zeros((len(texts), 4))
    for first, offsets, data in text_groups(texts):
        words = hashed_words(offsets, data)
        count = np.diff(words.bounds)

        def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        again = np.zeros(len(words.hashes), bool)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        rows = slice(first, first + len(count))
        out[rows, 0] = np.minimum(total(_SYMBOLS[data], offsets) / np.maximum(count, 1), 2)
        out[rows, 1] = total(again, words.bounds) / np.maximum(count, 1)
        out[rows, 2] = total(_UPPER[data], offsets) / np.maximum(total(_ASCII_LETTERS[data], offsets), 1)
        out[rows, 3] = count > 0
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _measured(texts: pa.Array) -> pa.Array:
    return pa.array(list(_measures(texts)), pa.list_(pa.float64()))


def train(docs: DataFrame, labels: DataFrame, *, rows: int = 10_000, seed: int = 0) -> QualityModel:
    """Fit the text model on ``labels`` (doc_id, quality 0 or 1).

    At most ``rows`` labelled documents, picked by a hash of their ids, are read.
    Without labels of both kinds the model finds every text with words good.
    """
    chosen = saved(labels.where("quality IS NOT NULL").select("doc_id", "quality")
                   .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows), "quality-labels")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "quality", _measured("text").alias("measures")).toPandas()
    good = sample.quality.to_numpy(float)
    if len(set(good)) < 2:
        return QualityModel(np.array([0, 0, 0, 0, 3.0]), 0.95)
    x = np.hstack([np.vstack(sample.measures), np.ones((len(good), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return QualityModel(weights, float(np.clip(good.mean(), 0.01, 0.99)))


def text_quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good by its own measures; 0 for a text without words."""
    weights = model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = _measures(texts)
        p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        return pa.array(np.where(x[:, 3] > 0, p, 0.0))

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel, *, site: str = "source",
                    path: Sequence[str] = ("lang",)) -> DataFrame:
    """``docs`` with ``quality_score``, the posterior probability that each is good.

    The path is ``site`` with the columns in ``path``; nulls there form a group like any other
    value.  A text without words scores 0.  All rows and columns stay; an input
    column named quality_score is replaced.  Groups are summed map-side, so one
    dominant site costs no more than many small ones.
    """
    docs = docs.drop("quality_score")
    site_key = F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit("\0")))
    path_key = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (site, *path)])
    judged = docs.select(path_key.alias("_path"), site_key.alias("_site"), text_quality(F.col("text"), model).alias("_text"),
                         F.struct(*docs.columns).alias("row"))
    counts = saved(judged.groupBy("_path", "_site").agg(
        F.count("*").alias("labelled"), F.sum(1 - F.col("_text")).alias("bad")), "path-counts")
    total = counts.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad")).first()
    mean = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)
    sites = level_rates(counts, "_site", None, None, mean)
    paths = level_rates(counts, "_path", sites.select("_site", F.col("mean").alias("parent_mean")), "_site", mean)

    def odds(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
        return p / (1 - p)

    prior = F.coalesce(odds(1 - F.col("mean")), F.lit((1 - mean) / mean))
    evidence = odds(F.col("_text")) / F.lit(model.good_share / (1 - model.good_share))
    posterior = evidence * prior
    rates = broadcast_if_small(saved(paths.select("_path", "mean"), "path-rates"))
    return judged.join(rates, "_path", "left").select("row.*", F.when(
        F.col("_text") == 0, 0.0).otherwise(posterior / (1 + posterior)).alias("quality_score"))


def keep_good(docs: DataFrame, labels: DataFrame, *, least: float = 0.5, site: str = "source",
              path: Sequence[str] = ("lang",)) -> DataFrame:
    """The documents whose quality score reaches ``least``, with the columns of ``docs``."""
    scored = score_documents(docs, train(docs, labels), site=site, path=path)
    return scored.where(F.col("quality_score") >= least).select(*docs.columns)
