"""Ranked search for texts by bit-sliced Bloom signatures.

The index holds documents in blocks of like size.  A block is a table of bits with a
column for each document and a row (slice) for each place of a Bloom filter.  A document
sets the places of each of its terms, once for the term itself and again for every
level of occurrences that it reaches, so the slices say how often a document holds a
term at most: a Bloom filter errs by adding, never by leaving out.

A query adds up the slices of its terms, weighted by what each level can add to a score.
That bounds the score of every document in a block from above without reading a text.  The
documents with the highest bounds are scored first, which tells how much a document must
reach; then all documents whose bound reaches it are scored exactly.

Scores follow BM25 in whole numbers: a term that occurs tf times adds
weight * (10^9 tf div (1000 tf + 12 m)), where m is 100 for a document of average length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from santelake.llm.storage import broadcast_if_small, saved
from santelake.llm.tokens import WORD_BYTES, Words, hashed_words, mix, text_groups

#: Occurrences of a term at which a document reaches the next level.
LEVELS = np.array([1, 2, 3, 5, 9])

#: Places for each entry of a signature, places set by an entry, documents in a block, and
#: entries of its largest document over those of its smallest.
PLACES, HASHES, BLOCK, SPREAD = 12, 3, 1024, 1.25

#: Documents with the highest bounds that are scored first, for each one wanted.
LIKELY = 5

#: Queries answered in one pass over the index; their terms are sent to every task.
QUERIES = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MOST = 10 ** 6


def _terms(texts: pa.Array) -> Iterator[Words]:
    """Hashed terms of groups of texts: runs of digits, letters and characters beyond ASCII, A to Z lower-cased."""
    for _, offsets, data in text_groups(texts):
        yield hashed_words(offsets, _LOWER[data], WORD_BYTES)


def _counted(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text and how often each occurs."""
    for words in _terms(texts):
        for a, b in zip(words.bounds, words.bounds[1:]):
            yield np.unique(words.hashes[a:b], return_counts=True)


def _places(terms: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Hashes that give the places of each entry: one row for each place an entry sets."""
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None]
    return mix(mix(terms + level.astype(np.uint64)) ^ seeds)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows for batches of (doc_id, text)."""
    for batch in batches:
        ids, texts = batch.columns
        with np.errstate(over="ignore"):
            counted = list(_counted(texts))
            lengths = np.array([int(n.sum()) for _, n in counted], np.int64)
            entries = np.array([int(np.searchsorted(LEVELS, n, "right").sum()) for _, n in counted], np.int64)
            order = np.lexsort((lengths, entries))
            order = order[entries[order] > 0]
            terms, holders = np.unique(np.concatenate(
                [np.zeros(0, np.uint64), *(t for t, _ in counted)]), return_counts=True)
            first = 0
            while first < len(order):
                last = min(first + BLOCK, int(np.searchsorted(entries[order], SPREAD * entries[order[first]], "right")))
                rows = order[first:last]
                width = PLACES * int(entries[rows[-1]])
                bits = np.zeros((width, -(-len(rows) // 8) * 8), bool)
                for column, row in enumerate(rows.tolist()):
                    found, number = counted[row]
                    for level, least in enumerate(LEVELS):
                        held = found[number >= least] if level else found
                        if not len(held):
                            break
                        bits[_places(held, np.array(level)) % np.uint64(width), column] = True
                # The terms of the whole batch stand beside its first block.
                listed = slice(None) if not first else slice(0)
                yield pa.RecordBatch.from_arrays([
                    pa.array([x], kind) for x, kind in (
                        (ids.take(pa.array(rows)).to_pylist(), pa.list_(ids.type)),
                        (lengths[rows], pa.list_(pa.int64())), (np.packbits(bits, axis=1).tobytes(), pa.binary()),
                        (terms[listed].view(np.int64), pa.list_(pa.int64())), (holders[listed], pa.list_(pa.int64())))],
                    names=["ids", "lengths", "slices", "terms", "holders"])
                first = last


def signature_index(docs: DataFrame) -> DataFrame:
    """Signatures of all documents (doc_id, text) with a term, in blocks; texts are read whole.

    Each row is a block: its ``ids``, ``lengths`` in terms and ``slices``.  ``terms`` and
    ``holders`` say how many documents hold each term, in parts to be added up.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _blocks, f"ids array<{kind}>, lengths array<bigint>, slices binary, terms array<bigint>, holders array<bigint>")


class Queries(NamedTuple):
    """Queries against a corpus: each one's terms as places in ``terms``, and the weights they add."""

    ids: list
    terms: np.ndarray
    of: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    length: int

    def gain(self, occurrences, length):
        """What a term of weight 1 adds to the score of a document with ``length`` terms."""
        m = 75 + 25 * length * self.documents // self.length
        return 10 ** 9 * occurrences // (1000 * occurrences + 12 * m)


def _weighted(index: DataFrame, items: list, documents: int, length: int) -> Queries:
    """The queries (id, text) with the weight of each term in the indexed documents."""
    counted = list(_counted(pa.array([text for _, text in items], pa.string())))
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)]))
    wanted = index.sparkSession.createDataFrame([(int(t),) for t in terms.view(np.int64)], "term bigint")
    held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
            .select(F.col("t.terms").alias("term"), F.col("t.holders").alias("holders"))
            .join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("holders").alias("holders")).collect())
    holders = {row["term"]: row["holders"] for row in held}
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                       for t in terms.view(np.int64).tolist()], np.int64)
    of = [np.searchsorted(terms, t) for t, _ in counted]
    return Queries([i for i, _ in items], terms, of, [weight[at] * n for at, (_, n) in zip(of, counted)],
                   documents, length)


def _bounds(queries: Queries, ids: pa.Array, lengths: np.ndarray, slices: bytes) -> Iterator[np.ndarray]:
    """For each query, no less than what each document of a block scores."""
    table = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(ids) // 8))
    width = np.uint64(len(table))
    present = np.stack([np.bitwise_and.reduce(table[_places(queries.terms, np.array(level)) % width], axis=0)
                        for level in range(len(LEVELS))], axis=1)
    # A document below a level holds a term at most once less than the level asks for.
    reach = np.append(queries.gain(LEVELS[1:] - 1, int(lengths.min())), _MOST)
    steps = np.diff(reach, prepend=0).astype(np.float32)
    for of, weights in zip(queries.of, queries.weights):
        bits = np.unpackbits(present[of].reshape(len(of) * len(LEVELS), table.shape[1]), axis=1, count=len(ids))
        share = np.outer(weights.astype(np.float32), steps).ravel()
        yield (share @ bits.astype(np.float32)) * np.float32(1.0001)


def _candidates(queries: Queries, top: int, least: list[int] | None
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (query, doc_id, bound): bounds of ``least`` or more, or else the ``top`` highest of each task."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list = [(np.zeros(0, np.float32), None)] * len(queries.ids)

        def rows(query: int, found: pa.Array, bounds: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query, np.int32)), found, pa.array(
                bounds.astype(np.float64))], names=["query", "doc_id", "bound"])

        for batch in batches:
            for block in range(len(batch)):
                ids, lengths, slices = (column[block] for column in batch.columns)
                ids = ids.values
                with np.errstate(over="ignore"):
                    for query, bound in enumerate(_bounds(queries, ids, lengths.values.to_numpy(), slices.as_py())):
                        if least is not None:
                            here = np.flatnonzero(bound >= least[query])
                            if len(here):
                                yield rows(query, ids.take(pa.array(here)), bound[here])
                            continue
                        known, known_ids = best[query]
                        here = np.flatnonzero(bound > (known.min() if len(known) >= top else 0))
                        if len(here):
                            found = ids.take(pa.array(here))
                            bounds = np.append(known, bound[here])
                            found = found if known_ids is None else pa.concat_arrays([known_ids, found])
                            kept = np.argsort(-bounds, kind="stable")[:top]
                            best[query] = bounds[kept], found.take(pa.array(kept))
        for query, (bounds, found) in enumerate(best):
            if found is not None:
                yield rows(query, found, bounds)

    return work


def _scored(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score) of the pairs (query, doc_id), from the whole texts."""
    @F.arrow_udf("array<bigint>")
    def scores(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        with np.errstate(over="ignore"):
            for (terms, number), asked in zip(_counted(texts), wanted.to_pylist()):
                at = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
                known = queries.terms[at] == terms
                gains = np.zeros(len(queries.terms), np.int64)
                gains[at[known]] = queries.gain(number[known], int(number.sum()))
                out.append([int(queries.weights[q] @ gains[queries.of[q]]) for q in asked])
        return pa.array(out, pa.list_(pa.int64()))

    wanted = saved(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search-candidates")
    found = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
    return (found.select("doc_id", F.explode(F.arrays_zip(
                F.col("queries").alias("query"), scores("text", "queries").alias("score"))).alias("s"))
            .select("s.query", "doc_id", "s.score").where("score > 0"))


def _best(rows: DataFrame, order: list, top: int) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, *, top: int = 20, index: DataFrame | None = None) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` highest-scoring documents of each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Only scores above 0 count;
    among equal ones the smaller doc_id comes first.  Null and empty texts have no terms:
    such documents match nothing and such items find nothing.  Documents without an id count
    in the statistics but are not returned; rows with one doc_id are ranked each by their own
    text.  Of items with one id, one is answered, and those without an id are not.  ``index``
    is a stored ``signature_index(docs)``; without it one is made.
    """
    index = index or saved(signature_index(docs), "signatures")
    sizes = index.select(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)))
    documents, length = sizes.first()
    items = saved(items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text")), "search-items")
    parts = max(1, ceil(items.count() / QUERIES))
    kind = f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, bound double"
    blocks = index.select("ids", "lengths", "slices")
    answers = None
    for part in range(parts):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect() if documents else []
        queries = _weighted(index, [tuple(row) for row in asked], documents, length) if asked else None
        if queries and len(queries.terms):
            first = LIKELY * top
            likely = _best(blocks.mapInArrow(_candidates(queries, first, None), kind), [F.desc("bound")], first)
            reached = _best(_scored(docs, likely, queries), [F.desc("score")], top).where(F.col("rank") == top)
            least = [1] * len(asked)
            for row in reached.collect():
                least[row["query"]] = row["score"]
            found = _scored(docs, blocks.mapInArrow(_candidates(queries, top, least), kind), queries)
            names = docs.sparkSession.createDataFrame(
                list(enumerate(queries.ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
            best = (_best(found, [F.desc("score"), F.col("doc_id")], top).join(F.broadcast(names), "query")
                    .select("item_id", "rank", "doc_id", "score"))
            answers = best if answers is None else answers.union(best)
    return answers or docs.sparkSession.createDataFrame([], (
        f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, "
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint"))
