"""Near-duplicate documents by Order MinHash.

A text is the sequence of its five-word shingles, repeats being told apart by
their occurrence number.  One sketch keeps the few shingles that are smallest
under a seeded hash, in text order, so two texts agree on it only if they share
those shingles in the same order; this follows edit similarity rather than shared
vocabulary.  Texts that agree on one of several sketches are candidates, and a
banded alignment of their shingle sequences decides.

Equal texts are grouped first and stand behind one representative.  Most copies are
settled by a few comparisons each, with a leader of the largest class among the texts that
agree on a sketch.  Links join into classes, and as long as that pays, the texts left over
meet fresh leaders.  Wherever texts of different classes still agree on a sketch, all of
them are compared, in blocks of bounded size: first by the shingles they share, counted
for a whole block at once, and then by alignment where that can suffice.  Classes are
joined after a first share of the blocks, so that the many blocks of a large group are
mostly settled before their turn and the links stay in proportion to the texts.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from santelake.llm.storage import broadcast_if_small, saved
from santelake.llm.tokens import hashed_words, mix, text_groups

#: Words in a shingle, shingles in a sketch, and sketches of a text.  Two texts of
#: similarity 0.8 agree on a sketch with chance 0.8 ** 3, and on none of 16 with 0.00001.
WIDTH, KEPT, SKETCHES = 5, 3, 16

#: Leaders are drawn again while more than this share of the comparisons with them find copies.
WORTHWHILE = 0.05

#: Bytes of text on each side of a block of comparisons, and what a text counts besides its own bytes.
BLOCK_BYTES, TEXT_BYTES = 4 << 20, 8 << 10

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles, each mixed with its occurrence number; one for a shorter text."""
    width = min(WIDTH, len(words))
    if not width:
        return words
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    runs = mix(runs)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    again = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if len(again):
        fresh = np.ones(len(runs), bool)
        fresh[again] = False
        place = np.arange(len(runs))
        number = np.empty(len(runs), np.uint64)
        number[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        runs = mix(runs + number)
    return runs


def _shingle_lists(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for _, offsets, data in text_groups(pc.utf8_lower(texts)):
        words = hashed_words(offsets, data)
        found += [_shingles(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
    return found


def _sketches(shingles: np.ndarray) -> np.ndarray:
    """The text's sketches; none for a text without words."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    kept = min(KEPT, len(shingles))
    out = np.empty(SKETCHES, np.uint64)
    for i, seed in enumerate(_SEEDS):
        ranks = (shingles ^ (seed >> np.uint64(1))) * seed
        places = np.sort(np.argpartition(ranks, kept - 1)[:kept])
        value = seed
        for shingle in shingles[places]:
            value = mix(value + shingle)
        out[i] = value
    return out.view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def order_sketches(texts: pa.Array) -> pa.Array:
    with np.errstate(over="ignore"):
        return pa.array([_sketches(s) for s in _shingle_lists(texts)], pa.list_(pa.int64()))


def _needed(total: np.ndarray | int, least: float) -> np.ndarray:
    """Shingles that two texts with ``total`` shingles must share for a similarity of ``least``."""
    return np.ceil(total * least / (1 + least) - 1e-9).astype(int)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that two sequences share in order, over all their shingles; 0 if surely below ``least``.

    No shingle repeats, so the longest common subsequence is the longest rising run of
    places in ``a`` as they come in ``b``.  At most so many shingles may stay unmatched for
    ``least`` to be reached, and a matched pair cannot be further apart than that, which
    gives the band.
    """
    total = len(a) + len(b)
    need = int(_needed(total, least))
    if len(np.intersect1d(a, b, assume_unique=True)) < need:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    place = {shingle: i for i, shingle in enumerate(a)}
    band = total - 2 * need
    lowest_ends: list[int] = []  # by length, the lowest place in ``a`` where a run of that length ends
    for i, shingle in enumerate(b):
        at = place.get(shingle)
        if at is not None and abs(at - i) <= band:
            length = bisect_left(lowest_ends, at)
            lowest_ends[length:length + 1] = [at]
    common = head + tail + len(lowest_ends)
    return common / (total - common)


def alike(left: Column, right: Column, least: float) -> Column:
    """Whether two texts have an aligned similarity of ``least`` or more."""
    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            # A few pairs at a time, so that few shingle lists are held at once.
            return pa.array([aligned_similarity(a, b, least) >= least for at in range(0, len(left), 64)
                             for a, b in zip(_shingle_lists(left.slice(at, 64)),
                                             _shingle_lists(right.slice(at, 64)))], pa.bool_())

    return compare(left, right)


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b): the smallest node it is connected to.

    Each round takes the smallest class among a node's neighbours and then that
    class's own class, so even long chains close in few rounds.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = saved(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("class")), "classes")
    while True:
        reached = (both.join(classes.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                   .agg(F.min("class").alias("near")))
        nearer = classes.join(reached, "node").select(
            "node", F.col("class").alias("old"), F.least("class", "near").alias("hop"))
        jump = classes.select(F.col("node").alias("hop"), F.col("class").alias("next"))
        after = saved(nearer.join(jump, "hop", "left").select(
            "node", "old", F.least("hop", "next").alias("class")), "classes")
        classes = after.select("node", "class")
        if after.where("old <> class").isEmpty():
            return classes


def joined_classes(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """``classes`` (node, class) after links (a, b) between classes; a node that is in none is its own."""
    merged = connected_classes(links)
    if classes is None:
        return merged
    onto = merged.select(F.col("node").alias("class"), F.col("class").alias("merged"))
    known = classes.join(onto, "class", "left").select("node", F.coalesce("merged", "class").alias("class"))
    return saved(known.union(merged.join(classes, "node", "left_anti")), "classes")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between the classes of those pairs whose texts are alike."""
    left = texts.select("doc_id", F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("right"))
    return (pairs.join(right, "leader").join(left, "doc_id")
            .where(alike(F.col("left"), F.col("right"), least)).select(F.col("class").alias("a"), F.col("main").alias("b")))


def _placed(shared: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``shared`` (doc_id, bucket) with each text's class; one that is in none is its own."""
    if classes is None:
        return shared.withColumn("class", F.col("doc_id"))
    return (shared.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("class", F.coalesce("class", "doc_id")))


def _settling_pairs(placed: DataFrame, seed: int) -> DataFrame:
    """(doc_id, class, leader, main): texts outside the largest class of a bucket with a leader from it.

    ``placed`` has doc_id, bucket and class.  Each text meets the one leader that it shares
    most sketches with.  Leaders are drawn by a hash, so that the buckets of one cluster tend
    to agree on them.
    """
    drawn = F.xxhash64(F.lit(seed), "class")
    largest = (placed.groupBy("bucket", "class").agg(
        F.count("*").alias("size"), F.min_by("doc_id", F.xxhash64(F.lit(seed), "doc_id")).alias("leader"))
        .groupBy("bucket").agg(F.max(F.struct("size", drawn, "class", "leader")).alias("main"), F.count("*").alias("classes"))
        .where("classes > 1").select("bucket", "main.leader", F.col("main.class").alias("main")))
    return (placed.join(largest, "bucket").where("class <> main").groupBy("doc_id", "class", "leader", "main")
            .agg(F.count("*").alias("shared")).groupBy("doc_id", "class")
            .agg(F.max_by(F.struct("leader", "main"), F.struct("shared", "leader")).alias("met"))
            .select("doc_id", "class", "met.*"))


def _shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text on the left shares with each one on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), np.float32)
    if not len(both):
        return common
    places = []
    for side in (left, right):
        shingles = np.concatenate(side)
        column = np.minimum(np.searchsorted(both, shingles), len(both) - 1)
        known = both[column] == shingles
        places.append((np.repeat(np.arange(len(side)), [len(s) for s in side])[known], column[known]))
    for start in range(0, len(both), 4096):
        width = min(4096, len(both) - start)
        marks = []
        for side, (row, column) in zip((left, right), places):
            here = (column >= start) & (column < start + width)
            marks.append(np.zeros((len(side), width), np.float32))
            marks[-1][row[here], column[here] - start] = 1
        common += marks[0] @ marks[1].T
    return common


def _block_links(block: pa.Table, least: float) -> pa.Table:
    """Links (a, b) between all classes with alike texts on the two sides of a block.

    Two classes that earlier links of the block have joined need no further one.
    """
    sides = [block.filter(pc.equal(block["minor"], minor)) for minor in (True, False)]
    links = []
    if all(len(side) for side in sides):
        with np.errstate(over="ignore"):
            left, right = (_shingle_lists(side["text"].combine_chunks()) for side in sides)
        classes = [side["class"].to_pylist() for side in sides]
        joined: dict = {}

        def whole(part):
            while part in joined:
                part = joined[part]
            return part

        total = np.add.outer([len(s) for s in left], [len(s) for s in right])
        for i, j in np.argwhere(_shared_shingles(left, right) >= _needed(total, least)).tolist():
            a, b = whole(classes[0][i]), whole(classes[1][j])
            if a != b and aligned_similarity(left[i], right[j], least) >= least:
                joined[max(a, b)] = min(a, b)
                links.append((a, b))
    return pa.table({name: pa.array([link[at] for link in links], block.schema.field("doc_id").type)
                     for at, name in enumerate("ab")})


def _crowds(placed: DataFrame) -> DataFrame:
    """(bucket, anchor, parts) of the buckets that hold several classes.

    The anchor is the largest class.  ``placed`` has doc_id, bucket, class and size; a bucket
    has as many parts as its size asks for.
    """
    return (placed.groupBy("bucket", "class").agg(F.sum("size").alias("size")).groupBy("bucket")
            .agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("classes"))
            .where("classes > 1")
            .select("bucket", F.col("main.class").alias("anchor"), F.ceil(F.col("size") / BLOCK_BYTES).alias("parts")))


def _links_between(placed: DataFrame, crowds: DataFrame, texts: DataFrame, first: int, last: int,
                   least: float) -> DataFrame:
    """Links (a, b) between classes with alike texts in blocks ``first`` to ``last`` - 1 of each part.

    ``crowds`` has the anchor's present class as ``main``.  Its texts need no comparison with
    each other, so one side of a block holds a part of the other texts, and the other side a
    part of all.  Block k of part i holds part i + k.  Over all blocks, texts whose classes
    stay apart meet at least once, since one of them is never in the anchor's class.
    """
    met = (placed.join(crowds, "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
           .withColumn("k", F.explode(F.sequence(F.lit(first), F.least(F.lit(last), "parts") - 1))))
    minors = met.where("class <> main").select("doc_id", "class", "bucket", F.lit(True).alias("minor"), "part", "k")
    open_blocks = minors.select("bucket", "part", "k").distinct()
    others = (met.select("doc_id", "class", "bucket", F.lit(False).alias("minor"),
                         F.pmod(F.col("part") - F.col("k"), F.col("parts")).alias("part"), "k")
              .join(open_blocks, ["bucket", "part", "k"], "left_semi")
              .select("doc_id", "class", "bucket", "minor", "part", "k"))
    node = texts.schema["doc_id"].dataType.simpleString()
    return (minors.union(others).join(texts, "doc_id").groupBy("bucket", "part", "k")
            .applyInArrow(lambda block: _block_links(block, least), f"a {node}, b {node}"))


def _compared(shared: DataFrame, classes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``classes`` after comparing all texts of different classes that share a bucket."""
    sizes = texts.select("doc_id", (F.octet_length("text") + TEXT_BYTES).cast("long").alias("size"))
    sized = saved(shared.join(sizes, "doc_id"), "sized")
    crowds = saved(_crowds(_placed(sized, classes)), "crowds")
    first, last = 0, 1
    while not crowds.where(F.col("parts") > first).isEmpty():
        main = F.coalesce("class", "anchor").alias("main")
        now = (crowds.where(F.col("parts") > first).join(classes, crowds["anchor"] == classes["node"], "left")
               .select("bucket", "parts", main))
        links = saved(_links_between(_placed(sized, classes), now, texts, first, last, least).distinct(), "links")
        classes = joined_classes(classes, links)
        first, last = last, 2 * last
    return classes


def near_duplicate_classes(docs: DataFrame, *, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every document: the smallest id among its near and exact copies.

    Equal texts always share a class, empty ones too.  A null text is alone, and a
    text with words but no copies as well.  Rows with one doc_id count as one
    document; a null doc_id gives a null class.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    members = saved(texts.select("doc_id", F.md5("text").alias("key")), "text-keys")
    groups = members.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first"))
    groups = saved(groups, "text-groups")
    sketches = saved(
        texts.select("doc_id", order_sketches("text").alias("sketches"))
        .join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "sketches")
    single = sketches.select("doc_id", F.explode("sketches").alias("bucket"))
    crowded = single.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = saved(single.join(crowded, "bucket"), "shared-sketches")
    wanted = saved(shared.select("doc_id").distinct(), "candidate-ids")
    kept = saved(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                 "candidate-texts")
    classes, seed = None, 0
    while True:
        pairs = saved(_settling_pairs(_placed(shared, classes), seed), "pairs")
        links = saved(_verified(pairs, kept, least), "links")
        classes = joined_classes(classes, links)
        seed += 1
        if links.count() <= WORTHWHILE * pairs.count():
            break
    classes = _compared(shared, classes, kept, least)
    grouped = groups.join(classes, groups["first"] == classes["node"], "left").select(
        "key", F.coalesce("class", "first").alias("class_id"))
    known = members.join(grouped, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return known.union(docs.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, *, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; null ids stay."""
    copies = saved(near_duplicate_classes(docs, least=least).where("doc_id <> class_id").select("doc_id"), "copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
