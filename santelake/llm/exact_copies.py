"""Exact copies of documents, blanks aside, by Patricia tries.

Texts are dealt out by the length and checksum of their content.  Each task puts the
byte strings it receives into a Patricia trie, whose terminal nodes keep the document
that owns the text: the longest original, then the smallest id.  Equal texts share a
terminal node, whatever their checksums say.

Tries hold only texts whose length and checksum occur more than once.  Each task first
merges the copies among its own rows, so that a text with very many copies reaches the
next task once per task and not once per row.  A trie that outgrows its memory gives up
its largest subtree: all texts below that prefix, earlier and later ones, are written
out and dealt out again for another pass, over more tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from santelake.llm.storage import broadcast_if_small, saved

#: Bytes of texts and nodes that a trie may hold, and what a node counts besides its text.
TRIE_BYTES, NODE_BYTES = 128 << 20, 400

#: The blanks that don't count: space, tab, line feed, vertical tab, form feed, return.
_BLANKS = b" \t\n\v\f\r"

_OWNED = "content binary, checksum binary, owner_length bigint, owner {0}, copies bigint"


def _shared_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, and what ends here."""

    __slots__ = ("label", "children", "value", "given_up")

    def __init__(self, label: bytes, value=None):
        self.label, self.value = label, value
        self.children: dict[int, Node] = {}
        self.given_up = False


class PatriciaTrie:
    """Byte strings with a value each, sharing common prefixes.

    Beyond ``limit`` bytes, the largest subtree is handed to ``spill`` as (key, value)
    pairs, and so is every later string below it.
    """

    def __init__(self, merge: Callable, spill: Callable[[bytes, object], None], limit: int = TRIE_BYTES):
        self.root, self.merge, self.spill, self.limit = Node(b""), merge, spill, limit
        self.held = 0

    def add(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held += len(key) - at + NODE_BYTES
            elif not key.startswith(child.label, at):
                common = _shared_prefix(child.label, key[at:at + len(child.label)])
                if child.given_up:  # all that begins like a subtree given up follows it
                    child.label = child.label[:common]
                else:
                    middle = Node(child.label[:common])
                    child.label = child.label[common:]
                    middle.children[child.label[0]] = child
                    node.children[key[at]] = child = middle
                    self.held += NODE_BYTES
            if child.given_up:
                self.spill(key, value)
                return
            node, at = child, at + len(child.label)
        node.value = value if node.value is None else self.merge(node.value, value)
        if self.held > self.limit:
            self._give_up_largest()

    def items(self, node: Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, object]]:
        """All (key, value) pairs at and below a node; ``prefix`` leads to its parent."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack += [(child, key) for child in node.children.values()]

    @staticmethod
    def _size(node: Node) -> int:
        size, stack = 0, [node]
        while stack:
            node = stack.pop()
            size += len(node.label) + NODE_BYTES
            stack += node.children.values()
        return size

    def _give_up_largest(self) -> None:
        """Hand the largest subtree below the first fork to ``spill``; a single text stays."""
        node, prefix = self.root, b""
        while True:
            open_children = [child for child in node.children.values() if not child.given_up]
            if len(open_children) + (node.value is not None) > 1:
                break
            if not open_children:
                return
            prefix += node.label
            node = open_children[0]
        child = max(open_children, key=self._size)
        self.held -= self._size(child)
        for key, value in self.items(child, prefix + node.label):
            self.spill(key, value)
        child.children, child.value, child.given_up = {}, None, True


def _better(a: tuple, b: tuple) -> tuple:
    """The owner with the longer original, then the smaller id, null last; the copies add up."""
    best = min(a, b, key=lambda v: (-v[1], v[2] is None, v[2] if v[2] is not None else 0))
    return *best[:3], a[3] + b[3]


def _owners(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each different text of a task; ``whole`` is false for texts given up."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        trie = PatriciaTrie(_better, lambda key, value: waiting.append((key, *value, False)), limit)
        schema = None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for received in batches:
            if schema is None:
                schema = pa.schema([*received.schema, pa.field("whole", pa.bool_())])
            for row in zip(*(column.to_pylist() for column in received.columns)):
                trie.add(row[0], row[1:])
                if len(waiting) >= 1000:
                    yield batch(waiting)
                    waiting.clear()
        for key, value in trie.items():
            waiting.append((key, *value, True))
            if len(waiting) >= 1000:
                yield batch(waiting)
                waiting.clear()
        if waiting:
            yield batch(waiting)

    return work


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, checksum, owner_length, owner, copies) of each row (doc_id, text)."""
    for received in batches:
        ids, texts = received.columns
        contents = [text.encode().translate(None, _BLANKS) if text else b"" for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array(contents, pa.binary()), pa.array([hashlib.sha256(c).digest() for c in contents], pa.binary()),
            pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64()), ids, pa.array([1] * len(ids), pa.int64())],
            names=["content", "checksum", "owner_length", "owner", "copies"])


def text_owners(docs: DataFrame, repeated: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(checksum, owner, copies) of every text whose (length, checksum) is in ``repeated``."""
    schema = _OWNED.format(docs.schema["doc_id"].dataType.simpleString())
    texts = (docs.select("doc_id", "text").mapInArrow(_contents, schema)
             .withColumn("length", F.octet_length("content"))
             .join(broadcast_if_small(repeated), ["length", "checksum"], "left_semi")
             .select("content", "checksum", "owner_length", "owner", "copies"))
    merge = _owners(trie_bytes)
    texts = texts.mapInArrow(merge, f"{schema}, whole boolean").drop("whole")
    done, dealt = None, texts.repartition(F.octet_length("content"), "checksum")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        found = saved(dealt.mapInArrow(merge, f"{schema}, whole boolean"), "text-owners")
        whole = found.where("whole").select("checksum", "owner", "copies")
        done = whole if done is None else done.union(whole)
        given_up = found.where("NOT whole").drop("whole")
        if given_up.isEmpty():
            return done
        tasks *= 4
        dealt = given_up.repartition(tasks, F.octet_length("content"), "checksum")


def exact_copies(docs: DataFrame, *, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are the same without blanks; null and empty texts are equal
    too.  The longest original of a group stays, the smallest id among equals; null
    ids come last.  Rows with one doc_id each count and carry the same verdict.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = saved(docs.select("doc_id", "text").mapInArrow(_contents, _OWNED.format(kind)).select(
        F.col("owner").alias("doc_id"), F.octet_length("content").alias("length"), "checksum"), "text-keys")
    repeated = saved(keys.groupBy("length", "checksum").count().where("count > 1").select("length", "checksum"),
                     "repeated-texts")
    owners = saved(text_owners(docs, repeated, trie_bytes).withColumn("grouped", F.lit(True)), "owners")
    joined = keys.join(broadcast_if_small(owners), "checksum", "left")
    keep = F.when(F.col("grouped"), F.col("owner")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("checksum")).alias("text_sha256"))
