"""Passages that repeat right after themselves: "the same words the same words the same words".

A run is a stretch of words with a smallest period: words one period apart are equal,
the stretch is at least two periods long, and neither neighbour continues it.

Every run holds a Lyndon word of one period, so the candidates are the longest Lyndon
words starting at each word, for an order of the words and for its reverse.  Each
candidate is extended both ways by the longest common extension (LCE) of its start and
its end.  Extensions to the right are the depth of a lowest common ancestor in the
suffix tree of the text, those to the left in the tree of the reversed text; an Euler
tour of the tree turns either into the minimum of a range, read in constant time.

A run repeats its own short windows of words within itself.  Stretches without such
repeats hold none, so only the others are put into trees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from santelake.llm.tokens import hashed_words, mix, text_groups

#: Every byte but the blanks that part words: space, tab, line feed, vertical tab, form feed, return.
_WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Suffix tree of a list of small integers, built from left to right (Ukkonen).

    ``rank[i]`` is the place of suffix i in sorted order, a shorter suffix coming first.
    """

    def __init__(self, text: list[int]):
        size = len(text) + 1
        width = max(text, default=0) + 2
        self.rank, shallowest = self._tour(size, width, *self._build([*text, -1], width))
        # Minimum of every range whose length is a power of two.
        self.lows = [shallowest]
        while 2 ** len(self.lows) <= size:
            half = 2 ** (len(self.lows) - 1)
            row = self.lows[-1]
            self.lows.append(np.minimum(row[:-half], row[half:]))

    @staticmethod
    def _build(text: list[int], width: int) -> tuple[list[int], list[int], dict[int, int]]:
        """Where the label of the edge into each node begins and ends, and the child by node and first symbol."""
        size = len(text)
        begin, end, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            split = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge] + 1
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    if split:
                        link[split] = node
                        split = 0
                else:
                    at = begin[below]
                    step = end[below] - at
                    if length >= step:
                        edge += step
                        length -= step
                        node = below
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if split:
                            link[split] = node
                        break
                    middle = len(begin)
                    begin += (at, i)
                    end += (at + length, size)
                    link += (0, 0)
                    begin[below] = at + length
                    child[key] = middle
                    child[middle * width + symbol + 1] = middle + 1
                    child[middle * width + text[at + length] + 1] = below
                    if split:
                        link[split] = middle
                    split = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return begin, end, child

    @staticmethod
    def _tour(size: int, width: int, begin: list[int], end: list[int], child: dict[int, int]
              ) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes, and the depth of the shallowest node between each leaf and the one before it.

        Of an Euler tour, only the shallowest node between two leaves matters to their ancestors.
        """
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)[::-1]
        parents = (keys[order] // width).tolist()
        nodes = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        below: dict[int, list[int]] = {}
        for parent, node in zip(parents, nodes):
            if parent in below:
                below[parent].append(node)
            else:
                below[parent] = [node]
        leaves, between = [], []
        stack, low = below[0], size
        above = [0] * len(begin)
        while stack:
            node = stack.pop()
            if above[node] < low:
                low = above[node]
            deep = above[node] + end[node] - begin[node]
            if node in below:
                for x in below[node]:
                    above[x] = deep
                stack += below[node]
            else:
                leaves.append(size - deep)
                between.append(low)
                low = size
        rank = np.empty(size, np.int64)
        rank[leaves] = np.arange(size)
        return rank, np.array(between, np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at a and b share at their start; a and b differ."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self.lows[k]
            out[here] = np.minimum(row[first[here]], row[last[here] - 2 ** int(k)])
        return out


def _next_below(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value; -1 if there is none."""
    found, open_places = [-1] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found, np.int64)


def runs_of(symbols: np.ndarray, least_length: int) -> np.ndarray:
    """Rows (start, period, length) of all runs of at least ``least_length`` symbols, by start and period."""
    size = len(symbols)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    forward = SuffixTree(symbols.tolist())
    backward = SuffixTree(symbols[::-1].tolist())
    start, after = [], []
    for ranks in (forward.rank, -forward.rank):
        ends = _next_below(ranks.tolist())[:size]
        known = np.flatnonzero(ends >= 0)
        start.append(known)
        after.append(ends[known])
    start, after = np.concatenate(start), np.concatenate(after)
    right = forward.common(start, after)
    left = backward.common(size - start, size - after)
    found = np.stack([start - left, after - start, after - start + left + right], axis=1)
    found = found[(found[:, 2] >= 2 * found[:, 1]) & (found[:, 2] >= least_length)]
    return np.unique(found, axis=0)


def _repeating_stretches(words: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words whose windows occur again in the same stretch.

    ``owner`` is the text of each word; no stretch reaches beyond its text.
    """
    count = len(words) - window + 1
    if count < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = owner[:count].astype(np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    whole = np.flatnonzero(owner[:count] == owner[window - 1:])
    order = whole[np.argsort(mix(windows[whole]), kind="stable")]
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    here, again = order[same], order[same + 1]
    while True:
        edges = np.zeros(len(words) + 1, np.int64)
        for at in (here, again):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
        covered = np.cumsum(edges[:-1]) > 0
        opens = covered.copy()
        opens[1:] &= ~covered[:-1] | (owner[1:] != owner[:-1])
        stretch = np.cumsum(opens)
        together = stretch[here] == stretch[again]
        if together.all():
            starts = np.flatnonzero(opens)
            sizes = np.bincount(stretch[covered], minlength=len(starts) + 1)[1:]
            return starts, starts + sizes
        here, again = here[together], again[together]


def text_runs(texts: pa.Array, least_length: int) -> list[np.ndarray]:
    """``runs_of`` the words of each text; nulls count as empty."""
    found: list[np.ndarray] = []
    window = -(-least_length // 2)
    for _, offsets, data in text_groups(texts):
        words = hashed_words(offsets, data, _WORD_BYTES)
        counts = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        starts, ends = _repeating_stretches(words.hashes, owner, window)
        long = ends - starts >= least_length
        starts, ends = starts[long], ends[long]
        runs = np.zeros((0, 3), np.int64)
        if len(starts):
            # One tree for all stretches, each followed by a symbol of its own, which no run can hold.
            places = np.concatenate([np.r_[a:b, -1] for a, b in zip(starts, ends)])
            symbols = np.unique(words.hashes[places], return_inverse=True)[1].astype(np.int64)
            marks = np.flatnonzero(places < 0)
            symbols[marks] = len(places) + np.arange(len(marks))
            runs = runs_of(np.unique(symbols, return_inverse=True)[1], least_length)
            runs[:, 0] = places[runs[:, 0]]
        owners = owner[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
        runs[:, 0] -= words.bounds[owners]
        cuts = np.searchsorted(owners, np.arange(len(counts) + 1))
        found += [runs[a:b] for a, b in zip(cuts, cuts[1:])]
    return found


def _without_repeats(text: str, runs: np.ndarray) -> str:
    words = text.encode("utf-8", "surrogatepass").split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 1], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 2], -1)
        words = [word for word, depth in zip(words, np.cumsum(edges).tolist()) if not depth]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(text: Column, least_length: int = 12) -> Column:
    """The runs of a text and the text without them: a struct (runs, collapsed).

    ``runs`` has every run of at least ``least_length`` words as (start, length, period),
    by start and then period; starts count words from 0.  ``collapsed`` has the words in
    order, parted by single spaces, each run cut to its first period.  Null, empty and
    blank texts have no runs and an empty collapsed text.  Texts are read whole, and
    the memory grows with the words inside repeating stretches of about a megabyte of text.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            found = text_runs(texts, least_length)
        counts = np.r_[0, np.cumsum([len(r) for r in found])]
        rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
        runs = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(rows[:, i]) for i in (0, 2, 1)], ["start", "length", "period"]))
        collapsed = pa.array([_without_repeats(text.as_py() or "", r) for text, r in zip(texts, found)], pa.string())
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    return find(text)
