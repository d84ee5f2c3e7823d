"""Exact copies compared with a dictionary of texts, with tries small enough to give up subtrees."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from santelake.llm.exact_copies import PatriciaTrie, exact_copies


@pytest.mark.parametrize("limit", [1 << 30, 3000])
def test_trie_holds_or_gives_up_each_string(limit):
    rng = random.Random(1)
    for _ in range(100):
        given_up, want = Counter(), Counter()
        trie = PatriciaTrie(lambda a, b: a + b, lambda key, value: given_up.update({key: value}), limit)
        for _ in range(60):
            key = bytes(rng.choice(b"ab") for _ in range(rng.randrange(8)))
            want[key] += 1
            trie.add(key, 1)
        held = Counter(dict(trie.items()))
        assert held and not set(held) & set(given_up) and held + given_up == want


@pytest.mark.parametrize("trie_bytes", [128 << 20, 5000])
def test_groups_match_a_dictionary(spark, trie_bytes):
    rng = random.Random(2)
    # Made up: few texts with many copies, which differ in blanks only; nulls; a repeated row; a clashing column.
    rows = [(i, rng.choice(("", " ")).join(f"t{rng.randrange(40)} end".split(" ")), i) for i in range(600)]
    rows += [(600, None, 1), (601, "", 1), (602, " \t\n", 1), (603, "alone", 1), (603, "alone", 1), (None, "t1end", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"\s", "", text or "")].append((-len(text or ""), i is None, i))
    want = Counter((i, min(m)[2], len(m), i == min(m)[2], hashlib.sha256(key.encode()).hexdigest())
                   for key, m in groups.items() for _, _, i in m)
    assert Counter(map(tuple, exact_copies(docs, trie_bytes=trie_bytes).collect())) == want
    assert exact_copies(docs.limit(0)).count() == 0
