"""Rankings compared with the scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from santelake.llm import ranked_search
from santelake.llm.ranked_search import rank_documents, signature_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(rows, items, top):
    docs = [(i, _terms(text)) for i, text in rows]
    known = [c for _, c in docs if c]
    length, held = sum(sum(c.values()) for c in known), Counter(t for c in known for t in c)
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * len(known) // length
            score = sum(n * math.floor(1000 * math.log((2 * len(known) + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in _terms(text).items())
            if score and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1))


def test_rankings_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 7)  # several passes
    rng = random.Random(5)

    def text(size):
        return " ".join(rng.choice(("w", "W", "é")) + str(int(rng.paretovariate(0.7)) % 500) for _ in range(size))

    rows = [(i, text(rng.choice((3, 50, 50, 400)))) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, ""), (2002, ".,;"), (2003, text(20_000)), (2004, "same"), (2004, "same"), (None, "w1 w2")]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, ""), (22, "unseen"), (23, "same"), (24, rows[7][1])]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, rank int, query int").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = sorted(_ranked(rows, items, 20))
    assert sorted(map(tuple, rank_documents(docs, asked).collect())) == want
    assert sorted(map(tuple, rank_documents(docs, asked, index=signature_index(docs)).collect())) == want
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0
