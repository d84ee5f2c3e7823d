"""Results compared with brute force, exact rules or held-out labels."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from santelake.llm import line_spread, mixing, near_duplicates, queries, sharding, url_reputation


@pytest.fixture(scope="module")
def texts(medium):
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{medium}/documents.parquet").to_pylist()}


def test_text_measures(spark, medium, texts):
    for row in queries.quality_rules(spark, medium).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = defaultdict(list)
        for i in range(len(words) - 2):
            runs[tuple(words[i:i + 3])].append(i)
        covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def _longest_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_matches_full_table():
    rng = random.Random(1)
    for _ in range(500):
        a = rng.sample(range(60), rng.randrange(1, 40))
        b = a[:]
        for _ in range(rng.randrange(8)):
            i, j = rng.randrange(len(b)), rng.randrange(len(b))
            b[i], b[j] = b[j], b[i]
        b = b[rng.randrange(2):] or a
        common = _longest_common_subsequence(a, b)
        want = common / (len(a) + len(b) - common)
        got = near_duplicates.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert got == pytest.approx(want) if want >= 0.8 else got < 0.8


def test_near_copies_share_a_class(spark):
    rng = random.Random(2)
    rows, group = [], {}
    for g in range(12):  # made-up texts, each with copies that differ in a word or two
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for _ in range(rng.randrange(1, 9)):
            copy = words[:]
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(200)] = "changed"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(copy)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first = {g: min(i for i in group if group[i] == g) for g in group.values()}
    assert {r.doc_id: r.class_id for r in found} == {i: first[g] for i, g in group.items()}


def test_large_group_of_borderline_copies_matches_all_pairs(spark):
    # Made-up copies of one text, each with a few words replaced.
    rng = random.Random(1)
    base = [f"word{i}" for i in range(150)]
    rows = []
    for i in range(500):
        words = list(base)
        for at in rng.sample(range(150), rng.choice((2, 3, 3, 4))):
            words[at] = f"other{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    shingles = near_duplicates._shingle_lists(pa.array([text for _, text in rows]))
    expected = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        low, high = sorted((expected[a], expected[b]))
        if low != high and near_duplicates.aligned_similarity(shingles[a], shingles[b], 0.8) >= 0.8:
            expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(expected))


def test_whole_benchmark_passages_are_found(spark, medium, texts):
    def plain(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = {r["item_id"]: plain(r["text"]) for r in pq.read_table(f"{medium}/benchmark.parquet").to_pylist()}
    want = {(d, i) for d, text in texts.items() for i, item in items.items() if item in plain(text)}
    got = {(r.doc_id, r.item_id): r.containment for r in queries.benchmark_leaks(spark, medium).collect()}
    assert want and want <= set(got) and min(got.values()) >= 0.8


def test_widespread_lines_match_exact_counts(spark, medium):
    sites = defaultdict(set)
    rows = pq.read_table(f"{medium}/documents.parquet").to_pylist()
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            if line.strip():
                sites[line.strip(" ")].add(r["source"])
    common = {line for line, found in sites.items() if len(found) >= 3}
    got = line_spread.remove_widespread_lines(spark.read.parquet(f"{medium}/documents.parquet"), 3)
    assert common
    for r in got.collect():
        source = next(x for x in rows if x["doc_id"] == r.doc_id)["text"]
        assert r.text == "\n".join(x for x in source.split("\n") if x.strip(" ") not in common)


def test_targets_match_repeated_resharing(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 500, None: 300}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame, (5, 2, 1), share=1.5, most=2).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else
                rest * weight[s] / sum(w for t, w in weight.items() if t not in full) for s in sizes}
        over = {s for s in sizes if want[s] > 2 * sizes[s] + 1e-9}
        if not over:
            break
        full |= over
    assert got == pytest.approx(want)


def test_shards_are_even_and_without_gaps(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    places = defaultdict(list)
    for r in sharding.shuffled_shards(docs, 16, bucket_bytes=100_000).select("shard", "slot").collect():
        places[r.shard].append(r.slot)
    assert sorted(places) == list(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_rows_without_an_id_fill_all_buckets(spark, monkeypatch):
    tables = {}

    def keep(df, purpose, save=sharding.saved):
        tables[purpose] = save(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(sharding, "saved", keep)
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same text").alias("text"))
    assert sharding.shuffled_shards(docs, 4, bucket_bytes=14600).select("shard", "slot").distinct().count() == 2000
    rows = [r["count"] for r in tables["shuffled"].groupBy("bucket").count().collect()]
    assert len(rows) == 11 and max(rows) < 300


def test_bad_hosts_are_blocked_and_rare_ones_follow_their_domain(spark):
    rows = [("spam.bad.com", True)] * 60 + [(f"h{i}.bad.com", True) for i in range(30)] + [
        (f"h{i}.good.com", False) for i in range(60)] + [("new.bad.com", None), ("new.good.com", None)]
    rates = {r.host: r for r in url_reputation.host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert rates["spam.bad.com"].bad_rate_low > 0.5
    assert rates["new.bad.com"].bad_rate > 0.8 > 0.2 > rates["new.good.com"].bad_rate


def test_scores_agree_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = Counter((r.toxic, r.predicted) for r in queries.toxicity(spark, folder).where("held_out").join(
        labels, "doc_id").collect())
    assert seen[0, 0] > 0.98 * (seen[0, 0] + seen[0, 1])
    assert seen[1, 1] > 0.8 * (seen[1, 0] + seen[1, 1])
    kept = Counter((r.quality, r.kept) for r in queries.site_quality_scores(spark, folder).join(labels, "doc_id").collect())
    assert kept[1, True] > 0.98 * (kept[1, True] + kept[1, False])
    assert kept[0, False] > 0.9 * (kept[0, True] + kept[0, False])
    assert labels.where(F.col("toxic") == 1).count() > 100


def test_hosts_of_unwanted_trades_are_blocked(spark, scratch):
    # Made-up pages: one host links to its casino throughout, another names one once.
    hosts = ["win.example.com"] * 30 + [f"{name}.example.com" for name in ("news", "blog", "shop") for _ in range(30)]
    pages = [(n, f"https://{host}/{n}", f"<p>page {n} of <a>{'Casino' if n < 31 else 'house'}</a></p>")
             for n, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    judged = queries.url_filter(spark, scratch).collect()
    assert {row.host for row in judged if row.verdict == "block"} == {"win.example.com"}
    assert sum(row.verdict == "block" for row in judged) == 30
