"""Every operator over made-up odd rows: nulls, empty and long texts, ties, repeats, clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from santelake.llm import (decontamination, line_spread, mixing, near_duplicates, personal_data, rule_cascade,
                           sharding, site_quality, toxicity, url_reputation)

PROSE = " ".join(f"word{i}" for i in range(120))

# Made up for the test; the last columns have names that the operators use themselves.
ROWS = [
    (1, PROSE, "en", "a", 1, 7, 7), (2, PROSE, None, None, 1, 7, 7), (3, None, "en", "a", 0, 7, 7),
    (4, "", "en", "b", 0, 7, 7), (5, " \n\t ", "en", "b", None, 7, 7), (6, "one", "fr", "b", 3, 7, 7),
    (7, "x " * 50_000, "en", "a", 1, 7, 7), (8, PROSE + " more", "en", "c", 1, 7, 7),
    (9, "same line\nsame line\n" + PROSE, "en", "c", 1, 7, 7), (10, "\U0001f600 é\u0000ü", "en", "c", 1, 7, 7),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, removed_lines int"

#: Names of working columns.
CLASHING = ("copy", "target", "source_size", "size", "copies", "mean", "_text", "_path", "bucket", "at", "start", "row",
            "order", "class", "part", "k", "_row")


@pytest.fixture(scope="module", params=["odd", "repeated", "empty"])
def docs(request, spark):
    rows = {"odd": ROWS, "repeated": ROWS + ROWS[:1], "empty": []}[request.param]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_operators_that_keep_every_row(spark, docs):
    labels = spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int")
    everything = _ids(docs)
    assert _ids(line_spread.remove_widespread_lines(docs, 2)) == everything
    assert _ids(sharding.shuffled_shards(docs, 4)) == everything
    assert _ids(site_quality.score_documents(docs, site_quality.train(docs, labels))) == everything
    assert _ids(mixing.plan_mix(docs, (5, 2, 1))) == everything
    measured = rule_cascade.text_measures(docs)
    assert _ids(rule_cascade.apply_rules(measured, rule_cascade.prose_rules())) == everything
    model = toxicity.train(docs, docs.where("doc_id = 6"), 0.1)
    scores = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == len(everything) and all(0 <= r.s <= 1 for r in scores)


def test_filters_keep_columns(spark, docs):
    bench = spark.createDataFrame([(1, " ".join(PROSE.split()[20:60])), (2, None), (3, "too short")],
                                  "item_id long, text string")
    left = decontamination.remove_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert set(_ids(left)) == set(_ids(docs)) - {1, 2, 8, 9}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Texts 1, 2, 8 and 9 are copies; the others have none, empty and null ones included.
    assert set(_ids(kept)) == set(_ids(docs)) - {2, 8, 9}
    assert mixing.mix(docs, (5, 2, 1)).columns == docs.columns


def test_spans_of_odd_texts(docs):
    spans = docs.select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("s")).collect()
    assert all(r.s == [] for r in spans)


def test_urls_without_a_host(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "no scheme"), (4, "http://"), (5, "http://A.Net?x")],
                                  "page_id long, url string")
    outcomes = pages.select(url_reputation.url_host(F.col("url")).alias("host"), F.lit(None).cast("boolean").alias("bad"))
    judged = url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes),
                                       [url_reputation.UrlRule("net", "/", "block")])
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == {
        (1, "", "", None, "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "a.net", "", None, "allow")}


def test_extra_columns_of_any_name_keep_their_values(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).drop("shard", "removed_lines").withColumns(
        {name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0))) for name in CLASHING})
    labels = spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, "no such words here")], "item_id long, text string")
    rows = {r.doc_id: r for r in docs.collect()}
    for done in (mixing.mix(docs, (5, 2, 1)), site_quality.keep_good(docs, labels, least=0.0), sharding.shuffled_shards(docs, 4),
                 near_duplicates.drop_near_duplicates(docs), decontamination.remove_contaminated(docs, bench)):
        found = done.select(*docs.columns).collect()
        assert found and all(r == rows[r.doc_id] for r in found)


def test_rows_with_one_id_lose_only_their_own_boilerplate(spark):
    # Made up: "shared" stands on three sites, and two of the rows have one id or none.
    rows = [(1, "shared\nfirst", "a"), (1, "second\nshared", "b"), (None, "shared\nthird", "c")]
    left = line_spread.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 3)
    assert sorted(r.text for r in left.collect()) == ["first", "second", "third"]


def test_short_benchmark_items_are_found(spark):
    docs = spark.createDataFrame([(1, "The answer is forty two."), (2, "Two and forty.")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "forty two"), (2, "is Forty-two"), (3, "")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_contamination(docs, bench).collect()} == {(1, 1, 1.0), (1, 2, 1.0)}
    assert _ids(decontamination.remove_contaminated(docs, bench)) == [2]


def test_one_id_on_many_rows_stays_linear(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "saved", lambda df, purpose, save=toxicity.saved: (
        sizes.append((purpose, df.count())), save(df, purpose))[1])
    docs = spark.range(400).select(F.lit(1).alias("doc_id"), F.lit("some text").alias("text"))
    toxicity.train(docs, docs.limit(1).select("doc_id"), 0.1)
    assert dict(sizes)["toxicity-sample"] <= 800


def test_a_long_address_is_tagged_whole(spark):
    text = "write to ann@long-company-department-name[.]com today"  # made up
    (row,) = spark.createDataFrame([(text,)], "text string").select(
        personal_data.personal_data_spans(F.col("text")).alias("s")).collect()
    assert [(text[s.start:s.end], s.kind) for s in row.s] == [("ann@long-company-department-name[.]com", "email")]
